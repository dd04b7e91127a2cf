"""Column expressions over free text: lexicon hits, word counts, tokens.

All of them stay inside the JVM (no Python per row), so they fuse into
whole-stage generated code next to the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lexicons of the review sentiment signal: positive words, then negative words.
POSITIVE_WORDS = ("great", "excellent", "amazing", "wonderful", "fantastic", "love", "perfect", "delicious", "outstanding")
NEGATIVE_WORDS = ("terrible", "awful", "bad", "poor", "disappointing", "horrible", "worst", "waste")

# Topic keywords of the review mention flags.
SERVICE_WORDS = ("service", "server", "staff", "waiter")
FOOD_WORDS = ("food", "dish", "meal", "cuisine", "taste")
AMBIANCE_WORDS = ("ambiance", "atmosphere", "environment", "decor")
PRICE_WORDS = ("price", "cost", "expensive", "cheap", "value")

# Maximal runs of non-white-space characters, white space in the Unicode sense.
TOKEN_PATTERN = r"(?U)\S+"


def alternation(words: Iterable[str]) -> str:
    """A regex matching any of ``words`` literally, leftmost alternative first."""
    return "|".join(re.escape(w) for w in words)


def count_matches(text: Column, pattern: str) -> Column:
    """Non-overlapping left-to-right matches of ``pattern``; null for null text."""
    return F.regexp_count(text, F.lit(pattern)).cast("int")


def count_char(text: Column, ch: str) -> Column:
    """Occurrences of one literal character; null for null text."""
    return (F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("int")


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for an empty string, null for null."""
    return count_matches(text, TOKEN_PATTERN)


def tokens(text: Column) -> Column:
    """Array of white-space separated words (empty for an empty or null text)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """1 when ``text`` contains any of ``words`` as a substring, else 0 (also for null)."""
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def null_as_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def is_set(c: Column) -> Column:
    """An entity counts as given when it is neither null nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def strip(text: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def read_int(text: Column) -> Column:
    """An optional sign and decimal digits, after stripping, as an int; anything else is null."""
    t = strip(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
