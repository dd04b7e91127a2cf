"""Runs: stretches of a text in which a block of words repeats three times or more in a row.

Looping generators, pasted tables and broken crawls leave such stretches. The method is the dictionary of basic
factors. Every stretch of 1, 2, 4, 8 ... words gets a number that equal stretches of one text share; a number of twice
the length is made of two. Where a stretch of ``length`` words occurs again at most ``length`` words later, and not before,
the distance is a period of the text around it. Within a run all stretches lie at the same distance from their next
occurrence, so successive places with one distance make up the run, from its first word to its last. Each period is looked
for at one length only, the smallest that is not below it, so no run is found twice. Stretches that occur once in a text
have no part in longer ones that occur again and are left out early.

Words are what stands between ASCII white space. A run has the smallest period it can have, is not shorter than
``LEAST_WORDS`` words or ``LEAST_TIMES`` periods, and cannot be extended. Runs may overlap. A null or empty text has no words and
no run; ids play no part, so they may be null or repeat. An empty table gives an empty result, and columns beside
``doc_id`` and ``text`` may have any name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mezze.llm.tables import per_text

LEAST_WORDS = 24
LEAST_TIMES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Texts are worked on together up to this many characters; a longer text is worked on alone.
CHARS_AT_ONCE = 1 << 21
_WORDS = re.compile(WORD)


def _stretches(at: np.ndarray, period: np.ndarray, length: int) -> np.ndarray:
    """Start, length and period of each series of successive places with one distance to the next occurrence."""
    order = np.argsort(at)
    at, period = at[order], period[order]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1])])
    last = np.r_[first[1:], len(at)] - 1
    return np.stack([at[first], at[last] - at[first] + length + period[first], period[first]], 1)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of all runs among ``words``, in order of start and period.

    Equal words of one text have equal numbers, and different texts share no number, so nothing repeats across the end of
    a text. ``longest`` is the number of words of the longest text.
    """
    name, where = np.asarray(words, np.int64).copy(), np.arange(len(words))
    found, length = [np.zeros((0, 3), np.int64)], 1
    while len(where) > 1 and length // 2 < longest // LEAST_TIMES:
        at = where[np.argsort(name[where], kind="stable")]
        same = name[at[1:]] == name[at[:-1]]
        distance = at[1:] - at[:-1]
        near = same & (distance <= length) & (distance > length // 2)
        if near.any():
            found.append(_stretches(at[:-1][near], distance[near], length))
        number, again = np.cumsum(np.r_[True, ~same]), np.r_[same, False] | np.r_[False, same]
        name[:] = -1
        name[at[again]] = number[again]
        where = np.flatnonzero(name[:-length] >= 0)
        where = where[name[where + length] >= 0]
        name[where] = name[where] * (len(name) + 1) + name[where + length]
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_TIMES * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[list[str]]) -> np.ndarray:
    """All words of ``texts`` as numbers; each text has its own."""
    numbers, at = np.empty(sum(map(len, texts)), np.int64), 0
    fresh = count()
    for words in texts:
        known: dict[str, int] = defaultdict(fresh.__next__)
        numbers[at : at + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        at += len(words)
    return numbers


def _without_repeats(words: list[str], runs: np.ndarray) -> str:
    """The words outside of runs and those of each run's first period."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return " ".join(words)


def _together(texts: list[str | None]) -> Iterator[list[list[str]]]:
    """The words of the texts, some texts at a time."""
    some, chars = [], 0
    for text in texts:
        if some and chars + len(text or "") > CHARS_AT_ONCE:
            yield some
            some, chars = [], 0
        some.append(_WORDS.findall(text or ""))
        chars += len(text or "")
    if some:
        yield some


def runs_of_texts(texts: list[str | None]) -> dict[str, list]:
    """``runs`` and ``collapsed`` for each text."""
    listed, collapsed = [], []
    for some in _together(texts):
        ends = np.cumsum([len(words) for words in some])
        runs = find_runs(_numbered(some), max(map(len, some)))
        parts = np.split(runs, np.searchsorted(runs[:, 0], ends[:-1]))
        for words, end, own in zip(some, ends, parts):
            own = own - [end - len(words), 0, 0]
            listed.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
            collapsed.append(_without_repeats(words, own))
    return {"runs": listed, "collapsed": collapsed}


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``runs`` (start, length and period in words, by start and period) and ``collapsed``, the
    words of the text, joined by single spaces, with one period left of each run."""
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return per_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), schema, lambda: runs_of_texts)


def most_periods(runs: Column) -> Column:
    """The run with the most periods, fractions of one included; of equal ones the first, then that with the shortest period."""

    def order(a: Column, b: Column) -> Column:
        fewer = b["length"] * a["period"] - a["length"] * b["period"]
        first = F.when(fewer != 0, fewer).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(first).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the one with the most periods, and digests of all runs and of the text without them."""
    found = periodic_runs(docs).withColumn("top", most_periods(F.col("runs")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
