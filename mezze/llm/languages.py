"""Language identification by compression.

For each language a zstandard dictionary of raw text is gathered. A text belongs to the language whose
dictionary compresses it best. Texts are compressed in pieces, so that the dictionary counts from the first
word to the last.

A dictionary holds ``SNIPPET`` characters, from any place, of at most ``SLOTS`` texts of its language; every text
to identify is compressed whole. The score is the share of the best dictionary's saving that the second best
does not reach: near zero where the margin is narrow. A null text, or one without any letter, is ``und``
with score 0, and so is every text if no language was learned. Ties go to the language with more texts.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.llm.tables import id_remainder, per_text
from mezze.sources.tables import table_path

SLOTS = 256
SNIPPET = 1_000
PIECE = 4_096
LEVEL = 3
LEAST_SCORE = 0.1
UNKNOWN = "und"


def learn_dictionaries(docs: DataFrame, slots: int = SLOTS) -> dict[str, bytes]:
    """Raw text by language, the most frequent language first, from ``docs`` (doc_id, text, lang)."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    # The row with the smallest hash in each slot: a fixed sample that needs no sorting by language.
    chosen = (
        known.groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot"))
        .agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(1)), "doc_id")).alias("first"), F.count("*").alias("n"))
        .select("lang", F.col("first.doc_id").alias("doc_id"), "n")
    )
    # Texts may begin alike, with a header or licence; so the hash also chooses where the snippet starts.
    start = (1 + F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - SNIPPET + 1, F.lit(1)))).cast("int")
    rows = known.select("doc_id", "lang", F.substring(F.col("text"), start, F.lit(SNIPPET)).alias("snippet")).join(F.broadcast(chosen), ["doc_id", "lang"])
    snippets: dict[str, list[str]] = {}
    counts: dict[str, int] = {}
    for row in rows.orderBy("lang", "doc_id", "snippet").collect():
        snippets.setdefault(row["lang"], []).append(row["snippet"])
        counts[row["lang"]] = counts.get(row["lang"], 0) + row["n"]
    return {lang: "\n".join(snippets[lang]).encode() for lang in sorted(snippets, key=lambda x: (-counts[x], x))}


class Identifier:
    """Compressors with one dictionary each, and one without."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = list(dictionaries)
        self.compressors = [zstandard.ZstdCompressor(level=LEVEL)]
        for raw in dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary))

    def identify(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.encode("utf-8", "surrogatepass")
        pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
        plain, *sizes = [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]
        best = int(np.argmin(sizes))
        others = [s for k, s in enumerate(sizes) if k != best]
        second = min(others, default=plain)
        return self.languages[best], float(min(max((second - sizes[best]) / max(plain - sizes[best], 1), 0), 1))


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_score: float = LEAST_SCORE) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, and accepted (the margin is wide enough to rely on)."""

    def make():
        identify = Identifier(dictionaries).identify

        def compute(texts):
            found = [identify(t) for t in texts]
            return {"lang_pred": [x for x, _ in found], "score": [s for _, s in found]}

        return compute

    named = per_text(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", make)
    return named.withColumn("accepted", F.col("score") >= least_score)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned outside the quarter of the ids that is held out for tests."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    named = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
