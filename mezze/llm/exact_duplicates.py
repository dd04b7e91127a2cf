"""Exact duplicates: only texts that a two-pass Bloom filter finds possibly repeated are shuffled.

Texts are equal when identical; a null text counts as empty. Of equal texts the row with the largest
``doc_id`` stays (a null id is smaller than any other). Rows that repeat both id and text are copies like
any others, so one of them stays. An empty table gives an empty result; columns beside ``doc_id`` and
``text`` may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.llm.repeats import possibly_repeated
from mezze.llm.tables import stored
from mezze.sources.tables import table_path


def label_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id (the copy that stays), group_size, kept, text_sha256.

    Texts are read once, into a narrow table of digests; both passes run over that.
    """
    digests = stored(
        docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "text-digests",
    )
    key = F.xxhash64("text_sha256")
    maybe = possibly_repeated(digests.select(key), digests.count()).maybe(key)
    flagged = digests.withColumn("maybe", maybe)
    single = flagged.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    several = flagged.where("maybe").drop("maybe")
    # Stored, so that the join can split the rows of a very frequent text among tasks.
    groups = stored(
        several.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")),
        "text-groups",
    )
    copies = several.join(groups, "text_sha256").select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )
    return single.unionByName(copies)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Possibly repeated rows are reduced to one
    per text before and after the shuffle; all others pass straight through."""
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64(text)
    maybe = possibly_repeated(docs.select(key), docs.count()).maybe(key)
    rows = docs.select(F.struct("*").alias("row"), maybe.alias("maybe"))
    last = (
        rows.where("maybe")
        .groupBy(F.sha2(F.coalesce("row.text", F.lit("")).cast("binary"), 256).alias("digest"))
        .agg(F.max(F.struct("row.doc_id", "row")).alias("last"))
    )
    return rows.where(~F.col("maybe")).select("row.*").unionByName(last.select("last.row.*"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return label_copies(spark.read.parquet(table_path(tables_dir, "documents")))
