"""Mixing sources to target weights, by weighted sampling without replacement.

Each source has a target number of words. As often as the target holds the whole source, every document is
taken (a complete epoch). The rest is drawn: a document gets the key -ln(u) / weight from a uniform hash u and
its quality weight, and the smallest keys are taken until their words add up to the rest. Of the document that
crosses the mark, ``mixture`` counts the words still due; ``mix`` passes documents on whole or not at all.

A document's quality weight is the share of letters and white space in its text. Keys depend on the id and
the text alone, so reruns agree.

No source is ever sorted whole. Keys fall into buckets; the words of all buckets are summed, and only the one
bucket per source in which the mark lies is ordered. Documents then compare their key with the mark.

A null text counts as empty. Empty texts have no words to take; they come with each complete epoch. A null
source is a source like any other. Rows equal in id and text tie, and share what is left at the mark. An
empty table gives an empty mix.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mezze.llm.tables import stored
from mezze.sources.tables import table_path

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
LEAST_QUALITY = 0.05
_WORD = r"[^\x20\x09-\x0D]+"


def _measured(text: Column, doc_id: Column, buckets: int) -> dict[str, Column]:
    """A document's words and its key: ``bucket`` and ``order`` rise together."""
    text = F.coalesce(text, F.lit(""))
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    quality = F.greatest(1 - other / F.greatest(F.length(text), F.lit(1)), F.lit(LEAST_QUALITY))
    tie = F.xxhash64(doc_id, text)
    uniform = (F.shiftrightunsigned(tie, 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / quality
    return {
        "size": F.regexp_count(text, F.lit(_WORD)).cast("long"),
        "bucket": F.least(F.floor((1 - F.exp(-key)) * buckets), F.lit(buckets - 1)).cast("long"),
        "order": F.struct(key.alias("key"), tie.alias("tie")),
    }


def _targets(sources: DataFrame) -> DataFrame:
    """Share the words to take among sources by weight; what exceeds a source's limit goes to the others by weight.

    Sources reach their limit in the order of limit / weight, so running sums over that order give the level
    (words per unit of weight) at which the shares add up. There is one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, WEIGHTS))[(F.row_number().over(by_name) - 1) % len(WEIGHTS)]
    limited = sources.withColumn("weight", weight).withColumn("limit", MAX_EPOCHS * F.col("source_size"))
    everything = Window.partitionBy()
    below = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(below), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0))
    levels = limited.withColumn("level", left / weights)
    holds = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("level", F.max(holds).over(everything)).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def _plan(sized: DataFrame) -> DataFrame:
    """One row per source: its target, complete epochs, and the mark (key and words left there) for the rest."""
    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "bucket-words")
    sources = _targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("long")
    sources = sources.withColumn("epochs", epochs).withColumn(
        "rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")
    )
    sources = stored(sources, "source-targets")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    marked = (
        buckets.withColumn("before", before)
        .withColumnRenamed("source", "name")
        .join(sources, F.col("name").eqNullSafe(F.col("source")))
        .where("before < rest and rest <= before + words")
        .select("name", "bucket", F.col("rest") - F.col("before"))
        .toDF("name", "mark_bucket", "wanted")
    )
    marked = stored(marked, "marked-buckets")
    inside = sized.join(marked, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("mark_bucket")))
    tied = inside.groupBy("name", "order", "wanted").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    so_far = F.sum("words").over(Window.partitionBy("name").orderBy("order")) - F.col("words")
    marks = (
        tied.withColumn("left", F.col("wanted") - so_far)
        .where("left > 0 and left <= words")
        .select("name", F.col("order").alias("mark"), F.floor(F.col("left") / F.col("rows")).alias("at_mark"))
    )
    return stored(sources.join(marks, F.col("source").eqNullSafe(F.col("name")), "left").drop("name"), "mix-plan")


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's plan and ``part``: the words that it gives beyond complete epochs (null: none at all)."""
    plan = plan.withColumnRenamed("source", "plan_source")
    part = F.when(F.col("order") < F.col("mark"), F.col("size")).when(F.col("order") == F.col("mark"), F.col("at_mark"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("part", part)


def _buckets(docs: DataFrame) -> int:
    return max(256, isqrt(docs.count()))


def mixture(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size and source_size in words, the source's target, and the words taken."""
    sized = stored(docs.select("doc_id", "source", *_named(_measured(F.col("text"), F.col("doc_id"), _buckets(docs)))), "sized-documents")
    taken = F.col("epochs") * F.col("size") + F.coalesce("part", F.lit(0))
    return _planned(sized, _plan(sized)).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents, with all columns of ``docs``: each as often as it is taken, and always whole. The document at a
    source's mark is in if at least half of its words are due; so are rows that tie with it, or none of them."""
    measured = _measured(F.col("text"), F.col("doc_id"), _buckets(docs))
    sized = stored(docs.select("source", *_named(measured)), "sized-documents")
    whole = F.struct(*[F.col(c) for c in docs.columns])
    rows = _planned(docs.select("source", *_named(measured), whole.alias("row")), _plan(sized))
    once_more = F.coalesce((F.col("part") > 0) & (2 * F.col("part") >= F.col("size")), F.lit(False))
    copies = F.array_repeat("row", (F.col("epochs") + once_more.cast("int")).cast("int"))
    return rows.select(F.explode(copies).alias("row")).select("row.*")


def _named(columns: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in columns.items()]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mixture(spark.read.parquet(table_path(tables_dir, "documents")))
