"""Fill-in-the-middle: texts cut in three and put in a new order, so that a model learns to write what is missing between.

A text is a row of units: a word with the white space before it, or white space at the end. Two places are drawn per
document. One regular expression, made for the row, then takes prefix, middle and suffix in a single match: its groups
count as many units as each part has. They are possessive, so matching never goes back over units and needs no memory
for it, however long the text is.

``psm`` is prefix, suffix, middle and ``spm`` suffix, prefix, middle, each part behind its mark. The others stay ``plain``, as does
every text that is empty or contains a mark, so ``restored`` gives back the exact text from the result and its form. All draws depend
on the seed and the id alone: documents with the same id, null among them, are cut by the same draws. A null text counts as empty. An empty
table gives an empty result, and columns beside ``doc_id`` and ``text`` may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.sources.tables import table_path

SEED = 42
#: Of 100 texts so many are cut, and of 100 cut texts so many begin with the suffix.
CUT_SHARE = 50
SUFFIX_FIRST_SHARE = 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def infill(docs: DataFrame, seed: int = SEED, cut_share: int = CUT_SHARE, suffix_first_share: int = SUFFIX_FIRST_SHARE) -> DataFrame:
    """One row per document: doc_id, n (units of the text), form (plain, psm or spm) and text in that form."""
    one, two, cut, order = _draws(F.col("doc_id"), seed)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("source"))
    rows = rows.withColumn("n", F.regexp_count("source", F.lit(UNIT)).cast("long"))
    plain = (F.col("source") == "") | F.col("source").rlike(MARKS) | (cut % 100 >= cut_share)
    places = [one % (F.col("n") + 1), two % (F.col("n") + 1)]
    rows = rows.select(
        "*",
        F.when(plain, "plain").when(order % 100 < suffix_first_share, "spm").otherwise("psm").alias("form"),
        F.least(*places).alias("first"),
        F.greatest(*places).alias("second"),
    )
    counted = [F.concat(F.lit(f"({UNIT}{{"), units.cast("string"), F.lit("}+)")) for units in (F.col("first"), F.col("second") - F.col("first"))]
    pattern = F.concat(F.lit(r"(?s)\A"), *counted, F.lit("(.*+)"))
    new_order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    text = F.when(F.col("form") == "plain", F.col("source")).otherwise(F.regexp_replace("source", pattern, new_order))
    return rows.select("doc_id", "n", "form", text.alias("text"))


def parts(text: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a text that ``infill`` has cut; null if it is plain."""
    pieces = F.split(text, MARKS, -1)
    suffix_first = form == "spm"
    return F.when(
        form != "plain",
        F.struct(
            F.when(suffix_first, F.get(pieces, F.lit(2))).otherwise(F.get(pieces, F.lit(1))).alias("prefix"),
            F.get(pieces, F.lit(3)).alias("middle"),
            F.when(suffix_first, F.get(pieces, F.lit(1))).otherwise(F.get(pieces, F.lit(2))).alias("suffix"),
        ),
    )


def restored(text: Column, form: Column) -> Column:
    """The text before ``infill``."""
    cut = parts(text, form)
    return F.when(form == "plain", text).otherwise(F.concat(cut["prefix"], cut["middle"], cut["suffix"]))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's units, form and part lengths, with digests of the new text and of the text restored from it."""
    rows = infill(spark.read.parquet(table_path(tables_dir, "documents")))
    rows = rows.withColumn("cut", parts(F.col("text"), F.col("form")))
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.length("cut.prefix").cast("long").alias("prefix_chars"),
        F.length("cut.middle").cast("long").alias("middle_chars"),
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
