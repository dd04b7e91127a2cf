"""Readers for the catalog JSON export and the activity CSV exports, with declared types.

Both read distributed (JSON Lines and CSV split across tasks; a JSON array
is one document per file), parse with the declared schema, fail on anything
that does not fit, and write parquet only after the whole input parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mezze import schemas
from mezze.sources import versions


def _first_char(spark: SparkSession, path: str) -> str | None:
    line = spark.read.text(path).where(F.trim("value") != "").select(F.ltrim("value").alias("v")).first()
    return line["v"][:1] if line else None


def read_catalog_json(spark: SparkSession, path: str, layout: str = "auto") -> DataFrame:
    """The catalog from a JSON array file or JSON Lines, typed by the catalog schema; fails fast.

    ``layout`` is 'array', 'lines' or 'auto' (an array when the first
    non-blank character is '['). Unknown fields are ignored, missing ones
    are null. A text field that holds anything but text or null fails.
    """
    if layout == "auto":
        first = _first_char(spark, path)
        layout = "array" if first == "[" else "lines"
    # Read as a string, any JSON value would fit; a variant remembers what it was.
    texts = {f.name for f in schemas.CATALOG if isinstance(f.dataType, T.StringType)}
    read_as = T.StructType([T.StructField(f.name, T.VariantType() if f.name in texts else f.dataType) for f in schemas.CATALOG])
    reader = spark.read.schema(read_as).option("mode", "FAILFAST")
    if layout == "array":
        reader = reader.option("multiLine", "true")
    _check_single_values(spark.read.text(path, wholetext=layout == "array"))
    return reader.json(path).select(*[_text_only(f.name) if f.name in texts else F.col(f.name) for f in schemas.CATALOG])


def _text_only(name: str) -> Column:
    value = F.col(name)
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
        .when(kind == "STRING", F.variant_get(value, "$", "string"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} must be text, but is "), kind)).cast("string"))
        .alias(name)
    )


def _check_single_values(documents: DataFrame) -> None:
    """Fail if anything follows a document's JSON value, which the reader would pass over."""
    framed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(',"#end"]')), "array<string>")
    single = F.coalesce((F.size(framed) == 2) & (F.get(framed, F.lit(1)) == "#end"), F.lit(False))
    if not documents.where((F.trim("value") != "") & ~single).isEmpty():
        raise ValueError("the catalog export holds text that is not part of its JSON values")


def materialise(df: DataFrame) -> DataFrame:
    """Parse everything now, so a bad record fails before anything is written."""
    kept = df.persist()
    kept.count()
    return kept


def write_table(df: DataFrame, root: str) -> str:
    """Write a table as a new version under ``root``; readers see it once its commit finished."""
    return versions.write_version(df, root)


def ingest_catalog(spark: SparkSession, json_path: str, table_root: str, layout: str = "auto") -> DataFrame:
    """Read the catalog export and write it as the newest version of the catalog table."""
    parsed = materialise(read_catalog_json(spark, json_path, layout))
    return spark.read.parquet(write_table(parsed, table_root))


# ---------------------------------------------------------------- CSV exports

# The parser hands back this marker for an unquoted empty field, so it can become
# null while a quoted empty field stays an empty string.
UNQUOTED_EMPTY = "\u0000null\u0000"

CSV_TABLES = {
    "reviews": schemas.REVIEWS,
    "user_profiles": schemas.USERS,
    "dining_trends": schemas.TRENDS,
}


def _typed(c: str, dtype: T.DataType):
    col = F.col(f"`{c}`")
    if isinstance(dtype, T.DateType):
        return F.when(col.isNull(), F.lit(None).cast("date")).otherwise(F.to_date(col, "yyyy-MM-dd")).alias(c)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(col)
        return (
            F.when(col.isNull(), F.lit(None).cast("boolean"))
            .when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit(f"not a boolean in {c}: "), col)).cast("boolean"))
            .alias(c)
        )
    if isinstance(dtype, T.StringType):
        return col.alias(c)
    return col.cast(dtype).alias(c)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV export with a header, columns matched by header name and cast to ``schema``.

    Quoted fields may hold commas, quotes and line breaks. An empty field is
    null and a quoted empty field an empty string. A missing header or an
    unparseable value fails the job.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[_typed(f.name, f.dataType) for f in schema.fields])


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """(source, column, non_null, distinct_values) for every column of ``df``, from one aggregate."""
    aggs = []
    for c in df.columns:
        aggs += [F.count(F.col(c)).alias(f"n__{c}"), F.count_distinct(F.col(c)).alias(f"d__{c}")]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"n__{c}").alias("non_null"), F.col(f"d__{c}").alias("distinct_values"))
            for c in df.columns
        ]
    )
    return wide.select(F.lit(name).alias("source"), F.explode(entries).alias("e")).select(
        "source",
        "e.column",
        F.col("e.non_null").cast("long").alias("non_null"),
        F.col("e.distinct_values").cast("long").alias("distinct_values"),
    )


def ingest_activity(spark: SparkSession, csv_paths: dict[str, str], out_dir: str) -> DataFrame:
    """Read the three CSV exports, write them as tables under ``out_dir``, and profile them."""
    profiles = None
    for name, schema in CSV_TABLES.items():
        parsed = materialise(read_csv_export(spark, csv_paths[name], schema))
        written = write_table(parsed, f"{out_dir}/{name}")
        prof = column_profile(name, spark.read.parquet(written))
        profiles = prof if profiles is None else profiles.unionByName(prof)
    return profiles
