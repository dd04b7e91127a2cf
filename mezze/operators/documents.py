"""Catalog documents: labelled rendering and chunking."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mezze.functions import splitting
from mezze.functions import text as tx
from mezze.schemas import DOCUMENT_METADATA

# Labels of the ten document lines, in order, with the catalog field each shows.
DOCUMENT_LINES = (
    ("Restaurant Name: ", "name"),
    ("Cuisine Type: ", "cuisine"),
    ("Location: ", "location"),
    ("Price Range: ", "price_range"),
    ("Description: ", "description"),
    ("Amenities: ", "amenities"),
    ("Attributes: ", "attributes"),
    ("Opening Hours: ", "opening_hours"),
    ("Rating: ", "rating"),
    ("Review Count: ", "review_count"),
)
MISSING = "None"


def _shown(field: str) -> Column:
    c = F.col(field)
    if field == "rating":
        return F.concat(F.coalesce(c.cast("string"), F.lit(MISSING)), F.lit("/5.0"))
    return F.coalesce(c.cast("string"), F.lit(MISSING))


def document_text() -> Column:
    """The ten labelled lines of a catalog row, joined by newlines."""
    return F.concat_ws("\n", *[F.concat(F.lit(label), _shown(field)) for label, field in DOCUMENT_LINES])


def render_documents(catalog: DataFrame) -> DataFrame:
    """id, the labelled document text, and the searchable metadata columns."""
    return catalog.select("id", document_text().alias("text"), *DOCUMENT_METADATA)


def _split_batches(size: int, overlap: int):
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: splitting.split_text(t, size, overlap))

    return split


def chunk_documents(
    docs: DataFrame, size: int = splitting.CHUNK_SIZE, overlap: int = splitting.CHUNK_OVERLAP
) -> DataFrame:
    """One row per chunk: every input column, plus chunk_no (from 0) with text replaced by the chunk.

    Documents of at most ``size`` characters are one stripped chunk and never
    leave the JVM; only longer ones go through the splitter, in Arrow batches.
    """
    length = F.length("text")
    short = docs.where(length <= size).select(
        "*", F.posexplode(F.when(tx.strip(F.col("text")) != "", F.array(tx.strip(F.col("text"))))).alias("chunk_no", "_chunk")
    )
    splitter = F.pandas_udf(_split_batches(size, overlap), "array<string>")
    long = docs.where(length > size).select("*", F.posexplode(splitter(F.col("text"))).alias("chunk_no", "_chunk"))
    both = short.unionByName(long)
    rest = [c for c in docs.columns if c not in ("id", "text")]
    return both.select("id", F.col("chunk_no").cast("int").alias("chunk_no"), F.col("_chunk").alias("text"), *rest)
