"""Intermediate tables in the cluster's shared folder, and row handling the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mezze.session import scratch_path

SLICE_ROWS = 512


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back: later steps neither recompute it
    nor lose it with an executor. The folder's owner decides how long such tables stay."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a fixed split of documents into folds. A null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def per_text(
    docs: DataFrame, schema: str, make: Callable[[], Callable[[list[str | None]], dict[str, list]]]
) -> DataFrame:
    """Compute columns from each row's ``text`` in Python, a slice of rows at a time.

    ``docs`` has the column ``text`` and any others, which pass through unchanged and come first in ``schema``.
    ``make`` runs once per task and returns a function from a list of texts to the new columns.
    """

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                made = compute(batch.column("text").to_pylist())
                kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
                yield pa.RecordBatch.from_pydict(kept | made, schema=arrow)

    return docs.mapInArrow(run, schema)
