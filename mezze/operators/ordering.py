"""Order-dependent steps within a key, split so one hot key never lands in one task.

A key (a client, a thread) may hold a large share of all rows. Window
functions partitioned by the key alone would sort all of its rows in one
task, so every step here partitions by (key, time chunk) and carries the
little that crosses chunk borders through a per-chunk aggregate: one row per
key and chunk, which is small however hot the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = "1 hour"


def with_chunk(df: DataFrame, ts: str, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Tag rows with the start of their time chunk (``chunk`` is an interval such as '1 hour')."""
    return df.withColumn("_chunk", F.window(F.col(ts), chunk).start)


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def number_within_key(df: DataFrame, key: str, order: Sequence[str], ts: str, out: str = "turn",
                      chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Number rows 1, 2, ... within ``key`` in ``order`` (whose first column is the timestamp ``ts``).

    Local numbers inside each (key, chunk), plus the row count of the key's
    earlier chunks. Exact, and no task sees more than one chunk of a key.
    """
    tagged = with_chunk(df, ts, chunk)
    local = Window.partitionBy(key, "_chunk").orderBy(*_cols(order))
    tagged = tagged.withColumn("_local", F.row_number().over(local))
    sizes = tagged.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = tagged.join(offsets, [key, "_chunk"])
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_chunk", "_local", "_offset")


def carry_forward(df: DataFrame, key: str, order: Sequence[str], ts: str, columns: dict[str, str],
                  chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """For each column of ``columns`` add the one it names: the last non-null value in ``order`` up to the row, itself included.

    Within a (key, chunk) a running window finds it. Where the chunk has none yet, it is the last one of the key's
    earlier chunks, of which each leaves a single row.
    """
    tagged = with_chunk(df, ts, chunk)
    local = Window.partitionBy(key, "_chunk").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumns({f"_local_{c}": F.last(c, ignorenulls=True).over(local) for c in columns})
    place = F.struct(*_cols(order))
    left = tagged.groupBy(key, "_chunk").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_left_{c}") for c in columns])
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    left = left.select(key, "_chunk", *[F.last(f"_left_{c}", ignorenulls=True).over(before).alias(f"_carried_{c}") for c in columns])
    known = {out: F.coalesce(f"_local_{c}", f"_carried_{c}") for c, out in columns.items()}
    helpers = [f"_{part}_{c}" for part in ("local", "carried") for c in columns]
    return tagged.join(left, [key, "_chunk"]).withColumns(known).drop("_chunk", *helpers)


def gap_segments(df: DataFrame, key: str, order: Sequence[str], ts: str, gap_seconds: float,
                 out: str = "segment", chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Split each key's timeline where a row follows the previous one by ``gap_seconds`` or more.

    ``out`` is the timestamp that opens the row's segment. A state that only
    remembers the last ``gap_seconds`` is empty at every segment start, so
    segments can be processed independently and in parallel.
    """
    tagged = with_chunk(df, ts, chunk)
    local = Window.partitionBy(key, "_chunk").orderBy(*_cols(order))
    tagged = tagged.withColumn("_prev", F.lag(F.col(ts)).over(local))
    chunks = tagged.groupBy(key, "_chunk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w_chunks = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(w_chunks))
    tagged = tagged.join(chunks.select(key, "_chunk", "_prev_last"), [key, "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    micros = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    tagged = tagged.withColumn("_opens", prev.isNull() | (micros >= F.lit(int(gap_seconds * 1_000_000))))
    opened = F.when(F.col("_opens"), F.col(ts))
    running = Window.partitionBy(key, "_chunk").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("_in_chunk", F.max(opened).over(running))
    last_open = tagged.groupBy(key, "_chunk").agg(F.max(opened).alias("_chunk_open"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    last_open = last_open.withColumn("_carried", F.max("_chunk_open").over(earlier)).drop("_chunk_open")
    tagged = tagged.join(last_open, [key, "_chunk"])
    return tagged.withColumn(out, F.coalesce(F.col("_in_chunk"), F.col("_carried"))).drop(
        "_chunk", "_prev", "_prev_last", "_opens", "_in_chunk", "_carried"
    )
