"""Stream sinks: rows kept by the day of their event, so that a micro-batch reads back only the days that concern it.

Each attempt at a micro-batch writes a folder of its own, with one part per day, and counts once Spark has marked it as
complete. What a crash leaves half-written is never read, and the batch is worked out again after the restart. Rows are not
changed in place: readers take the newest one per key. Hours that get no more events are never read again, so the cost of a
batch does not grow with the age of the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def day_of(time: Column) -> Column:
    """Whole days since 1970."""
    return F.floor(F.unix_seconds(time) / 86400).cast("long")


class DailySink:
    """The complete attempts below ``out_dir``. ``schema`` lists the columns but ``day``; by default it is read from the files."""

    def __init__(self, spark: SparkSession, out_dir: str, keys: tuple[str, ...], schema: str | None = None) -> None:
        self.spark, self.out_dir, self.keys, self.schema = spark, out_dir.rstrip("/"), keys, schema
        self.parts: dict[int, list[str]] = {}
        for marker in self._glob(f"{self.out_dir}/epoch=*/attempt=*/_SUCCESS"):
            self._add(marker.removesuffix("/_SUCCESS"))

    def _glob(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().toString() for status in found or []]

    def _add(self, attempt: str) -> None:
        for part in self._glob(f"{attempt}/day=*"):
            self.parts.setdefault(int(part.rpartition("=")[2]), []).append(part)

    def write(self, rows: DataFrame, epoch_id: int) -> None:
        """Add ``rows``, which have the column ``day``, as one attempt at a micro-batch."""
        attempt = f"{self.out_dir}/epoch={epoch_id}/attempt=a{uuid.uuid4().hex}"
        rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(attempt)
        self._add(attempt)

    def read(self, wanted: Callable[[int], bool] = lambda day: True) -> DataFrame:
        """The newest row per key in the wanted days."""
        paths = [path for day, parts in self.parts.items() if wanted(day) for path in parts]
        columns = f"{self.schema or ', '.join(f'{k} long' for k in self.keys)}, epoch long, attempt string, day long"
        if not paths:
            return self.spark.createDataFrame([], columns).drop("epoch", "attempt")
        reader = self.spark.read.schema(columns) if self.schema else self.spark.read
        rows = reader.option("basePath", paths[0].rsplit("/", 3)[0]).parquet(*paths)
        newest = Window.partitionBy(*self.keys).orderBy(F.col("epoch").desc(), F.col("attempt").desc())
        return rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn", "epoch", "attempt")
