"""Versioned folders: every write goes to a new folder below a table's root, readers take the newest complete one.

Nothing is ever overwritten or deleted, so a failed write leaves the
previous version readable and no job removes files it did not create.
A version is complete once Spark's commit has written its ``_SUCCESS`` file.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def complete_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[str]:
    """Names of the complete version folders under ``root``, oldest first."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
            names.append(name)
    return sorted(names)


def latest_path(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    names = complete_versions(spark, root, marker)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as parquet into a fresh version folder under ``root``; returns its path."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    path = latest_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(path)
