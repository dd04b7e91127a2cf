"""The chunk index on shared storage: versioned parquet, keyed by (id, chunk_no).

Every build or refresh writes a new version folder below the index root and
never touches the ones before it; a version counts once Spark's commit has
written its ``_SUCCESS`` marker. Readers take the newest committed version,
so a run that fails midway leaves the previous index readable, and a re-run
replaces the index rather than appending to it. Old versions stay for the
owner of the storage to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mezze.sources import versions

INDEX_COLUMNS = (
    "id",
    "chunk_no",
    "text",
    "name",
    "cuisine",
    "location",
    "price_range",
    "rating",
    "review_count",
    "amenities",
    "attributes",
    "embedding",
)


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(name)
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str | None:
    names = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


new_version_path = versions.new_version_path


def write_index(chunks: DataFrame, root: str, partitions: int | None = None) -> str:
    """Write ``chunks`` as a new committed version, clustered by id and sorted by (id, chunk_no)."""
    path = new_version_path(root)
    out = chunks.select(*INDEX_COLUMNS)
    out = out.repartition(partitions, "id") if partitions else out.repartition("id")
    out.sortWithinPartitions("id", "chunk_no").write.mode("errorifexists").parquet(path)
    return path


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed index under ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed index under {root}")
    return spark.read.parquet(path)
