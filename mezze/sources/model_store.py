"""Saving and loading the rating model bundle on shared storage.

A bundle is the fitted category codes plus the scorer pipeline (scaling
with training statistics, feature assembly in training order, boosted
trees). Each save goes to a new version folder and is marked complete only
after both parts are written, so a half-written save is never loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from mezze.operators.model import new_version_name

COMPLETE_MARKER = "_COMPLETE"


@dataclass
class RatingModel:
    codes: PipelineModel
    scorer: PipelineModel
    #: The number of restaurants it was fitted on, if that was recorded.
    n_train: int | None = None

    def categories(self) -> list[list[str]]:
        """The values of each encoded column, in the order of their codes."""
        return [list(stage.labelsArray[0]) for stage in self.codes.stages[:-1]]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def save_model(spark: SparkSession, bundle: RatingModel, root: str) -> str:
    """Write ``bundle`` as a new complete version under ``root``; returns the version path."""
    path = f"{root.rstrip('/')}/{new_version_name()}"
    bundle.codes.write().save(f"{path}/codes")
    bundle.scorer.write().save(f"{path}/scorer")
    fs, p, jvm = _fs(spark, path)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(p, COMPLETE_MARKER), False)
    if bundle.n_train is not None:
        out.writeBytes(str(bundle.n_train))
    out.close()
    return path


def complete_version(spark: SparkSession, root: str) -> str | None:
    """The newest version under ``root`` whose save finished, or None."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return None
    done = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMPLETE_MARKER)):
            done.append(name)
    return f"{root.rstrip('/')}/{sorted(done)[-1]}" if done else None


def load_model(spark: SparkSession, root: str) -> RatingModel:
    path = complete_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete rating model under {root}")
    fs, p, jvm = _fs(spark, path)
    marker = fs.open(jvm.org.apache.hadoop.fs.Path(p, COMPLETE_MARKER))
    n_train = marker.readLine()
    marker.close()
    return RatingModel(PipelineModel.load(f"{path}/codes"), PipelineModel.load(f"{path}/scorer"), int(n_train) if n_train else None)
