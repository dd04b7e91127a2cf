"""Streaming forms of the service metrics, rating predictions and discovery.

Sources are parquet folders read in file order. Nothing is dropped for being late: repeated deliveries are
recognised by what the sink already holds for their day, not by a window of recent ids. Sinks ignore what a crash
leaves half-written, so a restart from the checkpoint neither loses nor doubles output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze import schemas
from mezze.operators import activity as act
from mezze.operators import discovery
from mezze.operators import requests as rq
from mezze.session import cut_lineage
from mezze.streaming.sinks import DailySink, day_of


def _source(spark: SparkSession, path: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str):
    q = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---------------------------------------------------------------- metrics

DAY_SCHEMA = (
    "total_requests long, search_requests long, predict_requests long, errors long, "
    "latency_sum double, latency_count long, first_ts timestamp, last_ts timestamp"
)


def start_metrics(spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1):
    """Maintain daily service metrics over an access-log stream.

    Lines are stored by the day of their own time, so copies of a line always meet, and each micro-batch
    renews only the days that it has lines of.
    """
    lines = DailySink(spark, f"{out_dir}/lines", ("request_id",), _log_columns())
    days = _daily_metrics(spark, out_dir)

    def renew(batch: DataFrame, epoch_id: int) -> None:
        stamped = batch.withColumn("day", day_of(F.col("ts"))).persist()
        touched = _days(stamped)
        if touched:
            lines.write(stamped, epoch_id)
            days.write(lines.read(touched.__contains__).groupBy("day").agg(*act.metric_parts()), epoch_id)
        stamped.unpersist()

    return _run(_source(spark, log_dir, schemas.API_LOG, files_per_batch), renew, checkpoint)


def _days(rows: DataFrame) -> set[int]:
    return {r["day"] for r in rows.select("day").distinct().collect()}


def _log_columns() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.API_LOG.fields)


def _daily_metrics(spark: SparkSession, out_dir: str) -> DailySink:
    return DailySink(spark, f"{out_dir}/days", ("day",), DAY_SCHEMA)


def latest_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    return act.sum_metric_parts(_daily_metrics(spark, out_dir).read())


# ---------------------------------------------------------------- rating predictions

REPORT_SCHEMA = (
    "request_id long, restaurant_id long, status string, restaurant_name string, predicted_rating double, "
    "actual_rating double, confidence string"
)


def _answer_once(rows: DataFrame, sink: DailySink, answer: Callable[[DataFrame], DataFrame], checkpoint: str):
    """Answer each request that the sink holds no answer to."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Checkpoints have as many partitions as their rows need; cached rows would keep those of the shuffle, and so would all that follows.
        stamped = cut_lineage(batch.dropDuplicates(["request_id"]).withColumn("day", day_of(F.col("received_at"))))
        done = sink.read(_days(stamped).__contains__).select("request_id")
        new = cut_lineage(stamped.join(done, "request_id", "left_anti"))
        if not new.isEmpty():
            sink.write(answer(new.drop("day")).join(new.select("request_id", "day"), "request_id"), epoch_id)

    return _run(rows, write, checkpoint)


def start_predictions(spark: SparkSession, requests_dir: str, report: Callable[[DataFrame], DataFrame], max_id: int | None,
                      out_dir: str, checkpoint: str, files_per_batch: int = 1):
    """Answer each accepted prediction request once; ``report(new_requests)`` builds the rows."""
    requests = _source(spark, requests_dir, schemas.PREDICT_REQUESTS, files_per_batch)
    checked = rq.validate_predict(requests, max_id, dedupe=False).where("valid").select(
        "request_id", "received_at", "client_id", "restaurant_id"
    )
    return _answer_once(checked, _answers(spark, out_dir, REPORT_SCHEMA), report, checkpoint)


def _answers(spark: SparkSession, out_dir: str, schema: str | None = None) -> DailySink:
    return DailySink(spark, out_dir, ("request_id",), schema)


def latest_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return _answers(spark, out_dir, REPORT_SCHEMA).read().drop("day")


# ---------------------------------------------------------------- discovery


def start_discovery(spark: SparkSession, requests_dir: str, replies: DataFrame, catalog: DataFrame,
                    index: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int = 1):
    """Run discovery on each micro-batch of new accepted search requests, one result row per request."""
    requests = _source(spark, requests_dir, schemas.SEARCH_REQUESTS, files_per_batch)
    checked = rq.validate_search(requests, dedupe=False).where("valid").select(
        "request_id", "received_at", "client_id", "thread_id", "query"
    )

    def results(new: DataFrame) -> DataFrame:
        return discovery.run_discovery(rq.rewrite_queries(new, replies), catalog, index)["results"]

    return _answer_once(checked, _answers(spark, out_dir), results, checkpoint)


def latest_discovery(spark: SparkSession, out_dir: str) -> DataFrame:
    return _answers(spark, out_dir).read().drop("day")
