"""The per-client rate limit over request streams, judged in event-time order.

The decisions taken so far are kept in the sink, not in a window that closes, so a request may arrive
however late. Each micro-batch goes back to the earliest new request of every client in it: all later
requests of that client are judged again, after those still admitted within the window before. Decisions are
read back from the day of the batch's earliest request on, so a batch costs as much as it is late, however old the stream.
Revised decisions are written beside the old ones, and readers take the newest per request, so the result
always equals the batch replay of everything received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze import schemas
from mezze.operators import activity as act
from mezze.operators import requests as rq
from mezze.session import cut_lineage
from mezze.streaming.sinks import DailySink, day_of

DECISION_SCHEMA = (
    "endpoint string, request_id long, client_id string, received_at timestamp, window_count int, "
    "admitted boolean, thread_id string, query string"
)
_KEYS = ("endpoint", "request_id")
_REQUEST = ("endpoint", "request_id", "client_id", "received_at", "thread_id", "query")


def accepted_stream(search: DataFrame, predict: DataFrame, max_id: int | None) -> DataFrame:
    """Valid requests of both endpoints from the two streams (repeats are removed against the sink)."""
    s = rq.validate_search(search, dedupe=False).where("valid").select(*_REQUEST)
    p = rq.validate_predict(predict, max_id, dedupe=False).where("valid").select(
        "endpoint", "request_id", "client_id", "received_at",
        F.lit(None).cast("string").alias("thread_id"), F.lit(None).cast("string").alias("query"),
    )
    return s.unionByName(p)


def revised_decisions(new: DataFrame, decided: DataFrame, limits: dict[str, int] | None = None,
                      window_seconds: float = act.WINDOW_SECONDS) -> DataFrame:
    """Decisions for ``new`` requests and for those in ``decided`` that they may change."""
    new = cut_lineage(new.dropDuplicates(list(_KEYS)).join(decided, list(_KEYS), "left_anti").select(*_REQUEST))
    since = new.groupBy("client_id").agg(F.min("received_at").alias("since"))
    window = F.make_dt_interval(secs=F.lit(float(window_seconds)))
    near = decided.join(since, "client_id").where(F.col("received_at") > F.col("since") - window)
    # Before the earliest new request only admitted ones count, and judged again they are admitted again.
    judged_again = near.where((F.col("received_at") >= F.col("since")) | F.col("admitted"))
    # Stored, because the audit goes over its rows several times and would read back the decisions each time.
    rows = cut_lineage(judged_again.select(*_REQUEST, (F.col("received_at") >= F.col("since")).alias("open")).unionByName(
        new.withColumn("open", F.lit(True))
    ))
    judged = act.rate_limit_audit(rows, limits, window_seconds).select(*_KEYS, "window_count", "admitted")
    return rows.where("open").join(judged, list(_KEYS)).select(
        "endpoint", "request_id", "client_id", "received_at", "window_count", "admitted", "thread_id", "query"
    )


def start_admission(spark: SparkSession, search_dir: str, predict_dir: str, max_id: int | None, out_dir: str,
                    checkpoint: str, files_per_batch: int = 1):
    """Run the admission stream over everything now in the source folders, then stop."""
    sink = _decisions(spark, out_dir)
    search = spark.readStream.schema(schemas.SEARCH_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(search_dir)
    predict = spark.readStream.schema(schemas.PREDICT_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(predict_dir)

    def decide(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        earliest = batch.agg(F.min(F.unix_seconds("received_at"))).first()[0]
        if earliest is not None:
            since = (earliest - act.WINDOW_SECONDS) // 86400
            revised = revised_decisions(batch, sink.read(lambda day: day >= since))
            sink.write(revised.withColumn("day", day_of(F.col("received_at"))), epoch_id)
        batch.unpersist()

    q = (
        accepted_stream(search, predict, max_id)
        .writeStream.foreachBatch(decide)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def _decisions(spark: SparkSession, out_dir: str) -> DailySink:
    return DailySink(spark, out_dir, _KEYS, DECISION_SCHEMA)


def latest_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return _decisions(spark, out_dir).read().select("endpoint", "request_id", "client_id", "received_at", "window_count", "admitted")


def thread_histories(spark: SparkSession, out_dir: str) -> DataFrame:
    """Thread histories of the admitted search requests in the sink's newest decisions."""
    decided = _decisions(spark, out_dir).read()
    msgs = decided.where("admitted AND endpoint = 'search'").select("thread_id", "request_id", "received_at", "query")
    return act.thread_history(msgs)
