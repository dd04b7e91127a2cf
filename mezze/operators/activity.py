"""Keyed state over request logs: rate-limit replay, thread histories, service metrics."""

from __future__ import annotations

import functools
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mezze.functions import text as tx
from mezze.operators import ordering
from mezze.operators import requests as rq
from mezze.schemas import ENTITY_FIELDS

WINDOW_SECONDS = 60
SEARCH_LIMIT = 30
PREDICT_LIMIT = 60

AUDIT_SCHEMA = "endpoint string, request_id long, client_id string, received_at timestamp, window_count int, admitted boolean"
_AUDIT_ORDER = ("received_at", "endpoint", "request_id")


def admit_in_order(times_us: np.ndarray, limits: np.ndarray, window_us: int) -> tuple[np.ndarray, np.ndarray]:
    """The sliding-window admission fold over one client's requests, already in order.

    A request is admitted when fewer than its limit of earlier *admitted*
    requests fall within the window before it; rejected requests use no quota.
    Returns the window counts and admission flags.
    """
    held: deque[int] = deque()
    counts = np.empty(len(times_us), dtype=np.int32)
    admitted = np.empty(len(times_us), dtype=bool)
    for i, (t, limit) in enumerate(zip(times_us.tolist(), limits.tolist())):
        while held and t - held[0] >= window_us:
            held.popleft()
        counts[i] = len(held)
        ok = len(held) < limit
        admitted[i] = ok
        if ok:
            held.append(t)
    return counts, admitted


def _fold_sorted(batches, window_us: int):
    """Fold rows arriving sorted by (client_id, segment, time, endpoint, request_id), batch after batch.

    The window state resets at every new (client, segment); a segment split
    across Arrow batches carries its state over. Settled requests fill the
    window, always admitted, and are not returned.
    """
    held: deque[int] = deque()
    current = None
    for pdf in batches:
        n = len(pdf)
        counts = np.empty(n, dtype=np.int32)
        admitted = np.empty(n, dtype=bool)
        clients = pdf["client_id"].tolist()
        segments = pdf["segment"].tolist()
        times = pdf["_t"].tolist()
        limits = pdf["_limit"].tolist()
        settled = pdf["_settled"].to_numpy(dtype=bool)
        for i in range(n):
            key = (clients[i], segments[i])
            if key != current:
                current = key
                held.clear()
            t = times[i]
            while held and t - held[0] >= window_us:
                held.popleft()
            counts[i] = len(held)
            ok = settled[i] or len(held) < limits[i]
            admitted[i] = ok
            if ok:
                held.append(t)
        folded = pd.DataFrame(
            {
                "endpoint": pdf["endpoint"].to_numpy(),
                "request_id": pdf["request_id"].to_numpy(),
                "client_id": pdf["client_id"].to_numpy(),
                "received_at": pdf["received_at"],
                "window_count": counts,
                "admitted": admitted,
            }
        )
        yield folded[~settled]


def settled_counts(requests: DataFrame, window_us: int) -> DataFrame:
    """Find the requests whose window count needs no replay.

    ``requests`` has ``_t`` (microseconds) and ``_limit``. A request is surely
    admitted when even all requests of the window before it stay below its
    limit. Where that holds for a whole window, the plain count is the window
    count: the request is ``_settled``, with ``_count``. Requests that are less
    than a window away from a doubtful one are ``_contested``. Timelines are cut
    into slices of ten windows that overlap by as much as these counts look at.
    """
    def slice_of(t: Column) -> Column:
        return F.floor(t / (10 * window_us))

    t = F.col("_t")
    copies = requests.withColumn("_slice", F.explode(F.array_distinct(F.array(slice_of(t - window_us), slice_of(t + 2 * window_us)))))
    by_time = Window.partitionBy("client_id", "_slice").orderBy("_t")
    in_order = Window.partitionBy("client_id", "_slice").orderBy("_t", "endpoint", "request_id")
    back = by_time.rangeBetween(1 - window_us, 0)
    around = by_time.rangeBetween(1 - window_us, window_us - 1)
    before = F.count(F.lit(1)).over(by_time.rangeBetween(1 - window_us, -1))
    same_time_before = F.row_number().over(in_order) - F.rank().over(by_time)
    counted = copies.withColumn("_count", (before + same_time_before).cast("int")).withColumn(
        "_doubtful", F.count(F.lit(1)).over(back) > F.col("_limit")
    )
    judged = counted.withColumn("_settled", ~F.max("_doubtful").over(back)).withColumn("_contested", F.max("_doubtful").over(around))
    return judged.where(F.col("_slice") == slice_of(t)).drop("_slice", "_doubtful")


def rate_limit_audit(
    requests: DataFrame,
    limits: dict[str, int] | None = None,
    window_seconds: float = WINDOW_SECONDS,
    chunk: str = ordering.DEFAULT_CHUNK,
) -> DataFrame:
    """Replay the per-client limit over (endpoint, request_id, client_id, received_at) rows.

    Where a client stays below its limits, plain window counts settle its
    requests. The others are folded in order, together with those of the window
    before them. That timeline is cut at gaps of at least the window, where the
    fold's state is provably empty, and the segments are folded in sorted
    partitions. Only a client that stays at its limit is one long segment.
    """
    limits = limits or {"search": SEARCH_LIMIT, "predict": PREDICT_LIMIT}
    limit_col = None
    for endpoint, n in limits.items():
        cond = F.col("endpoint") == endpoint
        limit_col = F.when(cond, n) if limit_col is None else limit_col.when(cond, n)
    window_us = int(window_seconds * 1_000_000)
    base = requests.select("endpoint", "request_id", "client_id", "received_at").where("received_at is not null")
    judged = settled_counts(base.withColumn("_limit", limit_col.otherwise(0)).withColumn("_t", F.unix_micros("received_at")), window_us)
    settled = judged.where("_settled").select(
        "endpoint", "request_id", "client_id", "received_at", F.col("_count").alias("window_count"), F.lit(True).alias("admitted")
    )
    contested = judged.where("_contested").drop("_count", "_contested")
    segmented = ordering.gap_segments(contested, "client_id", _AUDIT_ORDER, "received_at", window_seconds, chunk=chunk)
    ordered = segmented.repartition("client_id", "segment").sortWithinPartitions(
        "client_id", "segment", "_t", "endpoint", "request_id"
    )
    folded = ordered.select(
        "endpoint", "request_id", "client_id", "received_at", "segment", "_t", "_limit", "_settled"
    ).mapInPandas(lambda it: _fold_sorted(it, window_us), schema=AUDIT_SCHEMA)
    return settled.unionByName(folded)


def thread_history(messages: DataFrame, chunk: str = ordering.DEFAULT_CHUNK) -> DataFrame:
    """Number each thread's messages by (received_at, request_id); the message is the query as received."""
    numbered = ordering.number_within_key(
        messages.select("thread_id", "request_id", "received_at", "query"),
        "thread_id",
        ("received_at", "request_id"),
        "received_at",
        out="turn",
        chunk=chunk,
    )
    return numbered.select("thread_id", "turn", "request_id", "received_at", F.col("query").alias("message"))


def follow_up_context(messages: DataFrame, entities: DataFrame, chunk: str = ordering.DEFAULT_CHUNK) -> DataFrame:
    """Each turn of a thread with the entities it may build on, and the retrieval text they give.

    ``messages`` are those of ``thread_history``, ``entities`` the requests' own ones. An entity that a turn does not set
    is taken from the nearest earlier turn that sets it, each on its own.
    """
    own = [F.when(tx.is_set(F.col(c)), F.col(c)).alias(f"own_{c}") for c in ENTITY_FIELDS]
    turns = messages.select("thread_id", "request_id", "received_at", "query").join(entities.select("request_id", *own), "request_id", "left")
    order = ("received_at", "request_id")
    numbered = ordering.number_within_key(turns, "thread_id", order, "received_at", out="turn", chunk=chunk)
    known = ordering.carry_forward(numbered, "thread_id", order, "received_at", {f"own_{c}": c for c in ENTITY_FIELDS}, chunk=chunk)
    inherited = [F.when(F.col(c).isNotNull() & F.col(f"own_{c}").isNull(), 1).otherwise(0) for c in ENTITY_FIELDS]
    text, _ = rq.rewrite_columns(*map(F.col, ("query", "cuisine", "location", "ambiance")))
    return known.select(
        "thread_id", "turn", "request_id", *ENTITY_FIELDS,
        functools.reduce(Column.__add__, inherited).alias("n_inherited"), text.alias("retrieval_text"),
    )


def reconcile_log(verdicts: DataFrame, audit: DataFrame, catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the status that each request should have got with the one in the access log.

    ``verdicts`` are the checked requests of both endpoints with restaurant_id, ``audit`` the rate limit's decisions on the valid ones.
    """
    asked = verdicts.join(audit.select("endpoint", "request_id", "admitted"), ["endpoint", "request_id"], "left")
    listed = catalog.select(F.col("id").alias("restaurant_id"), F.lit(True).alias("listed"))
    is_search = F.col("endpoint") == "search"
    expected = (
        F.when(~F.col("valid"), 422)
        .when(~F.col("admitted"), F.when(is_search, 500).otherwise(429))
        .when(~is_search & F.col("listed").isNull(), 404)
        .otherwise(200)
    )
    asked = asked.join(listed, "restaurant_id", "left").select("endpoint", "request_id", expected.alias("expected_status"))
    served = log.where(F.col("endpoint").isin(*SERVED)).select(F.substring("endpoint", 2, 99).alias("endpoint"), "request_id", F.col("status").alias("logged_status"))
    both = asked.join(served.dropDuplicates(["endpoint", "request_id"]), ["endpoint", "request_id"], "full")
    outcome = (
        F.when(F.col("expected_status").isNull(), "unrequested")
        .when(F.col("logged_status").isNull(), "unlogged")
        .when(F.col("expected_status") == F.col("logged_status"), "agrees")
        .otherwise("differs")
    )
    return both.select("endpoint", "request_id", "expected_status", "logged_status", outcome.alias("outcome"))


SERVED = ("/search", "/predict")


def metric_columns():
    ep, status, lat = F.col("endpoint"), F.col("status"), F.col("latency_ms")
    served = ep.isin(*SERVED)
    return [
        F.count_if(served).alias("total_requests"),
        F.count_if(ep == "/search").alias("search_requests"),
        F.count_if(ep == "/predict").alias("predict_requests"),
        F.count_if(served & (status >= 500)).alias("errors"),
        F.avg(F.when(served & (status == 200), lat)).alias("avg_latency_ms"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    ]


def finish_metrics(df: DataFrame) -> DataFrame:
    elapsed = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(1_000_000.0)
    return df.select(
        F.coalesce(F.col("total_requests"), F.lit(0)).cast("long").alias("total_requests"),
        F.coalesce(F.col("search_requests"), F.lit(0)).cast("long").alias("search_requests"),
        F.coalesce(F.col("predict_requests"), F.lit(0)).cast("long").alias("predict_requests"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("long").alias("errors"),
        "avg_latency_ms",
        elapsed.alias("elapsed_seconds"),
    )


def metric_parts() -> list[Column]:
    """Aggregates of some of the log's lines that can be summed up to the metrics of all of them."""
    served = F.col("endpoint").isin(*SERVED)
    answered = F.when(served & (F.col("status") == 200), F.col("latency_ms"))
    return [
        *metric_columns()[:4],
        F.sum(answered).alias("latency_sum"),
        F.count(answered).alias("latency_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def sum_metric_parts(parts: DataFrame) -> DataFrame:
    """The one row of service metrics from rows of ``metric_parts``."""
    counts = [F.sum(c).alias(c) for c in ("total_requests", "search_requests", "predict_requests", "errors")]
    mean = F.when(F.sum("latency_count") > 0, F.sum("latency_sum") / F.sum("latency_count")).alias("avg_latency_ms")
    return finish_metrics(parts.agg(*counts, mean, F.min("first_ts").alias("_first"), F.max("last_ts").alias("_last")))


def request_metrics(log: DataFrame) -> DataFrame:
    """One row of service metrics over the access log, repeated lines counted once."""
    return finish_metrics(log.dropDuplicates(["request_id"]).agg(*metric_columns()))
