"""Streams over made-up requests: restarts, late and repeated rows, and what a crash leaves half-written."""

from __future__ import annotations

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F

from mezze import schemas
from mezze.operators import activity as act
from mezze.operators import requests as rq
from mezze.streaming import admission, services
from mezze.streaming.sinks import DailySink

BASE = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def made_up_requests(n: int = 900) -> list[tuple]:
    """Bursts of three clients over six hours; some rows come late, some twice."""
    rng = random.Random(2)
    rows = [
        (k, BASE + dt.timedelta(seconds=600 * (k // 25) + k % 25), f"client {k // 25 % 3}", rng.choice([None, "a", "b"]), f"query {k}")
        for k in range(n)
    ]
    for _ in range(40):
        rows.insert(rng.randrange(n // 2, n), rows.pop(rng.randrange(n // 2)))
    return rows + rng.sample(rows, 30)


def feed(spark, rows, schema, folder) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def leave_half_written(spark, out_dir: str, column: str) -> None:
    """What a lost driver leaves: rows of a batch, here with wrong values, and no mark of completion."""
    parts = glob.glob(f"{out_dir}/epoch=*/attempt=*/day=*")
    day = parts[0].rpartition("=")[2]
    rows = spark.read.parquet(parts[0])
    wrong = F.lit(99) if column == "window_count" else F.lit("wrong")
    rows.withColumn(column, wrong.cast(rows.schema[column].dataType)).write.parquet(f"{out_dir}/epoch=999/attempt=acrashed/day={day}")


def test_admission_after_restarts_equals_the_batch_replay(spark, workdir, monkeypatch):
    monkeypatch.setattr(act, "SEARCH_LIMIT", 10)
    rows, out = made_up_requests(), f"{workdir}/out"
    spark.createDataFrame([], schemas.PREDICT_REQUESTS).write.parquet(f"{workdir}/predict")
    half = len(rows) // 2 + 1
    for k in range(2):
        for part in range(2 - k):  # two files, so two batches, before the stop
            feed(spark, rows[k * half : (k + 1) * half][part :: 2 - k], schemas.SEARCH_REQUESTS, f"{workdir}/search")
        admission.start_admission(spark, f"{workdir}/search", f"{workdir}/predict", 1, out, f"{workdir}/checkpoint")
        leave_half_written(spark, out, "window_count") if k == 0 else None
    accepted = rq.accepted_search(spark.createDataFrame(rows, schemas.SEARCH_REQUESTS)).withColumn("endpoint", F.lit("search"))
    want = act.rate_limit_audit(accepted)
    got = admission.latest_decisions(spark, out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    assert 0 < want.where("not admitted").count() < 900
    admitted = accepted.join(want.where("admitted"), "request_id", "left_semi")
    histories = admission.thread_histories(spark, out)
    assert sorted(map(tuple, histories.collect())) == sorted(map(tuple, act.thread_history(admitted).collect()))


def test_a_batch_reads_back_only_its_days(spark, workdir, monkeypatch):
    asked = []
    read = DailySink.read

    def watched(sink, wanted=lambda day: True):
        asked.append([day for day in sink.parts if wanted(day)])
        return read(sink, wanted)

    monkeypatch.setattr(DailySink, "read", watched)
    spark.createDataFrame([], schemas.PREDICT_REQUESTS).write.parquet(f"{workdir}/predict")
    for day in range(4):
        rows = [(100 * day + k, BASE + dt.timedelta(days=day, minutes=5 + k), "c", None, "a query") for k in range(40)]
        feed(spark, rows, schemas.SEARCH_REQUESTS, f"{workdir}/search")
        admission.start_admission(spark, f"{workdir}/search", f"{workdir}/predict", 1, f"{workdir}/out", f"{workdir}/checkpoint")
    assert len(asked) >= 4 and not any(asked)  # each batch brings a new day
    assert len(DailySink(spark, f"{workdir}/out", ("request_id",)).parts) == 4


def test_each_prediction_request_is_answered_once(spark, workdir):
    rows = [(k, BASE + dt.timedelta(minutes=k), "c", k % 5 + 1) for k in range(200)]
    rows += rows[:50]
    answered = []

    def report(new):
        answered.extend(r.request_id for r in new.collect())
        empty = {c: F.lit(None).cast("string") for c in ("restaurant_name", "confidence")}
        numbers = {c: F.lit(3.5) for c in ("predicted_rating", "actual_rating")}
        return new.select("request_id", "restaurant_id", F.lit("ok").alias("status")).withColumns(empty | numbers)

    for part in (rows[:120], rows[60:]):
        feed(spark, part, schemas.PREDICT_REQUESTS, f"{workdir}/requests")
        services.start_predictions(spark, f"{workdir}/requests", report, 5, f"{workdir}/out", f"{workdir}/checkpoint")
        leave_half_written(spark, f"{workdir}/out", "status") if part[0] == rows[0] else None
    assert sorted(answered) == list(range(200))
    got = services.latest_predictions(spark, f"{workdir}/out").collect()
    assert sorted(r.request_id for r in got) == list(range(200)) and {r.status for r in got} == {"ok"}


@pytest.mark.parametrize("stop", [1, 2])
def test_metrics_equal_the_batch(spark, workdir, stop):
    rng = random.Random(1)
    rows = [
        (k, BASE + dt.timedelta(minutes=k), "c", rng.choice(["/search", "/predict", "/health"]), rng.choice([200, 200, 500]), float(k % 7))
        for k in range(300)
    ]
    rows += rng.sample(rows, 60)
    for part in (rows[: 100 * stop], rows[100 * stop :]):
        feed(spark, part, schemas.API_LOG, f"{workdir}/log")
        services.start_metrics(spark, f"{workdir}/log", f"{workdir}/out", f"{workdir}/checkpoint")
    got, want = services.latest_metrics(spark, f"{workdir}/out").first(), act.request_metrics(spark.createDataFrame(rows, schemas.API_LOG)).first()
    assert got.asDict() == pytest.approx(want.asDict())
