"""Rate-limit replay, thread histories and service metrics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pyspark.sql import functions as F

from mezze.operators import activity as act
from mezze.plans import activity_jobs as aj
from oracle import assert_matches

CASES = [
    ("rate_limit_audit", aj.rate_limit_audit, aj.RATE_LIMIT_AUDIT_SQL, ["endpoint", "request_id"]),
    ("thread_history", aj.thread_history, aj.THREAD_HISTORY_SQL, ["thread_id", "turn"]),
    ("follow_up_context", aj.follow_up_context, aj.FOLLOW_UP_CONTEXT_SQL, ["thread_id", "turn"]),
    ("service_log_reconciliation", aj.service_log_reconciliation, aj.SERVICE_LOG_RECONCILIATION_SQL, ["endpoint", "request_id"]),
    ("request_metrics", aj.request_metrics, aj.REQUEST_METRICS_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_activity_job_matches_sql(spark, request, folder, name, job, sql, key):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), tables_dir, sql, key=key)


def test_rejected_requests_use_no_quota():
    # Limit 2: requests at 0, 10, 20, 60, 65 and 70 seconds.
    t = np.array([0, 10, 20, 60, 65, 70]) * 1_000_000
    counts, admitted = act.admit_in_order(t, np.full(6, 2), 60_000_000)
    assert admitted.tolist() == [True, True, False, True, False, True]
    assert counts.tolist() == [0, 1, 2, 1, 2, 1]


def test_hot_client_split_across_chunks_matches_single_fold(spark):
    # One client sending bursts across several hours, small chunks so the split is exercised.
    base = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    rows = []
    rid = 0
    for burst in range(12):
        start = base + dt.timedelta(minutes=37 * burst)
        for k in range(25):
            rid += 1
            rows.append(("search" if k % 3 else "predict", rid, "hot", start + dt.timedelta(seconds=2 * k)))
    df = spark.createDataFrame(rows, "endpoint string, request_id long, client_id string, received_at timestamp")
    got = {r.request_id: (r.window_count, r.admitted) for r in
           act.rate_limit_audit(df, limits={"search": 5, "predict": 3}, chunk="10 minutes").collect()}
    rows.sort(key=lambda r: (r[3], r[0], r[1]))
    t = np.array([int(r[3].timestamp() * 1_000_000) for r in rows])
    lim = np.array([5 if r[0] == "search" else 3 for r in rows])
    counts, admitted = act.admit_in_order(t, lim, 60_000_000)
    want = {r[1]: (int(c), bool(a)) for r, c, a in zip(rows, counts, admitted)}
    assert got == want


def test_steady_client_is_settled_without_replay(spark):
    # 20 requests a minute for six hours, with one burst of 40 in the third.
    base = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    at = [3.0 * k for k in range(7200)] + [9000 + k / 4 for k in range(40)]
    rows = [("search", k, "steady", base + dt.timedelta(seconds=s)) for k, s in enumerate(at)]
    df = spark.createDataFrame(rows, "endpoint string, request_id long, client_id string, received_at timestamp")
    judged = act.settled_counts(df.withColumn("_limit", F.lit(30)).withColumn("_t", F.unix_micros("received_at")), 60_000_000)
    assert judged.where("_contested").count() < 200
    rows.sort(key=lambda r: (r[3], r[1]))
    counts, admitted = act.admit_in_order(np.array([int(r[3].timestamp() * 1_000_000) for r in rows]), np.full(len(rows), 30), 60_000_000)
    got = {r.request_id: (r.window_count, r.admitted) for r in act.rate_limit_audit(df).collect()}
    assert got == {r[1]: (int(c), bool(a)) for r, c, a in zip(rows, counts, admitted)}
    assert not admitted.all()


def test_entities_are_carried_across_many_chunks(spark):
    # One made-up conversation over two days and one of a single turn; few turns set an entity.
    base = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    rng = np.random.default_rng(1)
    names = ("cuisine", "location", "price_range", "ambiance", "amenities")
    turns, entities = [], []
    for k in range(600):
        turns.append(("long", k, base + dt.timedelta(minutes=5 * (k // 2)), f"query {k}"))
        entities.append((k, *(rng.choice([f"{n} {k}", "", None], p=[0.02, 0.1, 0.88]) for n in names)))
    turns.append(("short", 900, base, "alone"))
    messages = spark.createDataFrame(turns, "thread_id string, request_id long, received_at timestamp, query string")
    own = spark.createDataFrame(entities, "request_id long, " + ", ".join(f"{n} string" for n in names))
    got = {(r.thread_id, r.turn): r for r in act.follow_up_context(messages, own, chunk="30 minutes").collect()}
    known = dict.fromkeys(names)
    for k, (_, *values) in enumerate(entities):
        row = got["long", k + 1]
        inherited = sum(not value and known[n] is not None for n, value in zip(names, values))
        known |= {n: value for n, value in zip(names, values) if value}
        assert row.request_id == k and row.n_inherited == inherited
        assert {n: row[n] for n in names} == known
    assert got["short", 1].retrieval_text == "alone" and got["short", 1].n_inherited == 0
    assert len(got) == 601
