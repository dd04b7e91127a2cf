"""Request validation, entity replies and rewrites against reference SQL."""

from __future__ import annotations

import glob
import re

import pytest
from pyspark.sql import Row

from mezze.operators import entities
from mezze.operators import requests as rq
from mezze.plans import filter_jobs as fj
from mezze.plans import request_jobs as rj
from mezze.sources import tables
from oracle import assert_matches

CASES = [
    ("request_validation", rj.request_validation, rj.REQUEST_VALIDATION_SQL, ["endpoint", "request_id"]),
    ("parse_entity_replies", rj.parse_entity_replies, rj.PARSE_ENTITY_REPLIES_SQL, None),
    ("rewrite_queries", rj.rewrite_queries, rj.REWRITE_QUERIES_SQL, ["request_id"]),
    ("extraction_model_comparison", rj.extraction_model_comparison, rj.EXTRACTION_MODEL_COMPARISON_SQL, ["model", "entity"]),
    ("filter_cuisine", fj.filter_cuisine, fj.FILTER_CUISINE_SQL, None),
    ("filter_location", fj.filter_location, fj.FILTER_LOCATION_SQL, None),
    ("filter_price", fj.filter_price, fj.FILTER_PRICE_SQL, None),
    ("filter_amenities", fj.filter_amenities, fj.FILTER_AMENITIES_SQL, None),
    ("filter_ambiance", fj.filter_ambiance, fj.FILTER_AMBIANCE_SQL, None),
    ("attribute_search", fj.run_attribute_search, fj.ATTRIBUTE_SEARCH_SQL, ["term", "name"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_job_matches_sql(spark, request, folder, name, job, sql, key):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), tables_dir, sql, key=key)


def test_reply_shapes(spark):
    # Made-up model replies covering each fence shape and failure.
    replies = [
        ('```json\n{"cuisine": "Thai", "location": null}\n```', True, "Thai", None, None),
        ('Sure!\n```\n{"cuisine": "Thai"}\n```\nmore text', True, "Thai", None, None),
        ('Sure!\n```\n{"cuisine": "Thai"}\n```\nthen ```json not json', False, None, None, None),
        ('```python\nx\n```\n```json\n{"amenities": ["wifi", "valet"], "price_range": 200}\n```', True, None, "wifi valet", "200"),
        ('  {"ambiance": "cozy", "extra": 1}  ', True, None, None, None),
        ("I could not find anything.", False, None, None, None),
        ('```json\n{"cuisine": "Thai"', False, None, None, None),
        ("[1, 2]", False, None, None, None),
        (None, False, None, None, None),
    ]
    rows = [Row(request_id=i, replied_at=None, model="m", reply=r[0]) for i, r in enumerate(replies)]
    df = spark.createDataFrame(rows, "request_id long, replied_at timestamp, model string, reply string")
    got = {r.request_id: r for r in rq.parse_entity_replies(df).collect()}
    for i, (_, parsed, cuisine, amenities, price) in enumerate(replies):
        assert got[i].parsed is parsed, i
        assert got[i].cuisine == cuisine, i
        assert got[i].amenities == amenities, i
        assert got[i].price_range == price, i
    assert got[4].ambiance == "cozy"


def test_checked_requests_are_written_by_verdict(spark, odd, workdir):
    told = sorted(map(repr, rj.request_validation(spark, odd, workdir).collect()))
    (path,) = glob.glob(f"{workdir}/v*")
    parts = {v: spark.read.parquet(f"{path}/valid={v}").collect() for v in ("true", "false")}
    assert all(parts.values()) and len(parts["true"]) + len(parts["false"]) == len(told)
    assert {r.reject_reason for r in parts["true"]} == {None}
    assert None not in {r.reject_reason for r in parts["false"]}
    assert {r.endpoint for rows in parts.values() for r in rows} == {"search", "predict"}


def test_entities_come_from_the_callers_model(spark, sf0001):
    class EchoModel:
        """A made-up model: names the length of each request as its cuisine, and fails on some."""

        def generate(self, prompt: str) -> str:
            assert prompt.startswith(entities.EXTRACTION_PROMPT)
            query = prompt.removeprefix(entities.EXTRACTION_PROMPT)
            if len(query) % 5 == 0:
                raise RuntimeError("no reply")
            return '{"cuisine": "%d letters"}' % len(query)

    asked = {r.request_id: len(r["query"]) for r in rq.accepted_search(tables.search_requests(spark, sf0001)).collect()}
    got = {r.request_id: r for r in rj.extract_entities(spark, sf0001, EchoModel).collect()}
    assert got.keys() == asked.keys()
    for request_id, n in asked.items():
        row = got[request_id]
        assert (row.parsed, row.cuisine) == ((False, None) if n % 5 == 0 else (True, f"{n} letters"))


def test_offline_entities_are_named_in_the_request(spark, sf0001):
    queries = {r.request_id: r["query"] for r in rq.accepted_search(tables.search_requests(spark, sf0001)).collect()}
    words = lambda text: re.findall(r"\w+", text.lower())
    rows = rj.extract_entities(spark, sf0001).collect()
    assert {r.request_id for r in rows} == queries.keys() and all(r.parsed for r in rows)
    for r in rows:
        for value in (r.cuisine, r.location, r.ambiance, r.amenities):
            assert value is None or " ".join(words(value)) in " ".join(words(queries[r.request_id]))
    assert sum(r.cuisine is not None for r in rows) > len(rows) / 10
