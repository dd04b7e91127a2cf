"""Plan shapes: built-in expressions only where promised, pushed-down scans, top-k trimmed before shuffles."""

from __future__ import annotations

import pytest

from mezze.plans import budget_search, feature_jobs, filter_jobs, request_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        feature_jobs.price_features, feature_jobs.tag_features, feature_jobs.review_signals,
        feature_jobs.review_aggregates, feature_jobs.trend_statistics, feature_jobs.seasonality_ratios,
        feature_jobs.reviewer_profile, feature_jobs.training_matrix, feature_jobs.scoring_matrix,
        filter_jobs.filter_cuisine, filter_jobs.filter_location, filter_jobs.filter_price,
        filter_jobs.filter_amenities, filter_jobs.filter_ambiance, filter_jobs.run_attribute_search,
        request_jobs.parse_entity_replies, request_jobs.rewrite_queries, budget_search.run,
    ],
)
def test_no_python_in_relational_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_budget_query_prunes_and_pushes(spark, sf001):
    plan = _plan(budget_search.run(spark, sf001))
    # Reviews are read with only the two columns the sentiment needs, and null ids are dropped at the scan.
    assert "ReadSchema: struct<restaurant_id:bigint,review_text:string>" in plan
    assert "PushedFilters: [IsNotNull(restaurant_id)]" in plan
