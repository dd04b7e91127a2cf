"""Feature blocks against reference SQL, on the scale-0.01 tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from mezze.plans import budget_search, feature_jobs as fj
from oracle import assert_matches

CASES = [
    ("price_features", fj.price_features, fj.PRICE_FEATURES_SQL, ["id"]),
    ("tag_features", fj.tag_features, fj.TAG_FEATURES_SQL, ["id"]),
    ("encode_categories", fj.encode_categories, fj.ENCODE_CATEGORIES_SQL, ["id"]),
    ("review_signals", fj.review_signals, fj.REVIEW_SIGNALS_SQL, None),
    ("review_aggregates", fj.review_aggregates, fj.REVIEW_AGGREGATES_SQL, ["restaurant_id"]),
    ("trend_statistics", fj.trend_statistics, fj.TREND_STATISTICS_SQL, ["cuisine_type"]),
    ("seasonality_ratios", fj.seasonality_ratios, fj.SEASONALITY_RATIOS_SQL, ["cuisine_type"]),
    ("reviewer_profile", fj.reviewer_profile, fj.REVIEWER_PROFILE_SQL, ["restaurant_id"]),
    ("training_matrix", fj.training_matrix, fj.TRAINING_MATRIX_SQL, ["restaurant_id"]),
    ("scoring_matrix", fj.scoring_matrix, fj.SCORING_MATRIX_SQL, ["restaurant_id"]),
    ("clean_results", fj.clean_results, fj.CLEAN_RESULTS_SQL, ["id"]),
    ("well_reviewed_within_budget", budget_search.run, budget_search.WELL_REVIEWED_WITHIN_BUDGET_SQL, ["rank"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_job_matches_sql(spark, request, folder, name, job, sql, key):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), tables_dir, sql, key=key, rel=1e-9)
