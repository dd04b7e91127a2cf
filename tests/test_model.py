"""Rating model laws: split shares, training-only scaling, finite predictions, importances, save and load."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from mezze.operators import features as fe
from mezze.plans import model_jobs as mj
from mezze.sources import model_store


def test_standardize_uses_train_rows_only(spark, sf001):
    long = mj.standardize(spark, sf001).toPandas()
    train = long[long.split == "train"]
    for feature, grp in train.groupby("feature"):
        std = grp.value.std(ddof=0)
        assert np.isclose(grp["mean"].iloc[0], grp.value.mean())
        assert np.isclose(grp["stddev"].iloc[0], std if std > 0 else 1.0)
    assert np.allclose(long.scaled, (long.value - long["mean"]) / long["stddev"])
    assert long.feature.nunique() == 38


def test_bootstrap_loads_second_time(spark, sf001, workdir):
    root = f"{workdir}/boot"
    first = mj.model_bootstrap(spark, sf001, root).toPandas().set_index("id")
    second = mj.model_bootstrap(spark, sf001, root).toPandas().set_index("id")
    assert (first.model_source == "trained").all() and (second.model_source == "loaded").all()
    assert np.array_equal(first.predicted_rating.sort_index().to_numpy(), second.predicted_rating.sort_index().to_numpy())


def test_half_written_model_is_not_loaded(spark, workdir):
    root = f"{workdir}/partial"
    spark.range(1).write.parquet(f"{root}/v0000000000001-deadbeef/codes")
    assert model_store.complete_version(spark, root) is None


def test_prediction_report_tiers(spark, sf001, workdir):
    out = mj.batch_rating_prediction(spark, sf001, f"{workdir}/report").toPandas()
    ok = out[out.status == "ok"]
    assert ok.predicted_rating.between(1, 5).all()
    assert set(ok.confidence) <= {"High", "Medium", "Low"}
    assert out[out.status == "not_found"].restaurant_name.isna().all()
    assert out.request_id.is_unique
    assert (ok.predicted_rating.round(2) == ok.predicted_rating).all()


def test_labelled_matrix_holds_both_matrices(spark, odd):
    src = mj.inputs(spark, odd)
    args = (src.catalog, src.reviews, src.users, src.trends)
    whole = fe.labelled_matrix(*args).cache()
    for part, want in ((whole.where("target is not null"), fe.training_matrix(*args)), (whole.drop("target"), fe.scoring_matrix(*args))):
        rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
        assert part.select(*rounded).exceptAll(want.select(*rounded)).isEmpty() and part.count() == want.count()


def test_matrices_as_of_hold_only_the_past(spark, odd):
    src, periods = mj.inputs(spark, odd), mj.quarters(2024)[1:3]
    matrices = fe.matrices_as_of(src.catalog, src.reviews, src.users, src.trends, periods).cache()
    assert {r.as_of for r in matrices.select("as_of").distinct().collect()} == {day for day, _ in periods}
    for day, until in periods:
        reviews, trends = (t.where(F.col("date") < F.lit(day)) for t in (src.reviews, src.trends))
        want = fe.training_matrix(src.catalog, reviews, src.users, trends)
        got = matrices.where(F.col("as_of") == F.lit(day))
        rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in want.dtypes]
        assert got.select(*rounded).exceptAll(want.select(*rounded)).isEmpty() and got.count() == want.count()
        within = src.reviews.where((F.col("date") >= F.lit(day)) & (F.col("date") < F.lit(until)))
        actual = {r[0]: r[1] for r in within.groupBy("restaurant_id").agg(F.avg("rating")).collect()}
        assert all(r.actual == actual.get(r.restaurant_id) or math.isclose(r.actual, actual[r.restaurant_id]) for r in got.collect())


def test_backtest_judges_later_ratings(spark, sf0001):
    got = {r.quarter_start: r for r in mj.rating_backtest(spark, sf0001).collect()}
    assert list(got) == [day for day, _ in mj.quarters(2024)]
    reviews = mj.inputs(spark, sf0001).reviews.toPandas()
    listed = set(mj.inputs(spark, sf0001).catalog.toPandas().id)
    for day, until in mj.quarters(2024):
        known = reviews[reviews.date.notna() & reviews.restaurant_id.isin(listed)]
        past = known[known.date < day].groupby("restaurant_id").rating.mean().dropna()
        actual = known[(known.date >= day) & (known.date < until)].groupby("restaurant_id").rating.mean().dropna()
        both = past.to_frame("past").join(actual.rename("actual"), how="inner")
        row = got[day]
        assert (row.n_train, row.n) == (len(past), len(both))
        assert math.isclose(row.baseline_rmse, math.sqrt(((both.past - both.actual) ** 2).mean())) and row.rmse > 0
    assert mj.rating_backtest(spark, sf0001, year=2019).where("n_train = 0 AND n = 0 AND rmse IS NULL").count() == 4


def test_promotion_keeps_the_better_model(spark, sf0001, workdir):
    root = f"{workdir}/promoted"
    first = {r.model: r for r in mj.model_promotion(spark, sf0001, root).collect()}
    quarter = {r.quarter_start: r for r in mj.rating_backtest(spark, sf0001).collect()}
    (earlier, _), (day, _) = mj.quarters(2024)[2:]
    saved, candidate = first["saved"], first["candidate"]
    assert saved.n_train == quarter[earlier].n_train and saved.rmse > 0
    assert (candidate.n_train, candidate.n) == (quarter[day].n_train, quarter[day].n) and saved.n == candidate.n
    assert math.isclose(candidate.rmse, quarter[day].rmse, rel_tol=1e-9)
    assert candidate.kept == (candidate.rmse < saved.rmse) and saved.kept != candidate.kept
    # The path now holds the kept model; trained again on the same data, the candidate is no better than itself.
    kept = candidate if candidate.kept else saved
    assert model_store.load_model(spark, root).n_train == kept.n_train
    again = {r.model: r for r in mj.model_promotion(spark, sf0001, root).collect()}
    assert math.isclose(again["saved"].rmse, kept.rmse, rel_tol=1e-9) and again["saved"].kept
    none = mj.model_promotion(spark, sf0001, f"{workdir}/none", mj.quarters(2019)[2:]).collect()
    assert [tuple(r) for r in none] == [("saved", 0, 0, None, True), ("candidate", 0, 0, None, False)]


def test_reports_from_stored_ratings_read_no_reviews(spark):
    ratings = spark.createDataFrame([(1, "a", True, 3.456, 4.0, 11), (2, "b", True, 2.0, None, None)],
                                    "restaurant_id long, restaurant_name string, _listed boolean, predicted_rating double, _actual double, _n long")
    asked = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "request_id long, restaurant_id long")
    got = sorted(map(tuple, mj.prediction_report(None, None, asked, ratings).collect()))
    assert got == [(10, 1, "ok", "a", 3.46, 4.0, "High"), (11, 2, "ok", "b", 2.0, None, "Low"), (12, 3, "not_found", None, None, None, None)]
