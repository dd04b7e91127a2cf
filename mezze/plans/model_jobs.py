"""Rating-model jobs over a data folder: training, tuning, scoring and the prediction report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.operators import features as fe
from mezze.operators import model as md
from mezze.operators import requests as rq
from mezze.session import cut_lineage, scratch_path
from mezze.sources import model_store, tables
from mezze.sources.model_store import RatingModel

# The boosted trees have no L1/L2 leaf penalty in MLlib; a minimum leaf size
# plays that part, so single noisy restaurants cannot own a leaf.
MIN_LEAF_ROWS = 10


@dataclass
class Inputs:
    catalog: DataFrame
    reviews: DataFrame
    users: DataFrame
    trends: DataFrame


def inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return Inputs(
        tables.restaurants(spark, tables_dir),
        tables.reviews(spark, tables_dir),
        tables.user_profiles(spark, tables_dir),
        tables.dining_trends(spark, tables_dir),
    )


def split_matrix(src: Inputs, codes=None) -> DataFrame:
    """The training matrix with its seeded split, written to the shared folder so fits do not replay the joins."""
    codes = codes or fe.fit_category_codes(src.catalog)
    matrix = fe.training_matrix(src.catalog, src.reviews, src.users, src.trends, codes=codes)
    return md.train_test_split(cut_lineage(matrix))


def train(src: Inputs) -> tuple[RatingModel, DataFrame]:
    codes = fe.fit_category_codes(src.catalog)
    split = split_matrix(src, codes)
    return RatingModel(codes, _fit(split)), split


def train_and_score(src: Inputs) -> tuple[RatingModel, DataFrame]:
    """A new model and its predictions for the whole catalog, both from one feature table."""
    codes = fe.fit_category_codes(src.catalog)
    features = cut_lineage(fe.labelled_matrix(src.catalog, src.reviews, src.users, src.trends, codes=codes))
    bundle = RatingModel(codes, _fit(md.train_test_split(features.where("target is not null"))))
    return bundle, predicted_ratings(bundle, features)


def _fit(split: DataFrame):
    return md.fit_scorer(split, estimator=md.regressor(minInstancesPerNode=MIN_LEAF_ROWS))


def predicted_ratings(bundle: RatingModel, features: DataFrame) -> DataFrame:
    """Clamped predicted ratings (id, predicted_rating) for the rows of a feature table."""
    scored = md.raw_predictions(bundle.scorer, features)
    return scored.select(F.col("restaurant_id").alias("id"), md.clamp_rating(F.col("prediction")).alias("predicted_rating"))


def score(bundle: RatingModel, src: Inputs, ids: DataFrame | None = None) -> DataFrame:
    """Clamped predicted ratings (id, predicted_rating) for catalog rows, or for ``ids.restaurant_id``."""
    feats = fe.scoring_matrix(src.catalog, src.reviews, src.users, src.trends, ids=ids, codes=bundle.codes)
    return predicted_ratings(bundle, feats)


# ---------------------------------------------------------------- registered jobs


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_matrix(inputs(spark, tables_dir)).select("restaurant_id", "split")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_matrix(inputs(spark, tables_dir))
    means, stds = md.fit_scaler(split.where("split = 'train'"))
    return md.standardize_long(split, means, stds)


def train_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle, split = train(inputs(spark, tables_dir))
    return md.raw_predictions(bundle.scorer, split).select("restaurant_id", "split", "target", "prediction")


def tune_regressor(spark: SparkSession, tables_dir: str, model_path: str | None = None, **grid) -> DataFrame:
    """The error of every setting of the grid. The best one is refitted and saved as a new model version under ``model_path``
    (a new shared scratch folder if none is given)."""
    src = inputs(spark, tables_dir)
    codes = fe.fit_category_codes(src.catalog)
    table, best = md.tune_regressor(split_matrix(src, codes), spark, **grid)
    model_store.save_model(spark, RatingModel(codes, best), model_path or scratch_path(spark, "tuned-model"))
    return table


def quarters(year: int) -> list[tuple[date, date]]:
    """First day of each quarter and of the one after it."""
    starts = [date(year, month, 1) for month in (1, 4, 7, 10)] + [date(year + 1, 1, 1)]
    return list(zip(starts, starts[1:]))


def rating_backtest(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """How well the model, trained on what was known at the start of each quarter, predicts the ratings given in it."""
    src, periods = inputs(spark, tables_dir), quarters(year)
    matrices = cut_lineage(fe.matrices_as_of(src.catalog, src.reviews, src.users, src.trends, periods))
    estimator = md.regressor(minInstancesPerNode=MIN_LEAF_ROWS)
    with ThreadPool(len(periods)) as pool:
        judged = pool.map(lambda period: (period[0], *md.backtest(matrices, period[0], estimator)), periods)
    return spark.createDataFrame(judged, "quarter_start date, n_train long, n long, rmse double, baseline_rmse double")


def model_promotion(spark: SparkSession, tables_dir: str, model_path: str | None = None, periods=quarters(2024)[2:]) -> DataFrame:
    """Retrain the rating model on what was known at the start of the last of ``periods``, and let it replace the saved one if
    it predicts the ratings given in that period better.

    Where ``model_path`` holds no model yet, one of the period before is fitted and saved first. A saved model that does not
    know all of the catalog's cuisines and locations cannot score it: it has no error, and a candidate with one replaces it.
    The candidate is saved as a new version, so the earlier one stays readable whenever a run fails.
    """
    src, root = inputs(spark, tables_dir), model_path or scratch_path(spark, "rating-model")
    (earlier, _), (day, _) = periods[-2:]
    codes = fe.fit_category_codes(src.catalog)

    def matrices(periods, codes):
        return cut_lineage(fe.matrices_as_of(src.catalog, src.reviews, src.users, src.trends, periods, codes))

    def fitted(matrix: DataFrame) -> RatingModel | None:
        n = matrix.count()
        return RatingModel(codes, _fit(matrix), n) if n else None

    first_run = model_store.complete_version(spark, root) is None
    known = matrices(periods[-2:] if first_run else periods[-1:], codes)
    if first_run and (first := fitted(md.matrix_of(known, earlier))):
        model_store.save_model(spark, first, root)
    matrix = md.matrix_of(known, day)
    n_judged = matrix.where("actual is not null").count()
    candidate = fitted(matrix)
    saved = model_store.load_model(spark, root) if model_store.complete_version(spark, root) else None

    def error(model: RatingModel | None) -> float | None:
        now = RatingModel(codes, None).categories()
        if not n_judged or model is None or any(set(new) - set(old) for new, old in zip(now, model.categories())):
            return None
        same = model.categories() == now
        return md.later_errors(model.scorer, matrix if same else md.matrix_of(matrices(periods[-1:], model.codes), day))[1]

    old, new = error(saved), error(candidate)
    better = new is not None and (old is None or new < old)
    if better:
        model_store.save_model(spark, candidate, root)
    rows = [
        ("saved", saved.n_train if saved else 0, n_judged, old, not better),
        ("candidate", candidate.n_train if candidate else 0, n_judged, new, better),
    ]
    return spark.createDataFrame(rows, "model string, n_train long, n long, rmse double, kept boolean")


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_and_score(inputs(spark, tables_dir))[1]


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundle, _ = train(inputs(spark, tables_dir))
    return md.feature_importance(bundle.scorer, spark)


def rating_model_training(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, save, reload, and report clamped-prediction metrics per split from the reloaded model."""
    src = inputs(spark, tables_dir)
    bundle, split = train(src)
    root = model_path or scratch_path(spark, "rating-model")
    model_store.save_model(spark, bundle, root)
    loaded = model_store.load_model(spark, root)
    scored = md.raw_predictions(loaded.scorer, split).withColumn("predicted_rating", md.clamp_rating(F.col("prediction")))
    return md.regression_metrics(scored.select("split", "target", "predicted_rating"), prediction="predicted_rating")


def load_or_train(spark: SparkSession, src: Inputs, model_path: str) -> tuple[RatingModel, str]:
    """The complete model under ``model_path`` if there is one, else a freshly trained and saved one."""
    if model_store.complete_version(spark, model_path):
        return model_store.load_model(spark, model_path), "loaded"
    bundle, _ = train(src)
    model_store.save_model(spark, bundle, model_path)
    return model_store.load_model(spark, model_path), "trained"


def model_bootstrap(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    src = inputs(spark, tables_dir)
    root = model_path or scratch_path(spark, "rating-model")
    if model_store.complete_version(spark, root):
        return score(model_store.load_model(spark, root), src).withColumn("model_source", F.lit("loaded"))
    bundle, predicted = train_and_score(src)
    model_store.save_model(spark, bundle, root)
    return predicted.withColumn("model_source", F.lit("trained"))


def restaurant_ratings(bundle: RatingModel, src: Inputs, ids: DataFrame | None = None) -> DataFrame:
    """Name, predicted and actual rating of each catalog restaurant, or of those in ``ids.restaurant_id``."""
    preds = score(bundle, src, ids=ids).withColumnRenamed("id", "restaurant_id")
    reviews = src.reviews if ids is None else src.reviews.join(ids, "restaurant_id", "left_semi")
    actual = reviews.groupBy("restaurant_id").agg(F.avg("rating").alias("_actual"), F.count(F.lit(1)).alias("_n"))
    names = src.catalog.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"), F.lit(True).alias("_listed"))
    names = names if ids is None else names.join(ids, "restaurant_id", "left_semi")
    return names.join(preds, "restaurant_id", "left").join(actual, "restaurant_id", "left")


def prediction_report(bundle: RatingModel, src: Inputs, requests: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """One row per accepted request: status, name, predicted and actual rating, confidence.

    Who reports on many small sets of requests passes the stored ``restaurant_ratings`` of the whole catalog, so that reviews are read once.
    """
    wanted = requests.select("request_id", "restaurant_id")
    if ratings is None:
        ratings = restaurant_ratings(bundle, src, wanted.select("restaurant_id").distinct())
    j = wanted.join(ratings, "restaurant_id", "left")
    ok = F.coalesce(F.col("_listed"), F.lit(False))
    actual_r = F.round(F.col("_actual"), 2)
    n = F.coalesce(F.col("_n"), F.lit(0))
    confidence = F.when((n == 0) | (actual_r == 0), "Low").when(n > 10, "High").otherwise("Medium")
    return j.select(
        "request_id",
        "restaurant_id",
        F.when(ok, "ok").otherwise("not_found").alias("status"),
        F.when(ok, F.col("restaurant_name")).alias("restaurant_name"),
        F.when(ok, F.round(F.col("predicted_rating"), 2)).alias("predicted_rating"),
        F.when(ok, actual_r).alias("actual_rating"),
        F.when(ok, confidence).alias("confidence"),
    )


def batch_rating_prediction(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    src = inputs(spark, tables_dir)
    root = model_path or scratch_path(spark, "rating-model")
    bundle, _ = load_or_train(spark, src, root)
    accepted = rq.accepted_predict(tables.predict_requests(spark, tables_dir), src.catalog)
    return prediction_report(bundle, src, accepted)
