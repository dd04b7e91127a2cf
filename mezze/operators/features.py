"""Feature engineering for the rating model.

Each block is a DataFrame -> DataFrame step. The reviews table, the largest
input, is read once: per-review signals, the reviewer join and the target all
land in one grouped aggregate keyed by restaurant, whose partial (map-side)
aggregation keeps a hot restaurant from ever reaching one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mezze.functions import text as tx

STRUCTURED_FEATURES = (
    "cuisine_encoded",
    "location_encoded",
    "price_min",
    "price_max",
    "price_avg",
    "amenities_count",
    "has_outdoor_seating",
    "has_live_music",
    "attributes_count",
    "is_romantic",
    "is_fine_dining",
)
TEXT_FEATURES = (
    "review_length_mean",
    "review_length_std",
    "word_count_mean",
    "word_count_std",
    "sentiment_score_mean",
    "sentiment_score_sum",
    "positive_word_count_mean",
    "negative_word_count_mean",
    "exclamation_count_mean",
    "question_count_mean",
    "mentions_service_sum",
    "mentions_food_sum",
    "mentions_ambiance_sum",
    "mentions_price_sum",
)
TREND_FEATURES = (
    "trend_popularity_mean",
    "trend_popularity_std",
    "trend_popularity_max",
    "trend_avg_price",
    "trend_booking_lead_time",
    "peak_season_ratio",
    "weekend_ratio",
    "holiday_ratio",
    "weather_impact",
)
REVIEWER_FEATURES = ("age", "avg_rating_given", "total_reviews_written", "dining_frequency_encoded")

# The 38 model inputs, in training order.
FEATURES = STRUCTURED_FEATURES + TEXT_FEATURES + TREND_FEATURES + REVIEWER_FEATURES

# Price range pattern of the structured features: 'AED', a number, a hyphen, a number.
PRICE_PATTERN = r"AED\s*([0-9]+)\s*-\s*([0-9]+)"

# Weather category scores; any other category, or none, scores 1.
WEATHER_SCORES = {"Favorable Weather": 2.0, "Neutral": 1.0, "Unfavorable Weather": 0.0}

# Dining frequency scores (visits per week); any other value scores 1.
FREQUENCY_SCORES = {"Daily": 7.0, "Bi-Weekly": 3.5, "Weekly": 1.0, "Monthly": 0.25}
DEFAULT_FREQUENCY = "Weekly"

CATEGORY_COLUMNS = ("cuisine", "location")


def _lookup(c: Column, table: dict[str, float], default: float) -> Column:
    out = None
    for key, value in table.items():
        out = (F.when(c == key, F.lit(value))) if out is None else out.when(c == key, F.lit(value))
    return out.otherwise(F.lit(default))


# ---------------------------------------------------------------- F1 category codes


def fit_category_codes(catalog: DataFrame, columns=CATEGORY_COLUMNS) -> PipelineModel:
    """Fit 0-based codes of ``columns`` over the whole catalog, in code-point order.

    The fitted vocabulary is model state. A null value gets a null code; a
    value unseen at fitting time raises when the codes are applied.
    """
    stages = []
    for c in columns:
        stages.append(
            StringIndexer(inputCol=c, outputCol=f"{c}_code_raw", stringOrderType="alphabetAsc", handleInvalid="keep")
        )
    model = Pipeline(stages=stages).fit(catalog.select(*columns))
    finishing = []
    for c, indexer in zip(columns, model.stages):
        n = len(indexer.labelsArray[0])
        finishing.append(
            f"CASE WHEN {c} IS NULL THEN CAST(NULL AS INT) "
            f"WHEN {c}_code_raw >= {n} THEN raise_error(concat('unseen {c}: ', {c})) "
            f"ELSE CAST({c}_code_raw AS INT) END AS {c}_encoded"
        )
    rest = ", ".join(f"`{c}`" for c in catalog.columns if c not in columns)
    select_rest = (rest + ", ") if rest else ""
    finish = SQLTransformer(
        statement=f"SELECT {select_rest}{', '.join(f'`{c}`' for c in columns)}, {', '.join(finishing)} FROM __THIS__"
    )
    return PipelineModel(stages=list(model.stages) + [finish])


def encode_categories(catalog: DataFrame, codes: PipelineModel | None = None) -> DataFrame:
    """id, cuisine_encoded, location_encoded for every catalog row."""
    codes = codes or fit_category_codes(catalog)
    return codes.transform(catalog).select("id", "cuisine_encoded", "location_encoded")


# ---------------------------------------------------------------- F2, F3 structured


def price_features(catalog: DataFrame) -> DataFrame:
    """Minimum, maximum and midpoint price read from the free-text range."""
    p = F.col("price_range")
    lo = F.coalesce(F.regexp_extract(p, PRICE_PATTERN, 1).try_cast("double"), F.lit(0.0))
    hi = F.coalesce(F.regexp_extract(p, PRICE_PATTERN, 2).try_cast("double"), F.lit(0.0))
    plus = F.coalesce(p.contains("+"), F.lit(False))
    hi = F.when(plus, hi * 1.5).otherwise(hi)
    return catalog.select(
        "id",
        lo.alias("price_min"),
        hi.alias("price_max"),
        ((lo + hi) / 2).alias("price_avg"),
    )


def _tag_count(c: Column) -> Column:
    return F.coalesce(tx.count_char(c, ",") + 1, F.lit(0)).cast("int")


def _flag(c: Column, phrase: str) -> Column:
    return F.when(F.coalesce(F.lower(c).contains(phrase), F.lit(False)), 1).otherwise(0)


def tag_features(catalog: DataFrame) -> DataFrame:
    """Tag counts and keyword flags from the packed amenity and attribute strings."""
    a, t = F.col("amenities"), F.col("attributes")
    return catalog.select(
        "id",
        _tag_count(a).alias("amenities_count"),
        _flag(a, "outdoor seating").alias("has_outdoor_seating"),
        _flag(a, "live music").alias("has_live_music"),
        _tag_count(t).alias("attributes_count"),
        _flag(t, "romantic").alias("is_romantic"),
        _flag(t, "fine dining").alias("is_fine_dining"),
    )


def structured_features(catalog: DataFrame, codes: PipelineModel) -> DataFrame:
    """F1 to F3 in one projection over the catalog (no join between them)."""
    coded = codes.transform(catalog)
    p, a, t = F.col("price_range"), F.col("amenities"), F.col("attributes")
    lo = F.coalesce(F.regexp_extract(p, PRICE_PATTERN, 1).try_cast("double"), F.lit(0.0))
    hi = F.coalesce(F.regexp_extract(p, PRICE_PATTERN, 2).try_cast("double"), F.lit(0.0))
    hi = F.when(F.coalesce(p.contains("+"), F.lit(False)), hi * 1.5).otherwise(hi)
    return coded.select(
        "id",
        "cuisine",
        "cuisine_encoded",
        "location_encoded",
        lo.alias("price_min"),
        hi.alias("price_max"),
        ((lo + hi) / 2).alias("price_avg"),
        _tag_count(a).alias("amenities_count"),
        _flag(a, "outdoor seating").alias("has_outdoor_seating"),
        _flag(a, "live music").alias("has_live_music"),
        _tag_count(t).alias("attributes_count"),
        _flag(t, "romantic").alias("is_romantic"),
        _flag(t, "fine dining").alias("is_fine_dining"),
    )


# ---------------------------------------------------------------- F4, F5 review text

SIGNAL_COLUMNS = (
    "review_length",
    "word_count",
    "positive_word_count",
    "negative_word_count",
    "sentiment_score",
    "exclamation_count",
    "question_count",
    "mentions_service",
    "mentions_food",
    "mentions_ambiance",
    "mentions_price",
)


def signal_columns(text: Column) -> list[Column]:
    """Per-review text signals as expressions over one text column."""
    low = F.lower(text)
    pos = tx.count_matches(low, tx.alternation(tx.POSITIVE_WORDS))
    neg = tx.count_matches(low, tx.alternation(tx.NEGATIVE_WORDS))
    return [
        F.length(text).cast("int").alias("review_length"),
        tx.word_count(text).alias("word_count"),
        pos.alias("positive_word_count"),
        neg.alias("negative_word_count"),
        (pos - neg).alias("sentiment_score"),
        tx.count_char(text, "!").alias("exclamation_count"),
        tx.count_char(text, "?").alias("question_count"),
        tx.contains_any(low, tx.SERVICE_WORDS).alias("mentions_service"),
        tx.contains_any(low, tx.FOOD_WORDS).alias("mentions_food"),
        tx.contains_any(low, tx.AMBIANCE_WORDS).alias("mentions_ambiance"),
        tx.contains_any(low, tx.PRICE_WORDS).alias("mentions_price"),
    ]


def review_signals(reviews: DataFrame) -> DataFrame:
    """One row per review, repeats included: length, words, lexicon hits, punctuation, topic flags."""
    return reviews.select("review_id", "restaurant_id", *signal_columns(F.col("review_text")))


def text_aggregate_columns() -> list[Column]:
    """The 14 per-restaurant aggregates over review signal columns."""
    c = F.col

    def zero_sum(name):
        return F.coalesce(F.sum(c(name)), F.lit(0)).cast("double")

    return [
        F.avg("review_length").alias("review_length_mean"),
        F.stddev_samp("review_length").alias("review_length_std"),
        F.avg("word_count").alias("word_count_mean"),
        F.stddev_samp("word_count").alias("word_count_std"),
        F.avg("sentiment_score").alias("sentiment_score_mean"),
        zero_sum("sentiment_score").alias("sentiment_score_sum"),
        F.avg("positive_word_count").alias("positive_word_count_mean"),
        F.avg("negative_word_count").alias("negative_word_count_mean"),
        F.avg("exclamation_count").alias("exclamation_count_mean"),
        F.avg("question_count").alias("question_count_mean"),
        zero_sum("mentions_service").alias("mentions_service_sum"),
        zero_sum("mentions_food").alias("mentions_food_sum"),
        zero_sum("mentions_ambiance").alias("mentions_ambiance_sum"),
        zero_sum("mentions_price").alias("mentions_price_sum"),
    ]


def review_aggregates(reviews: DataFrame) -> DataFrame:
    """The 14 text aggregates per non-null restaurant id."""
    return (
        review_signals(reviews)
        .where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(*text_aggregate_columns())
    )


# ---------------------------------------------------------------- F6, F7 trends


def trend_aggregate_columns() -> list[Column]:
    pop = F.col("popularity_score")
    peak = F.when(F.coalesce(F.lower(F.col("season")).contains("peak"), F.lit(False)), 1.0).otherwise(0.0)
    weekend = F.when(F.coalesce(F.col("day_type") == "Weekend", F.lit(False)), 1.0).otherwise(0.0)
    weather = _lookup(F.col("weather_impact_category"), WEATHER_SCORES, 1.0)
    return [
        F.avg(pop).alias("trend_popularity_mean"),
        F.stddev_samp(pop).alias("trend_popularity_std"),
        F.max(pop).alias("trend_popularity_max"),
        F.avg("avg_price").alias("trend_avg_price"),
        F.avg("booking_lead_time_days").alias("trend_booking_lead_time"),
        F.avg(peak).alias("peak_season_ratio"),
        F.avg(weekend).alias("weekend_ratio"),
        F.avg(F.col("is_holiday").cast("double")).alias("holiday_ratio"),
        F.avg(weather).alias("weather_impact"),
    ]


def trend_features(trends: DataFrame) -> DataFrame:
    """All nine trend features per exact cuisine_type, in one aggregate."""
    return trends.where(F.col("cuisine_type").isNotNull()).groupBy("cuisine_type").agg(*trend_aggregate_columns())


def trend_statistics(trends: DataFrame) -> DataFrame:
    return trend_features(trends).select("cuisine_type", *TREND_FEATURES[:5])


def seasonality_ratios(trends: DataFrame) -> DataFrame:
    return trend_features(trends).select("cuisine_type", *TREND_FEATURES[5:])


# ---------------------------------------------------------------- F8 reviewers


def reviewer_aggregate_columns() -> list[Column]:
    modal = F.coalesce(F.mode("dining_frequency", True), F.lit(DEFAULT_FREQUENCY))
    return [
        F.avg("age").alias("age"),
        F.avg("avg_rating_given").alias("avg_rating_given"),
        F.avg("total_reviews_written").alias("total_reviews_written"),
        _lookup(modal, FREQUENCY_SCORES, 1.0).alias("dining_frequency_encoded"),
    ]


def with_reviewers(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Reviews left-joined to reviewer profiles; each review keeps its own row."""
    profile = users.select("user_id", "age", "dining_frequency", "avg_rating_given", "total_reviews_written")
    return reviews.join(profile, "user_id", "left")


def reviewer_profile(reviews: DataFrame, users: DataFrame) -> DataFrame:
    return (
        with_reviewers(reviews.select("restaurant_id", "user_id"), users)
        .where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(*reviewer_aggregate_columns())
    )


# ---------------------------------------------------------------- F9, F10 matrices


def review_side(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per restaurant: the 14 text features, 4 reviewer features and the target, from one aggregate."""
    signals = reviews.select(
        "restaurant_id", "user_id", F.col("rating").alias("review_rating"), *signal_columns(F.col("review_text"))
    )
    return (
        with_reviewers(signals, users)
        .where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(*text_aggregate_columns(), *reviewer_aggregate_columns(), F.avg("review_rating").alias("target"))
    )


def _assemble(structured: DataFrame, side: DataFrame, trend_side: DataFrame, how: str) -> tuple[DataFrame, list[Column]]:
    same_cuisine = structured["cuisine"] == trend_side["cuisine_type"]
    if "as_of" in trend_side.columns:
        same_cuisine = same_cuisine & (side["as_of"] == trend_side["as_of"])
    joined = structured.join(side, structured["id"] == side["restaurant_id"], how).join(trend_side, same_cuisine, "left")
    cols = [structured["id"].alias("restaurant_id")]
    cols += [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES]
    return joined, cols


def training_matrix(
    catalog: DataFrame, reviews: DataFrame, users: DataFrame, trends: DataFrame, codes: PipelineModel | None = None
) -> DataFrame:
    """restaurant_id, the 38 features in order, and the mean review rating as target."""
    codes = codes or fit_category_codes(catalog)
    side = review_side(reviews, users).where(F.col("target").isNotNull())
    joined, cols = _assemble(structured_features(catalog, codes), side, trend_features(trends), "inner")
    return joined.select(*cols, F.col("target"))


def matrices_as_of(
    catalog: DataFrame, reviews: DataFrame, users: DataFrame, trends: DataFrame, periods: Sequence[tuple[date, date]],
    codes: PipelineModel | None = None,
) -> DataFrame:
    """The training matrix as it was on the first day of each period (first day, first day after it).

    Each has its day in ``as_of`` and, in ``actual``, the mean of the ratings that the restaurant gets within the period.
    Reviews are read once: each counts in the aggregates of every period that begins after it, and in the actual
    rating of the one that holds it. Rows without a date are left out.
    """
    codes = codes or fit_category_codes(catalog)
    spans = F.array(*[F.struct(F.lit(a).alias("as_of"), F.lit(b).alias("until")) for a, b in periods])
    signals = reviews.where("date is not null and restaurant_id is not null").select(
        "restaurant_id", "user_id", "date", F.col("rating").alias("review_rating"), *signal_columns(F.col("review_text"))
    )
    dated = with_reviewers(signals, users).withColumn("span", F.explode(F.filter(spans, lambda s: F.col("date") < s["until"])))
    past = F.col("date") < F.col("span.as_of")
    measured = [c for c in dated.columns if c not in ("restaurant_id", "user_id", "date", "span")]
    side = (
        dated.select(
            "restaurant_id", "span.as_of", F.when(~past, F.col("review_rating")).alias("later_rating"),
            *[F.when(past, F.col(c)).alias(c) for c in measured],  # the aggregates skip nulls
        )
        .groupBy("as_of", "restaurant_id")
        .agg(*text_aggregate_columns(), *reviewer_aggregate_columns(), F.avg("review_rating").alias("target"), F.avg("later_rating").alias("actual"))
        .where("target is not null")
    )
    days = F.transform(F.filter(spans, lambda s: F.col("date") < s["as_of"]), lambda s: s["as_of"])
    trend_side = trends.where("cuisine_type is not null").withColumn("as_of", F.explode(days)).groupBy("as_of", "cuisine_type").agg(*trend_aggregate_columns())
    joined, cols = _assemble(structured_features(catalog, codes), side, trend_side, "inner")
    return joined.select(side["as_of"], *cols, "target", "actual")


def labelled_matrix(
    catalog: DataFrame, reviews: DataFrame, users: DataFrame, trends: DataFrame, codes: PipelineModel | None = None
) -> DataFrame:
    """The whole catalog's scoring matrix with the target, null without rated reviews. Its labelled rows are the training matrix."""
    codes = codes or fit_category_codes(catalog)
    joined, cols = _assemble(structured_features(catalog, codes), review_side(reviews, users), trend_features(trends), "left")
    return joined.select(*cols, F.col("target"))


def scoring_matrix(
    catalog: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
    trends: DataFrame,
    ids: DataFrame | None = None,
    codes: PipelineModel | None = None,
) -> DataFrame:
    """The 38 features for catalog rows (those in ``ids.restaurant_id`` if given), with or without reviews.

    Reviews are semi-joined to the requested ids before aggregating, so only
    their reviews are read past the scan.
    """
    codes = codes or fit_category_codes(catalog)
    items = catalog
    if ids is not None:
        wanted = ids.select(F.col("restaurant_id").alias("id")).where(F.col("id").isNotNull()).distinct()
        items = catalog.join(wanted, "id", "left_semi")
        reviews = reviews.join(wanted.withColumnRenamed("id", "restaurant_id"), "restaurant_id", "left_semi")
    joined, cols = _assemble(structured_features(items, codes), review_side(reviews, users), trend_features(trends), "left")
    return joined.select(*cols)
