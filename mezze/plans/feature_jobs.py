"""Feature jobs over a data folder: each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.operators import features as fe
from mezze.sources import tables


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.encode_categories(tables.restaurants(spark, tables_dir))


def price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.price_features(tables.restaurants(spark, tables_dir))


def tag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.tag_features(tables.restaurants(spark, tables_dir))


def review_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.review_signals(tables.reviews(spark, tables_dir))


def review_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.review_aggregates(tables.reviews(spark, tables_dir))


def trend_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.trend_statistics(tables.dining_trends(spark, tables_dir))


def seasonality_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.seasonality_ratios(tables.dining_trends(spark, tables_dir))


def reviewer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.reviewer_profile(tables.reviews(spark, tables_dir), tables.user_profiles(spark, tables_dir))


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.training_matrix(
        tables.restaurants(spark, tables_dir),
        tables.reviews(spark, tables_dir),
        tables.user_profiles(spark, tables_dir),
        tables.dining_trends(spark, tables_dir),
    )


def scoring_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the restaurants that prediction requests ask about."""
    requested = tables.predict_requests(spark, tables_dir).select("restaurant_id")
    return fe.scoring_matrix(
        tables.restaurants(spark, tables_dir),
        tables.reviews(spark, tables_dir),
        tables.user_profiles(spark, tables_dir),
        tables.dining_trends(spark, tables_dir),
        ids=requested,
    )


def clean_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    from mezze.functions.catalog import clean_fields

    cat = tables.restaurants(spark, tables_dir)
    return clean_fields(cat.select("id", "name", "cuisine", "location", "price_range", "rating", "amenities", "attributes"))


# Reference SQL of the feature jobs, for DuckDB over the same tables.

SIGNALS_SQL_CTE = """
signals AS (
  SELECT review_id, restaurant_id, user_id, rating AS review_rating,
    CAST(length(review_text) AS INTEGER) AS review_length,
    CAST(len(regexp_extract_all(review_text, '[^\\s\\x0b\\x{85}\\pZ]+')) AS INTEGER) AS word_count,
    CAST(len(regexp_extract_all(lower(review_text),
      'great|excellent|amazing|wonderful|fantastic|love|perfect|delicious|outstanding')) AS INTEGER) AS positive_word_count,
    CAST(len(regexp_extract_all(lower(review_text),
      'terrible|awful|bad|poor|disappointing|horrible|worst|waste')) AS INTEGER) AS negative_word_count,
    CAST(length(review_text) - length(replace(review_text, '!', '')) AS INTEGER) AS exclamation_count,
    CAST(length(review_text) - length(replace(review_text, '?', '')) AS INTEGER) AS question_count,
    CASE WHEN regexp_matches(lower(review_text), 'service|server|staff|waiter') THEN 1 ELSE 0 END AS mentions_service,
    CASE WHEN regexp_matches(lower(review_text), 'food|dish|meal|cuisine|taste') THEN 1 ELSE 0 END AS mentions_food,
    CASE WHEN regexp_matches(lower(review_text), 'ambiance|atmosphere|environment|decor') THEN 1 ELSE 0 END
      AS mentions_ambiance,
    CASE WHEN regexp_matches(lower(review_text), 'price|cost|expensive|cheap|value') THEN 1 ELSE 0 END AS mentions_price
  FROM reviews
)"""

REVIEW_SIGNALS_SQL = f"""
WITH {SIGNALS_SQL_CTE}
SELECT review_id, restaurant_id, review_length, word_count, positive_word_count, negative_word_count,
  positive_word_count - negative_word_count AS sentiment_score, exclamation_count, question_count,
  mentions_service, mentions_food, mentions_ambiance, mentions_price
FROM signals
"""

TEXT_AGGREGATES_SQL = """
  avg(review_length) AS review_length_mean, stddev_samp(review_length) AS review_length_std,
  avg(word_count) AS word_count_mean, stddev_samp(word_count) AS word_count_std,
  avg(positive_word_count - negative_word_count) AS sentiment_score_mean,
  CAST(coalesce(sum(positive_word_count - negative_word_count), 0) AS DOUBLE) AS sentiment_score_sum,
  avg(positive_word_count) AS positive_word_count_mean, avg(negative_word_count) AS negative_word_count_mean,
  avg(exclamation_count) AS exclamation_count_mean, avg(question_count) AS question_count_mean,
  CAST(coalesce(sum(mentions_service), 0) AS DOUBLE) AS mentions_service_sum,
  CAST(coalesce(sum(mentions_food), 0) AS DOUBLE) AS mentions_food_sum,
  CAST(coalesce(sum(mentions_ambiance), 0) AS DOUBLE) AS mentions_ambiance_sum,
  CAST(coalesce(sum(mentions_price), 0) AS DOUBLE) AS mentions_price_sum"""

REVIEW_AGGREGATES_SQL = f"""
WITH {SIGNALS_SQL_CTE}
SELECT restaurant_id, {TEXT_AGGREGATES_SQL}
FROM signals WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
"""

TREND_AGGREGATES_SQL = """
  avg(popularity_score) AS trend_popularity_mean, stddev_samp(popularity_score) AS trend_popularity_std,
  max(popularity_score) AS trend_popularity_max, avg(avg_price) AS trend_avg_price,
  avg(booking_lead_time_days) AS trend_booking_lead_time,
  avg(CASE WHEN contains(lower(season), 'peak') THEN 1.0 ELSE 0.0 END) AS peak_season_ratio,
  avg(CASE WHEN day_type = 'Weekend' THEN 1.0 ELSE 0.0 END) AS weekend_ratio,
  avg(CAST(is_holiday AS DOUBLE)) AS holiday_ratio,
  avg(CASE weather_impact_category WHEN 'Favorable Weather' THEN 2.0 WHEN 'Neutral' THEN 1.0
      WHEN 'Unfavorable Weather' THEN 0.0 ELSE 1.0 END) AS weather_impact"""

TREND_STATISTICS_SQL = """
SELECT cuisine_type, avg(popularity_score) AS trend_popularity_mean,
  stddev_samp(popularity_score) AS trend_popularity_std, max(popularity_score) AS trend_popularity_max,
  avg(avg_price) AS trend_avg_price, avg(booking_lead_time_days) AS trend_booking_lead_time
FROM dining_trends WHERE cuisine_type IS NOT NULL GROUP BY cuisine_type
"""

SEASONALITY_RATIOS_SQL = """
SELECT cuisine_type,
  avg(CASE WHEN contains(lower(season), 'peak') THEN 1.0 ELSE 0.0 END) AS peak_season_ratio,
  avg(CASE WHEN day_type = 'Weekend' THEN 1.0 ELSE 0.0 END) AS weekend_ratio,
  avg(CAST(is_holiday AS DOUBLE)) AS holiday_ratio,
  avg(CASE weather_impact_category WHEN 'Favorable Weather' THEN 2.0 WHEN 'Neutral' THEN 1.0
      WHEN 'Unfavorable Weather' THEN 0.0 ELSE 1.0 END) AS weather_impact
FROM dining_trends WHERE cuisine_type IS NOT NULL GROUP BY cuisine_type
"""

FREQUENCY_SQL_CTE = """
joined AS (
  SELECT r.restaurant_id, u.age, u.avg_rating_given, u.total_reviews_written, u.dining_frequency
  FROM reviews r LEFT JOIN user_profiles u ON r.user_id = u.user_id
  WHERE r.restaurant_id IS NOT NULL
),
freq AS (
  SELECT restaurant_id, dining_frequency, count(*) AS n FROM joined
  WHERE dining_frequency IS NOT NULL GROUP BY ALL
),
modal AS (
  SELECT restaurant_id, first(dining_frequency ORDER BY n DESC, dining_frequency ASC) AS modal
  FROM freq GROUP BY restaurant_id
),
reviewer AS (
  SELECT j.restaurant_id, avg(age) AS age, avg(avg_rating_given) AS avg_rating_given,
    avg(total_reviews_written) AS total_reviews_written,
    CASE coalesce(any_value(m.modal), 'Weekly') WHEN 'Daily' THEN 7.0 WHEN 'Bi-Weekly' THEN 3.5
      WHEN 'Weekly' THEN 1.0 WHEN 'Monthly' THEN 0.25 ELSE 1.0 END AS dining_frequency_encoded
  FROM joined j LEFT JOIN modal m USING (restaurant_id) GROUP BY j.restaurant_id
)"""

REVIEWER_PROFILE_SQL = f"""
WITH {FREQUENCY_SQL_CTE}
SELECT * FROM reviewer
"""

PRICE_FEATURES_SQL = """
WITH m AS (
  SELECT id, price_range,
    coalesce(TRY_CAST(regexp_extract(price_range, 'AED\\s*([0-9]+)\\s*-\\s*([0-9]+)', 1) AS DOUBLE), 0.0) AS lo,
    coalesce(TRY_CAST(regexp_extract(price_range, 'AED\\s*([0-9]+)\\s*-\\s*([0-9]+)', 2) AS DOUBLE), 0.0) AS hi0
  FROM restaurants
), p AS (
  SELECT id, lo, CASE WHEN coalesce(contains(price_range, '+'), false) THEN hi0 * 1.5 ELSE hi0 END AS hi FROM m
)
SELECT id, lo AS price_min, hi AS price_max, (lo + hi) / 2 AS price_avg FROM p
"""

TAG_FEATURES_SQL = """
SELECT id,
  CAST(coalesce(length(amenities) - length(replace(amenities, ',', '')) + 1, 0) AS INTEGER) AS amenities_count,
  CASE WHEN contains(lower(amenities), 'outdoor seating') THEN 1 ELSE 0 END AS has_outdoor_seating,
  CASE WHEN contains(lower(amenities), 'live music') THEN 1 ELSE 0 END AS has_live_music,
  CAST(coalesce(length(attributes) - length(replace(attributes, ',', '')) + 1, 0) AS INTEGER) AS attributes_count,
  CASE WHEN contains(lower(attributes), 'romantic') THEN 1 ELSE 0 END AS is_romantic,
  CASE WHEN contains(lower(attributes), 'fine dining') THEN 1 ELSE 0 END AS is_fine_dining
FROM restaurants
"""

ENCODE_CATEGORIES_SQL = """
WITH c AS (SELECT DISTINCT cuisine FROM restaurants WHERE cuisine IS NOT NULL),
     l AS (SELECT DISTINCT location FROM restaurants WHERE location IS NOT NULL),
     cc AS (SELECT cuisine, CAST(row_number() OVER (ORDER BY cuisine) - 1 AS INTEGER) AS code FROM c),
     lc AS (SELECT location, CAST(row_number() OVER (ORDER BY location) - 1 AS INTEGER) AS code FROM l)
SELECT r.id, cc.code AS cuisine_encoded, lc.code AS location_encoded
FROM restaurants r LEFT JOIN cc ON r.cuisine = cc.cuisine LEFT JOIN lc ON r.location = lc.location
"""

CLEAN_RESULTS_SQL = """
SELECT id, coalesce(name, 'Unknown') AS name, coalesce(cuisine, 'Unknown') AS cuisine,
  coalesce(location, 'Unknown') AS location, coalesce(price_range, 'Unknown') AS price_range,
  CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating,
  coalesce(amenities, 'Unknown') AS amenities, coalesce(attributes, 'Unknown') AS attributes
FROM restaurants
"""

_FEATURE_COLUMNS_SQL = ", ".join(
    f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}" for c in fe.FEATURES
)


def _matrix_sql(target: bool, only_requested: bool) -> str:
    requested = (
        "WHERE r.id IN (SELECT restaurant_id FROM predict_requests WHERE restaurant_id IS NOT NULL)"
        if only_requested
        else ""
    )
    join_target = "JOIN target t ON t.restaurant_id = r.id" if target else ""
    target_col = ", t.target" if target else ""
    return f"""
WITH {SIGNALS_SQL_CTE},
text_agg AS (SELECT restaurant_id, {TEXT_AGGREGATES_SQL} FROM signals
             WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id),
target AS (SELECT restaurant_id, avg(rating) AS target FROM reviews
           WHERE restaurant_id IS NOT NULL AND rating IS NOT NULL GROUP BY restaurant_id),
trend AS (SELECT cuisine_type, {TREND_AGGREGATES_SQL} FROM dining_trends
          WHERE cuisine_type IS NOT NULL GROUP BY cuisine_type),
{FREQUENCY_SQL_CTE},
codes AS ({ENCODE_CATEGORIES_SQL}),
price AS ({PRICE_FEATURES_SQL}),
tags AS ({TAG_FEATURES_SQL}),
wide AS (
  SELECT r.id AS restaurant_id, codes.cuisine_encoded, codes.location_encoded, price.price_min, price.price_max,
    price.price_avg, tags.amenities_count, tags.has_outdoor_seating, tags.has_live_music, tags.attributes_count,
    tags.is_romantic, tags.is_fine_dining, text_agg.* EXCLUDE (restaurant_id), trend.* EXCLUDE (cuisine_type),
    reviewer.* EXCLUDE (restaurant_id){target_col}
  FROM restaurants r {join_target}
  JOIN codes ON codes.id = r.id JOIN price ON price.id = r.id JOIN tags ON tags.id = r.id
  LEFT JOIN text_agg ON text_agg.restaurant_id = r.id
  LEFT JOIN trend ON trend.cuisine_type = r.cuisine
  LEFT JOIN reviewer ON reviewer.restaurant_id = r.id
  {requested}
)
SELECT restaurant_id, {_FEATURE_COLUMNS_SQL}{', target' if target else ''} FROM wide
"""


TRAINING_MATRIX_SQL = _matrix_sql(target=True, only_requested=False)
SCORING_MATRIX_SQL = _matrix_sql(target=False, only_requested=True)
