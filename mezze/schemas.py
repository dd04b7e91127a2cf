"""Declared schemas of every table the jobs read or write.

Nothing is inferred: each reader applies one of these, so a renamed or
retyped column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

CATALOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("price_range", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amenities", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("opening_hours", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("dining_frequency", T.StringType()),
        T.StructField("avg_rating_given", T.DoubleType()),
        T.StructField("total_reviews_written", T.LongType()),
    ]
)

TRENDS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("cuisine_type", T.StringType()),
        T.StructField("popularity_score", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("booking_lead_time_days", T.DoubleType()),
        T.StructField("season", T.StringType()),
        T.StructField("day_type", T.StringType()),
        T.StructField("is_holiday", T.BooleanType()),
        T.StructField("weather_impact_category", T.StringType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("thread_id", T.StringType()),
        T.StructField("query", T.StringType()),
    ]
)

PREDICT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("restaurant_id", T.LongType()),
    ]
)

ENTITY_REPLIES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("replied_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("reply", T.StringType()),
    ]
)

API_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

# The five fields a language model extracts from a search request.
ENTITY_FIELDS = ("cuisine", "location", "price_range", "ambiance", "amenities")

# Catalog columns a search hit carries, in display order.
HIT_FIELDS = ("name", "id", "cuisine", "location", "price_range", "rating", "amenities", "attributes")

# Catalog metadata copied onto every rendered document and index chunk.
DOCUMENT_METADATA = (
    "name",
    "cuisine",
    "location",
    "price_range",
    "rating",
    "review_count",
    "amenities",
    "attributes",
)

TABLES = {
    "restaurants": CATALOG,
    "reviews": REVIEWS,
    "user_profiles": USERS,
    "dining_trends": TRENDS,
    "search_requests": SEARCH_REQUESTS,
    "predict_requests": PREDICT_REQUESTS,
    "entity_replies": ENTITY_REPLIES,
    "api_log": API_LOG,
    "embeddings": EMBEDDINGS,
}
