"""Well-reviewed places of one cuisine and area within a budget.

The catalog is filtered first; only reviews of the surviving restaurants
reach the aggregate (a semi-join the optimizer can broadcast when the
filtered catalog is small), and the top ten is taken without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mezze.operators import features as fe
from mezze.operators import filters as fl
from mezze.sources import tables


def well_reviewed_within_budget(
    catalog: DataFrame,
    reviews: DataFrame,
    cuisine: str = "Italian",
    location: str = "downtown dubai",
    budget: str = "AED 200",
    top: int = 10,
) -> DataFrame:
    """Restaurants passing the cuisine, location and price filters, ranked by mean review sentiment."""
    keep = (
        fl.cuisine_match(F.lit(cuisine), F.col("cuisine"))
        & fl.location_match(F.lit(location), F.col("location"))
        & fl.price_match(F.lit(budget), F.col("price_range"))
    )
    picked = catalog.where(keep).select("id", "name", "cuisine", "location", "price_range")
    relevant = reviews.join(picked.select(F.col("id").alias("restaurant_id")), "restaurant_id", "left_semi")
    sentiment = (
        fe.review_signals(relevant)
        .groupBy("restaurant_id")
        .agg(F.avg("sentiment_score").alias("sentiment_score_mean"), F.count(F.lit(1)).alias("n_reviews"))
        .where(F.col("sentiment_score_mean").isNotNull())
    )
    joined = picked.join(sentiment, picked["id"] == sentiment["restaurant_id"])
    ranked = joined.orderBy(F.col("sentiment_score_mean").desc(), F.col("id").asc()).limit(top)
    # After the limit at most ``top`` rows remain, so this unpartitioned window is bounded.
    w = Window.orderBy(F.col("sentiment_score_mean").desc(), F.col("id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id",
        "name",
        "cuisine",
        "location",
        "price_range",
        "sentiment_score_mean",
        F.col("n_reviews").cast("long").alias("n_reviews"),
    )


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The budget question over the catalog and reviews of ``tables_dir``."""
    return well_reviewed_within_budget(tables.restaurants(spark, tables_dir), tables.reviews(spark, tables_dir))


# Reference SQL of the budget question, for DuckDB over the same tables.
WELL_REVIEWED_WITHIN_BUDGET_SQL = """
WITH picked AS (
  SELECT id, name, cuisine, location, price_range FROM restaurants
  WHERE contains(lower(coalesce(cuisine, '')), 'italian')
    AND (contains(lower(coalesce(location, '')), 'downtown') OR contains(lower(coalesce(location, '')), 'dubai'))
    AND (NOT contains(coalesce(price_range, ''), '-')
         OR NOT regexp_full_match(trim(replace(replace(string_split(price_range, '-')[-1], 'AED', ''), '+', '')),
                                  '[+-]?[0-9]+')
         OR TRY_CAST(trim(replace(replace(string_split(price_range, '-')[-1], 'AED', ''), '+', '')) AS INTEGER) IS NULL
         OR TRY_CAST(trim(replace(replace(string_split(price_range, '-')[-1], 'AED', ''), '+', '')) AS INTEGER) <= 200)
),
s AS (
  SELECT restaurant_id,
    avg(len(regexp_extract_all(lower(review_text),
      'great|excellent|amazing|wonderful|fantastic|love|perfect|delicious|outstanding'))
      - len(regexp_extract_all(lower(review_text), 'terrible|awful|bad|poor|disappointing|horrible|worst|waste')))
      AS sentiment_score_mean,
    count(*) AS n_reviews
  FROM reviews WHERE restaurant_id IN (SELECT id FROM picked) GROUP BY restaurant_id
)
SELECT CAST(row_number() OVER (ORDER BY s.sentiment_score_mean DESC, p.id) AS INTEGER) AS rank,
  p.id, p.name, p.cuisine, p.location, p.price_range, s.sentiment_score_mean, s.n_reviews
FROM picked p JOIN s ON s.restaurant_id = p.id
WHERE s.sentiment_score_mean IS NOT NULL
ORDER BY rank LIMIT 10
"""
