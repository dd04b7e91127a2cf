"""The discovery filters over the whole catalog, once per term of a parameter list.

Each job explodes its term list over one catalog scan and filters; there is
no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mezze.operators import filters as fl
from mezze.sources import tables

# Default terms of each filter job: typical, padded, differently cased and blank terms.
CUISINE_TERMS = ("Italian", " italian ", "FUSION", "Thai", " ")
LOCATION_TERMS = ("downtown dubai", "Downtown Dubai", "JBR", "palm jumeirah", " al barsha", "Deira")
PRICE_BUDGETS = ("AED 200", "under 150", "Under 150", "< 300", "AED 150 per person", "under AED 80")
AMENITY_TERMS = ("outdoor seating", "WiFi", "live  music", "valet", "   ")
AMBIANCE_TERMS = ("romantic", "Cozy", "quiet lively", "ROMANTIC and cozy", "family-friendly", " ")
ATTRIBUTE_TERMS = ("Romantic", "fine dining", "CASUAL")


def filter_cuisine(spark: SparkSession, tables_dir: str, terms=CUISINE_TERMS) -> DataFrame:
    return fl.filter_cuisine(tables.restaurants(spark, tables_dir), terms)


def filter_location(spark: SparkSession, tables_dir: str, terms=LOCATION_TERMS) -> DataFrame:
    return fl.filter_location(tables.restaurants(spark, tables_dir), terms)


def filter_price(spark: SparkSession, tables_dir: str, budgets=PRICE_BUDGETS) -> DataFrame:
    return fl.filter_price(tables.restaurants(spark, tables_dir), budgets)


def filter_amenities(spark: SparkSession, tables_dir: str, terms=AMENITY_TERMS) -> DataFrame:
    return fl.filter_amenities(tables.restaurants(spark, tables_dir), terms)


def filter_ambiance(spark: SparkSession, tables_dir: str, terms=AMBIANCE_TERMS) -> DataFrame:
    return fl.filter_ambiance(tables.restaurants(spark, tables_dir), terms)


def run_attribute_search(spark: SparkSession, tables_dir: str, terms=ATTRIBUTE_TERMS) -> DataFrame:
    return fl.attribute_search(tables.restaurants(spark, tables_dir), terms)


# Reference SQL, for DuckDB over the same tables.


def _terms_sql(terms) -> str:
    values = ", ".join("('" + t.replace("'", "''") + "')" for t in terms)
    return f"(VALUES {values}) AS t(term)"


FILTER_CUISINE_SQL = f"""
SELECT t.term, r.id FROM restaurants r, {_terms_sql(CUISINE_TERMS)}
WHERE contains(lower(coalesce(r.cuisine, '')), lower(trim(t.term)))
"""

FILTER_LOCATION_SQL = f"""
WITH k AS (
  SELECT term, unnest(CASE lower(term) WHEN 'downtown dubai' THEN ['downtown', 'dubai'] WHEN 'al barsha' THEN ['barsha']
    WHEN 'jbr' THEN ['jumeirah beach residence', 'jumeirah'] WHEN 'palm jumeirah' THEN ['palm']
    ELSE [lower(term)] END) AS kw
  FROM {_terms_sql(LOCATION_TERMS)}
)
SELECT DISTINCT k.term, r.id FROM restaurants r JOIN k ON contains(lower(coalesce(r.location, '')), k.kw)
"""

_UPPER_SQL = "trim(replace(replace(string_split(coalesce(r.price_range, ''), '-')[-1], 'AED', ''), '+', ''))"
_BUDGET_TEXT_SQL = (
    "trim(replace(CASE WHEN contains(lower(t.term), 'under') OR contains(t.term, '<') "
    "THEN replace(replace(t.term, 'under', ''), '<', '') ELSE t.term END, 'AED', ''))"
)

FILTER_PRICE_SQL = f"""
WITH p AS (
  SELECT t.term AS budget, r.id,
    CASE WHEN regexp_full_match({_BUDGET_TEXT_SQL}, '[+-]?[0-9]+') THEN TRY_CAST({_BUDGET_TEXT_SQL} AS INTEGER) END
      AS budget_value,
    CASE WHEN contains(coalesce(r.price_range, ''), '-') AND regexp_full_match({_UPPER_SQL}, '[+-]?[0-9]+')
      THEN TRY_CAST({_UPPER_SQL} AS INTEGER) END AS upper_price
  FROM restaurants r, {_terms_sql(PRICE_BUDGETS)}
)
SELECT budget, id, budget_value, upper_price,
  (budget_value IS NULL OR upper_price IS NULL OR upper_price <= budget_value) AS kept
FROM p
"""

FILTER_AMENITIES_SQL = f"""
WITH k AS (
  SELECT term, unnest(regexp_extract_all(lower(term), '[^\\s]+')) AS kw FROM {_terms_sql(AMENITY_TERMS)}
)
SELECT DISTINCT k.term, r.id FROM restaurants r JOIN k ON contains(lower(coalesce(r.amenities, '')), k.kw)
"""

FILTER_AMBIANCE_SQL = f"""
WITH t AS (SELECT * FROM {_terms_sql(AMBIANCE_TERMS)}),
k AS (SELECT term, unnest(regexp_extract_all(lower(term), '[^\\s]+')) AS kw FROM t
      WHERE NOT contains(lower(term), 'romantic'))
SELECT t.term, r.id FROM restaurants r, t
WHERE contains(lower(t.term), 'romantic') AND contains(lower(coalesce(r.attributes, '')), 'romantic')
UNION
SELECT k.term, r.id FROM restaurants r JOIN k
  ON contains(lower(coalesce(r.attributes, '')), k.kw) OR contains(lower(coalesce(r.amenities, '')), k.kw)
"""

ATTRIBUTE_SEARCH_SQL = f"""
WITH m AS (
  SELECT t.term, coalesce(r.name, 'Unknown') AS name_key, r.*
  FROM restaurants r, {_terms_sql(ATTRIBUTE_TERMS)}
  WHERE r.attributes IS NOT NULL AND r.attributes <> '' AND contains(lower(r.attributes), lower(t.term))
), f AS (
  SELECT *, row_number() OVER (PARTITION BY term, name_key ORDER BY id) AS rn FROM m
)
SELECT term, coalesce(name, 'Unknown') AS name, id, coalesce(cuisine, 'Unknown') AS cuisine,
  coalesce(location, 'Unknown') AS location, coalesce(price_range, 'Unknown') AS price_range,
  CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating,
  coalesce(amenities, 'Unknown') AS amenities, coalesce(attributes, 'Unknown') AS attributes
FROM f WHERE rn = 1
"""
