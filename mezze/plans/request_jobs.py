"""Request-table jobs: validation with quarantine, entity reply parsing, rewrites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mezze.operators import requests as rq
from mezze.session import scratch_path
from mezze.sources import tables, versions


def request_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct request with its verdict. Writes the accepted and the quarantined ones below ``out_dir``
    (a new shared scratch folder if none is given)."""
    checked = rq.request_validation(
        tables.search_requests(spark, tables_dir),
        tables.predict_requests(spark, tables_dir),
        tables.restaurants(spark, tables_dir),
    )
    path = write_validated(checked, out_dir or scratch_path(spark, "validated-requests"))
    # Folder names are text; the schema gives them back their types.
    return spark.read.schema(checked.schema).parquet(path).select(*rq.VALIDATED_COLUMNS)


def write_validated(checked: DataFrame, out_dir: str) -> str:
    """Write a new version of the checked requests in one pass: accepted ones under ``valid=true``, rejected ones with their reason
    under ``valid=false``. Returns its path."""
    return versions.write_version(checked, out_dir, ("valid", "endpoint"))


def parse_entity_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rq.parse_entity_replies(tables.entity_replies(spark, tables_dir))


def rewrite_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = rq.accepted_search(tables.search_requests(spark, tables_dir))
    out = rq.rewrite_queries(accepted, tables.entity_replies(spark, tables_dir))
    return out.select("request_id", "cuisine", "location", "price_range", "ambiance", "amenities", "retrieval_text", "rule")


# Reference SQL, for DuckDB over the same tables.

REQUEST_VALIDATION_SQL = """
WITH s AS (SELECT DISTINCT ON (request_id) * FROM search_requests ORDER BY request_id),
p AS (SELECT DISTINCT ON (request_id) * FROM predict_requests ORDER BY request_id),
m AS (SELECT max(id) AS max_id FROM restaurants),
sv AS (
  SELECT 'search' AS endpoint, request_id, received_at, client_id,
    CASE WHEN thread_id IS NULL OR thread_id = '' THEN 'default' ELSE thread_id END AS thread_id,
    CASE WHEN query IS NULL THEN 'missing_query' WHEN length(query) < 3 THEN 'query_too_short'
         WHEN length(query) > 500 THEN 'query_too_long' END AS reject_reason
  FROM s
),
pv AS (
  SELECT 'predict' AS endpoint, request_id, received_at, client_id, CAST(NULL AS VARCHAR) AS thread_id,
    CASE WHEN restaurant_id IS NULL THEN 'missing_restaurant_id'
         WHEN restaurant_id < 1 OR restaurant_id > (SELECT max_id FROM m) THEN 'restaurant_id_out_of_range' END
      AS reject_reason
  FROM p
)
SELECT endpoint, request_id, received_at, client_id, thread_id, reject_reason IS NULL AS valid, reject_reason FROM sv
UNION ALL
SELECT endpoint, request_id, received_at, client_id, thread_id, reject_reason IS NULL AS valid, reject_reason FROM pv
"""

_WS = "[\\s\\x0b\\x{85}\\pZ]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _value_sql(key: str) -> str:
    path = f"'$.{key}'"
    return (
        f"CASE WHEN json_type(j, {path}) IS NULL OR json_type(j, {path}) = 'NULL' THEN NULL "
        f"WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN json_type(j, {path}) = 'ARRAY' THEN array_to_string(list_transform(json_extract(j, '$.{key}[*]'), "
        f"lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') ELSE CAST(x AS VARCHAR) END), ' ') "
        f"ELSE CAST(json_extract(j, {path}) AS VARCHAR) END"
    )


PARSE_SQL_CTE = f"""
stripped AS (SELECT *, {_strip_sql('reply')} AS s FROM entity_replies),
payload AS (
  SELECT *, {_strip_sql(
      "CASE WHEN contains(s, '```json') THEN string_split(string_split(s, '```json')[2], '```')[1] "
      "WHEN contains(s, '```') THEN string_split(s, '```')[2] ELSE s END")} AS body
  FROM stripped
),
docs AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j FROM payload
),
parsed AS (
  SELECT request_id, replied_at, model, reply, j IS NOT NULL AS parsed,
    {_value_sql('cuisine')} AS cuisine, {_value_sql('location')} AS location,
    {_value_sql('price_range')} AS price_range, {_value_sql('ambiance')} AS ambiance,
    {_value_sql('amenities')} AS amenities
  FROM docs
)"""

PARSE_ENTITY_REPLIES_SQL = f"""
WITH {PARSE_SQL_CTE}
SELECT request_id, replied_at, model, coalesce(parsed, false) AS parsed, cuisine, location, price_range, ambiance,
  amenities
FROM parsed
"""

REWRITE_SQL_CTE = f"""
accepted AS (
  SELECT DISTINCT ON (request_id) request_id, query FROM search_requests
  WHERE query IS NOT NULL AND length(query) BETWEEN 3 AND 500 ORDER BY request_id
),
{PARSE_SQL_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY replied_at DESC, reply ASC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1
),
ents AS (
  SELECT a.request_id, a.query, l.cuisine, l.location, l.price_range, l.ambiance, l.amenities
  FROM accepted a LEFT JOIN latest l USING (request_id)
),
rewritten AS (
  SELECT *,
    CASE WHEN coalesce(cuisine, '') <> '' AND coalesce(location, '') <> ''
           THEN cuisine || ' cuisine restaurant ' || cuisine || ' food in ' || location
         WHEN coalesce(cuisine, '') <> '' THEN cuisine || ' cuisine ' || cuisine || ' restaurant'
         WHEN coalesce(location, '') <> '' THEN 'restaurants in ' || location
         WHEN coalesce(ambiance, '') <> ''
           THEN 'romantic restaurant ' || lower(ambiance) || ' ambiance ' || lower(ambiance) || ' dining'
         ELSE query END AS retrieval_text,
    CASE WHEN coalesce(cuisine, '') <> '' AND coalesce(location, '') <> '' THEN 'cuisine_location'
         WHEN coalesce(cuisine, '') <> '' THEN 'cuisine' WHEN coalesce(location, '') <> '' THEN 'location'
         WHEN coalesce(ambiance, '') <> '' THEN 'ambiance' ELSE 'query' END AS rule
  FROM ents
)"""

REWRITE_QUERIES_SQL = f"""
WITH {REWRITE_SQL_CTE}
SELECT request_id, cuisine, location, price_range, ambiance, amenities, retrieval_text, rule FROM rewritten
"""


def extract_entities(spark: SparkSession, tables_dir: str, backend_factory: Callable[[], object] | None = None) -> DataFrame:
    """Entities of every accepted search request, by the language model that ``backend_factory`` makes in each task. Without one,
    an offline extractor that knows the catalog's vocabulary takes its place."""
    from mezze.operators import entities

    accepted = rq.accepted_search(tables.search_requests(spark, tables_dir))
    return entities.extract_entities(accepted, tables.restaurants(spark, tables_dir), backend_factory)


EXTRACTION_MODEL_COMPARISON_SQL = f"""
WITH {PARSE_SQL_CTE},
asked AS (SELECT DISTINCT ON (request_id) request_id, query FROM search_requests),
rows AS (
  SELECT row_number() OVER () AS reply_no, request_id, query, model, coalesce(parsed, false) AS parsed,
    unnest(['cuisine', 'location', 'price_range', 'ambiance', 'amenities']) AS entity,
    unnest([cuisine, location, price_range, ambiance, amenities]) AS value
  FROM parsed JOIN asked USING (request_id)
),
compared AS (
  SELECT *, regexp_replace(lower(coalesce(value, '')), '^\\s+|\\s+$', '', 'g') AS plain FROM rows
),
counted AS (
  SELECT model, entity, count(*) AS n_replies, count(*) FILTER (parsed) AS n_parsed, count(*) FILTER (value <> '') AS n_set,
    count(*) FILTER (value <> '' AND NOT coalesce(contains(lower(query), lower(value)), false)) AS n_invented
  FROM rows GROUP BY ALL
),
pairs AS (
  SELECT a.model, a.entity, count(*) AS n_compared, count(*) FILTER (a.plain = b.plain) AS n_agree
  FROM compared a JOIN compared b ON a.request_id = b.request_id AND a.entity = b.entity AND a.model <> b.model
  WHERE a.parsed AND b.parsed GROUP BY ALL
)
SELECT model, entity, n_replies, n_parsed, n_set, n_invented, coalesce(n_compared, 0) AS n_compared, coalesce(n_agree, 0) AS n_agree
FROM counted LEFT JOIN pairs USING (model, entity)
"""


def extraction_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the language models extract entities: replies that parse, values they invent, and agreement with each other."""
    return rq.compare_models(tables.search_requests(spark, tables_dir), tables.entity_replies(spark, tables_dir))
