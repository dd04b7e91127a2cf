"""Log jobs over a data folder: rate-limit replay, thread histories, service metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.operators import activity as act
from mezze.operators import requests as rq
from mezze.plans.request_jobs import REQUEST_VALIDATION_SQL, REWRITE_QUERIES_SQL
from mezze.session import cut_lineage
from mezze.sources import tables


def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accepted search and prediction requests as (endpoint, request_id, client_id, received_at)."""
    search = rq.accepted_search(tables.search_requests(spark, tables_dir))
    predict = rq.accepted_predict(tables.predict_requests(spark, tables_dir), tables.restaurants(spark, tables_dir))
    cols = ["endpoint", "request_id", "client_id", "received_at"]
    return search.withColumn("endpoint", F.lit("search")).select(*cols).unionByName(
        predict.withColumn("endpoint", F.lit("predict")).select(*cols)
    )


def rate_limit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.rate_limit_audit(accepted_requests(spark, tables_dir))


def admitted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted search requests that the rate limit admits, with thread and query."""
    audit = rate_limit_audit(spark, tables_dir).where("admitted and endpoint = 'search'").select("request_id")
    search = rq.accepted_search(tables.search_requests(spark, tables_dir))
    return search.join(audit, "request_id", "left_semi")


def thread_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.thread_history(admitted_messages(spark, tables_dir))


def follow_up_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of the thread histories with the entities of its conversation so far and its retrieval text."""
    messages = cut_lineage(admitted_messages(spark, tables_dir))
    return act.follow_up_context(messages, rq.request_entities(messages.select("request_id"), tables.entity_replies(spark, tables_dir)))


def service_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search and prediction request with the status it should have got and the one logged."""
    catalog = tables.restaurants(spark, tables_dir)
    search = rq.validate_search(tables.search_requests(spark, tables_dir)).withColumn("restaurant_id", F.lit(None).cast("long"))
    predict = rq.validate_predict(tables.predict_requests(spark, tables_dir), rq.largest_id(catalog))
    columns = ("endpoint", "request_id", "client_id", "received_at", "valid", "restaurant_id")
    verdicts = cut_lineage(search.select(*columns).unionByName(predict.select(*columns)))
    audit = act.rate_limit_audit(verdicts.where("valid"))
    return act.reconcile_log(verdicts, audit, catalog, tables.api_log(spark, tables_dir))


def request_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.request_metrics(tables.api_log(spark, tables_dir))


# Reference SQL, for DuckDB over the same tables. The admission rule is a fold, so
# the oracle is a recursive query carrying each client's admitted times.

RATE_LIMIT_SQL_CTE = """
acc AS (
  SELECT 'search' AS endpoint, request_id, client_id, received_at, 30 AS lim FROM (
    SELECT DISTINCT ON (request_id) * FROM search_requests ORDER BY request_id)
  WHERE query IS NOT NULL AND length(query) BETWEEN 3 AND 500
  UNION ALL
  SELECT 'predict', request_id, client_id, received_at, 60 FROM (
    SELECT DISTINCT ON (request_id) * FROM predict_requests ORDER BY request_id)
  WHERE restaurant_id IS NOT NULL AND restaurant_id >= 1 AND restaurant_id <= (SELECT max(id) FROM restaurants)
),
ordered AS (
  SELECT *, epoch_us(received_at) AS t,
    row_number() OVER (PARTITION BY client_id ORDER BY received_at, endpoint, request_id) AS rn
  FROM acc
),
fold AS (
  WITH RECURSIVE f(client_id, rn, endpoint, request_id, received_at, held, window_count, admitted) AS (
    SELECT client_id, rn, endpoint, request_id, received_at,
      CASE WHEN lim > 0 THEN [t] ELSE [] END, 0, lim > 0
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.client_id, o.rn, o.endpoint, o.request_id, o.received_at,
      CASE WHEN len(list_filter(f.held, lambda x: o.t - x < 60000000)) < o.lim
           THEN list_append(list_filter(f.held, lambda x: o.t - x < 60000000), o.t)
           ELSE list_filter(f.held, lambda x: o.t - x < 60000000) END,
      len(list_filter(f.held, lambda x: o.t - x < 60000000)),
      len(list_filter(f.held, lambda x: o.t - x < 60000000)) < o.lim
    FROM f JOIN ordered o ON o.client_id = f.client_id AND o.rn = f.rn + 1
  )
  SELECT * FROM f
)"""

RATE_LIMIT_AUDIT_SQL = f"""
WITH {RATE_LIMIT_SQL_CTE}
SELECT endpoint, request_id, client_id, received_at, CAST(window_count AS INTEGER) AS window_count, admitted FROM fold
"""

THREAD_HISTORY_SQL = f"""
WITH {RATE_LIMIT_SQL_CTE},
msgs AS (
  SELECT s.request_id, s.received_at,
    CASE WHEN s.thread_id IS NULL OR s.thread_id = '' THEN 'default' ELSE s.thread_id END AS thread_id,
    s.query AS message
  FROM (SELECT DISTINCT ON (request_id) * FROM search_requests ORDER BY request_id) s
  JOIN fold f ON f.request_id = s.request_id AND f.endpoint = 'search' AND f.admitted
)
SELECT thread_id, CAST(row_number() OVER (PARTITION BY thread_id ORDER BY received_at, request_id) AS INTEGER) AS turn,
  request_id, received_at, message
FROM msgs
"""

REQUEST_METRICS_SQL = """
WITH l AS (SELECT DISTINCT ON (request_id) * FROM api_log ORDER BY request_id)
SELECT
  count(*) FILTER (WHERE endpoint IN ('/search', '/predict')) AS total_requests,
  count(*) FILTER (WHERE endpoint = '/search') AS search_requests,
  count(*) FILTER (WHERE endpoint = '/predict') AS predict_requests,
  count(*) FILTER (WHERE endpoint IN ('/search', '/predict') AND status >= 500) AS errors,
  avg(latency_ms) FILTER (WHERE endpoint IN ('/search', '/predict') AND status = 200) AS avg_latency_ms,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS elapsed_seconds
FROM l
"""

_CARRIED = ", ".join(
    f"last_value(nullif(r.{c}, '') IGNORE NULLS) OVER earlier AS {c}, nullif(r.{c}, '') AS own_{c}"
    for c in ("cuisine", "location", "price_range", "ambiance", "amenities")
)

FOLLOW_UP_CONTEXT_SQL = f"""
WITH h AS ({THREAD_HISTORY_SQL}), r AS ({REWRITE_QUERIES_SQL}),
known AS (
  SELECT h.thread_id, h.turn, h.request_id, h.message, {_CARRIED}
  FROM h JOIN r USING (request_id)
  WINDOW earlier AS (PARTITION BY h.thread_id ORDER BY h.turn ROWS UNBOUNDED PRECEDING)
)
SELECT thread_id, turn, request_id, cuisine, location, price_range, ambiance, amenities,
  CAST((cuisine IS NOT NULL AND own_cuisine IS NULL)::INT + (location IS NOT NULL AND own_location IS NULL)::INT
    + (price_range IS NOT NULL AND own_price_range IS NULL)::INT + (ambiance IS NOT NULL AND own_ambiance IS NULL)::INT
    + (amenities IS NOT NULL AND own_amenities IS NULL)::INT AS INTEGER) AS n_inherited,
  CASE WHEN cuisine IS NOT NULL AND location IS NOT NULL
         THEN cuisine || ' cuisine restaurant ' || cuisine || ' food in ' || location
       WHEN cuisine IS NOT NULL THEN cuisine || ' cuisine ' || cuisine || ' restaurant'
       WHEN location IS NOT NULL THEN 'restaurants in ' || location
       WHEN ambiance IS NOT NULL
         THEN 'romantic restaurant ' || lower(ambiance) || ' ambiance ' || lower(ambiance) || ' dining'
       ELSE message END AS retrieval_text
FROM known
"""

SERVICE_LOG_RECONCILIATION_SQL = f"""
WITH v AS ({REQUEST_VALIDATION_SQL}), a AS ({RATE_LIMIT_AUDIT_SQL}),
p AS (SELECT DISTINCT request_id, restaurant_id FROM predict_requests),
asked AS (
  SELECT v.endpoint, v.request_id,
    CASE WHEN NOT v.valid THEN 422
         WHEN NOT a.admitted THEN CASE v.endpoint WHEN 'search' THEN 500 ELSE 429 END
         WHEN v.endpoint = 'predict' AND p.restaurant_id NOT IN (SELECT id FROM restaurants) THEN 404
         ELSE 200 END AS expected_status
  FROM v LEFT JOIN a USING (endpoint, request_id) LEFT JOIN p ON v.endpoint = 'predict' AND p.request_id = v.request_id
),
logged AS (
  SELECT DISTINCT substr(endpoint, 2) AS endpoint, request_id, status AS logged_status FROM api_log
  WHERE endpoint IN ('/search', '/predict')
)
SELECT endpoint, request_id, CAST(expected_status AS INTEGER) AS expected_status, CAST(logged_status AS INTEGER) AS logged_status,
  CASE WHEN expected_status IS NULL THEN 'unrequested' WHEN logged_status IS NULL THEN 'unlogged'
       WHEN expected_status = logged_status THEN 'agrees' ELSE 'differs' END AS outcome
FROM asked FULL JOIN logged USING (endpoint, request_id)
"""
