"""Request tables: validation, entity replies, retrieval rewrites.

Every step is a projection, a per-key de-duplication or a small per-request
window; none collects a request's rows anywhere but its own hash partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mezze.functions import text as tx
from mezze.schemas import ENTITY_FIELDS

MIN_QUERY_CHARS = 3
MAX_QUERY_CHARS = 500
DEFAULT_THREAD = "default"

VALIDATED_COLUMNS = ("endpoint", "request_id", "received_at", "client_id", "thread_id", "valid", "reject_reason")


def once_per_request(requests: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows equal in request_id are copies, so one survives."""
    return requests.dropDuplicates(["request_id"])


def normalise_thread(thread: Column) -> Column:
    return F.when(thread.isNull() | (thread == ""), F.lit(DEFAULT_THREAD)).otherwise(thread)


def validate_search(requests: DataFrame, min_chars: int = MIN_QUERY_CHARS, max_chars: int = MAX_QUERY_CHARS,
                    dedupe: bool = True) -> DataFrame:
    """Search requests with a reject reason (null when valid) and a normalised thread.

    ``dedupe=False`` leaves repeated deliveries to the caller (streams drop
    them within their watermark instead of keeping every id forever).
    """
    q = F.col("query")
    n = F.length(q)
    reason = (
        F.when(q.isNull(), "missing_query")
        .when(n < min_chars, "query_too_short")
        .when(n > max_chars, "query_too_long")
    )
    source = once_per_request(requests) if dedupe else requests
    return source.select(
        F.lit("search").alias("endpoint"),
        "request_id",
        "received_at",
        "client_id",
        normalise_thread(F.col("thread_id")).alias("thread_id"),
        reason.isNull().alias("valid"),
        reason.alias("reject_reason"),
        "query",
    )


def validate_predict(requests: DataFrame, max_id: int | None, dedupe: bool = True) -> DataFrame:
    """Prediction requests checked against the id range 1 .. ``max_id`` (the largest catalog id)."""
    rid = F.col("restaurant_id")
    upper = F.lit(max_id).cast("long")
    reason = F.when(rid.isNull(), "missing_restaurant_id").when((rid < 1) | upper.isNull() | (rid > upper), "restaurant_id_out_of_range")
    source = once_per_request(requests) if dedupe else requests
    return source.select(
        F.lit("predict").alias("endpoint"),
        "request_id",
        "received_at",
        "client_id",
        F.lit(None).cast("string").alias("thread_id"),
        reason.isNull().alias("valid"),
        reason.alias("reject_reason"),
        "restaurant_id",
    )


def largest_id(catalog: DataFrame) -> int | None:
    """The largest catalog id: one scalar aggregate."""
    return catalog.agg(F.max("id")).first()[0]


def request_validation(search: DataFrame, predict: DataFrame, catalog: DataFrame) -> DataFrame:
    s = validate_search(search).select(*VALIDATED_COLUMNS)
    p = validate_predict(predict, largest_id(catalog)).select(*VALIDATED_COLUMNS)
    return s.unionByName(p)


def accepted_search(search: DataFrame) -> DataFrame:
    """Distinct valid search requests, thread normalised, query as received."""
    return validate_search(search).where("valid").select("request_id", "received_at", "client_id", "thread_id", "query")


def accepted_predict(predict: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        validate_predict(predict, largest_id(catalog))
        .where("valid")
        .select("request_id", "received_at", "client_id", "restaurant_id")
    )


# ---------------------------------------------------------------- entity replies

FENCE = "```"
JSON_FENCE = "```json"
END_MARK = "#end"


def reply_payload(reply: Column) -> Column:
    """The JSON candidate of a reply: the first json-tagged fence, else the first fence, else all of it."""
    s = tx.strip(reply)
    after_json = F.substring_index(F.substring(s, F.instr(s, JSON_FENCE) + F.lit(len(JSON_FENCE)), 1 << 30), FENCE, 1)
    after_fence = F.substring_index(F.substring(s, F.instr(s, FENCE) + F.lit(len(FENCE)), 1 << 30), FENCE, 1)
    picked = F.when(s.contains(JSON_FENCE), after_json).when(s.contains(FENCE), after_fence).otherwise(s)
    return tx.strip(picked)


def _value_text(v: Column, written: Column) -> Column:
    """Text of one JSON value: a string as is, a list as its elements' texts joined by spaces, a number as ``written``, else its JSON."""
    kind = F.schema_of_variant(v)

    def scalar(x):
        return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string")).otherwise(F.to_json(x))

    as_list = F.array_join(F.transform(F.try_variant_get(v, "$", "array<variant>"), scalar), " ")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(kind == "STRING", F.variant_get(v, "$", "string"))
        .when(kind.startswith("ARRAY"), as_list)
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), written)
        .otherwise(F.to_json(v))
    )


def parse_entity_replies(replies: DataFrame) -> DataFrame:
    """One row per reply: whether it held a JSON object, and the five entity fields."""
    payload = reply_payload(F.col("reply"))
    # Between brackets and before an end mark, text after the object or a second one is an error or a third element.
    framed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{END_MARK}"]')))
    parts = F.try_variant_get(framed, "$", "array<variant>")
    single = (F.size(parts) == 2) & F.schema_of_variant(F.get(parts, F.lit(0))).startswith("OBJECT")
    staged = replies.select(
        "*", F.get(parts, F.lit(0)).alias("_doc"), F.coalesce(single, F.lit(False)).alias("parsed"),
        F.from_json(payload, "map<string,string>").alias("_written"),
    )
    fields = [
        F.when(F.col("parsed"), _value_text(F.variant_get(F.col("_doc"), f"$.{k}", "variant"), F.col("_written")[k])).alias(k)
        for k in ENTITY_FIELDS
    ]
    keep = [c for c in replies.columns if c != "reply"]
    return staged.select(*keep, "parsed", *fields)


def compare_models(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per language model and entity: how many of its replies parse, hold a value, and hold one that the request never mentions, and how
    often it agrees with the other models' replies to the same request.

    Agreement comes from counts of equal values per request, so replies are never paired, however often a request was retried.
    """
    asked = once_per_request(requests).select("request_id", F.lower("query").alias("asked"))
    parsed = parse_entity_replies(replies).join(asked, "request_id")
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("entity"), F.col(k).alias("value")) for k in ENTITY_FIELDS]))
    rows = parsed.select("request_id", "model", "parsed", "asked", values.alias("e")).select("*", "e.entity", F.lower("e.value").alias("value"))
    is_set = tx.is_set(F.col("value"))
    mentioned = F.coalesce(F.col("asked").contains(F.col("value")), F.lit(False))
    counts = rows.groupBy("request_id", "entity", "model", F.coalesce(tx.strip(F.col("value")), F.lit("")).alias("compared")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count_if("parsed").alias("parsed"),
        F.count_if(is_set).alias("set"),
        F.count_if(is_set & ~mentioned).alias("invented"),
    )

    def total(*keys: str) -> Column:
        return F.sum("parsed").over(Window.partitionBy("request_id", "entity", *keys))

    pairs = counts.select("*", (total() - total("model")).alias("others"), (total("compared") - F.col("parsed")).alias("agreeing"))
    return pairs.groupBy("model", "entity").agg(
        *[F.sum(c).alias(f"n_{c}") for c in ("replies", "parsed", "set", "invented")],
        F.sum(F.col("parsed") * F.col("others")).alias("n_compared"),
        F.sum(F.col("parsed") * F.col("agreeing")).alias("n_agree"),
    )


def latest_reply(replies: DataFrame) -> DataFrame:
    """Per request, the reply with the largest replied_at (ties: the smallest reply text)."""
    w = Window.partitionBy("request_id").orderBy(F.col("replied_at").desc(), F.col("reply").asc_nulls_last())
    return replies.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def request_entities(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Accepted requests with the entities of their latest reply (five nulls without a reply)."""
    parsed = parse_entity_replies(latest_reply(replies)).select("request_id", *ENTITY_FIELDS)
    return requests.join(parsed, "request_id", "left")


# ---------------------------------------------------------------- rewrites

REWRITE_RULES = ("cuisine_location", "cuisine", "location", "ambiance", "query")


def rewrite_columns(query: Column, cuisine: Column, location: Column, ambiance: Column) -> tuple[Column, Column]:
    """Retrieval text and rule name, by the first template whose entities are set."""
    c, l, a = cuisine, location, ambiance
    low_a = F.lower(a)
    text = (
        F.when(tx.is_set(c) & tx.is_set(l), F.concat(c, F.lit(" cuisine restaurant "), c, F.lit(" food in "), l))
        .when(tx.is_set(c), F.concat(c, F.lit(" cuisine "), c, F.lit(" restaurant")))
        .when(tx.is_set(l), F.concat(F.lit("restaurants in "), l))
        .when(tx.is_set(a), F.concat(F.lit("romantic restaurant "), low_a, F.lit(" ambiance "), low_a, F.lit(" dining")))
        .otherwise(query)
    )
    rule = (
        F.when(tx.is_set(c) & tx.is_set(l), "cuisine_location")
        .when(tx.is_set(c), "cuisine")
        .when(tx.is_set(l), "location")
        .when(tx.is_set(a), "ambiance")
        .otherwise("query")
    )
    return text, rule


def rewrite_queries(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Accepted requests with entities, retrieval text and the rule that chose it (keeps ``query``)."""
    ents = request_entities(requests, replies)
    text, rule = rewrite_columns(F.col("query"), F.col("cuisine"), F.col("location"), F.col("ambiance"))
    return ents.select("*", text.alias("retrieval_text"), rule.alias("rule"))
