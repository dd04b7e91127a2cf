"""Entity extraction for search requests, as a batch job.

With a caller-supplied model backend, each request's prompt goes through it
in Arrow batches and the raw replies are parsed like any stored reply. The
offline default is a deterministic stand-in built from the catalog itself:
word n-grams of each query are equi-joined with the catalog's vocabulary of
cuisines, locations and tags (the longest match per field wins) and a budget
is read by pattern. Its output is rendered as a fenced JSON reply, so both
paths share the reply parser.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mezze.operators import inference
from mezze.operators import requests as rq

STAND_IN_MODEL = "catalog-vocabulary"
BUDGET_PATTERN = r"(?i)(under|below|less than|<)\s*(?:aed\s*)?([0-9]+)|aed\s*([0-9]+)"

EXTRACTION_PROMPT = (
    "Extract the restaurant search criteria from the request below. Reply with one JSON object with the keys "
    "cuisine, location, price_range, ambiance and amenities; use null for anything not mentioned.\n\nRequest: "
)


def vocabulary(catalog: DataFrame) -> DataFrame:
    """(field, term, value): lower-cased catalog terms per entity field, with a display form."""
    def tags(col: str, field: str) -> DataFrame:
        parts = catalog.select(F.explode(F.split(F.col(col), ",")).alias("v"))
        return parts.select(F.lit(field).alias("field"), F.trim("v").alias("value"))

    whole = [
        catalog.select(F.lit("cuisine").alias("field"), F.trim("cuisine").alias("value")),
        catalog.select(F.lit("location").alias("field"), F.trim("location").alias("value")),
        tags("amenities", "amenities"),
        tags("attributes", "ambiance"),
    ]
    vocab = whole[0]
    for df in whole[1:]:
        vocab = vocab.unionByName(df)
    vocab = vocab.where(F.col("value").isNotNull() & (F.col("value") != ""))
    term = F.array_join(_words(F.col("value")), " ")
    return vocab.groupBy("field", term.alias("term")).agg(F.min("value").alias("value")).where("term <> ''")


def _words(text: Column) -> Column:
    """Lower-cased words; queries and catalog terms are parted alike, so hyphenated terms match."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w+"), 0)


def query_ngrams(requests: DataFrame, max_n: int) -> DataFrame:
    """(request_id, gram): every run of 1 to ``max_n`` consecutive lower-cased words of the query."""
    words = _words(F.col("query"))
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(max_n)),
            lambda n: F.transform(
                F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(
                    F.array().cast("array<int>")
                ),
                lambda i: F.array_join(F.slice(words, i + 1, n), " "),
            ),
        )
    )
    return requests.select("request_id", F.explode(F.array_distinct(grams)).alias("gram")).where(F.col("gram") != "")


def _budget(query: Column) -> Column:
    under = F.regexp_extract(query, BUDGET_PATTERN, 2)
    aed = F.regexp_extract(query, BUDGET_PATTERN, 3)
    return F.when(under != "", F.concat(F.lit("under "), under)).when(aed != "", F.concat(F.lit("AED "), aed))


def vocabulary_replies(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, model, reply): the stand-in extractor's answer as a fenced JSON reply."""
    terms = vocabulary(catalog)
    longest = terms.agg(F.max(F.size(F.split("term", " ")))).first()[0] or 1
    hits = query_ngrams(requests, longest).join(terms, F.col("gram") == F.col("term"))
    best = hits.groupBy("request_id", "field").agg(
        F.max_by("value", F.struct(F.length("term"), F.col("term"))).alias("value")
    )
    wide = best.groupBy("request_id").pivot("field", ["cuisine", "location", "amenities", "ambiance"]).agg(
        F.first("value")
    )
    j = requests.select("request_id", "query").join(wide, "request_id", "left")
    doc = F.to_json(
        F.struct(
            F.col("cuisine"), F.col("location"), _budget(F.col("query")).alias("price_range"),
            F.col("ambiance"), F.col("amenities"),
        ),
        {"ignoreNullFields": "false"},
    )
    return j.select(
        "request_id",
        F.lit(STAND_IN_MODEL).alias("model"),
        F.concat(F.lit("```json\n"), doc, F.lit("\n```")).alias("reply"),
    )


def extract_entities(requests: DataFrame, catalog: DataFrame,
                     backend_factory: Callable[[], object] | None = None) -> DataFrame:
    """Per accepted request: the model, its raw reply, whether it parsed, and the five entities."""
    if backend_factory is None:
        replies = vocabulary_replies(requests, catalog)
    else:
        prompts = requests.select("request_id", F.concat(F.lit(EXTRACTION_PROMPT), F.col("query")).alias("prompt"))
        answered = inference.generate_answers(prompts, backend_factory)
        replies = answered.select("request_id", F.lit("caller-model").alias("model"), F.col("answer").alias("reply"))
    # The reply goes through the parser beside its copy, so the model is asked once.
    parsed = rq.parse_entity_replies(replies.withColumn("raw_reply", F.col("reply")))
    return parsed.select(
        "request_id", "model", F.col("raw_reply").alias("reply"), "parsed", "cuisine", "location", "price_range", "ambiance", "amenities"
    )
