"""Near duplicates by SimHash, with covering locality-sensitive hashing.

A text's words are what white space separates, A-Z in lower case. Each run of ``shingle`` words is hashed
and every bit of the fingerprint is the majority of that bit over the hashes. Two documents are linked when
their fingerprints differ in at most ``distance`` bits, and grouped with all they reach.

The search looks at distinct fingerprints only, however often each occurs:

1. Masks cover the 64 bits such that every pair within the distance agrees on all bits of some mask. A
   fingerprint alone under each of its masks has no partner and leaves the search.
2. Two fingerprints lie within the distance exactly if some bit pattern lies half-way between them. Each
   remaining one is written beside the patterns around it, and those that meet at a pattern are linked to
   one of them. A pattern has few fingerprints around it, so no bucket is compared pair by pair.

A null text counts as empty; a text without words has fingerprint zero, linked like any other. A text of
fewer words than a shingle is hashed whole. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mezze.llm.components import components
from mezze.llm.tables import per_text, stored
from mezze.sources.tables import table_path

BITS = 64
SEED = 42
SHINGLE = 3
DISTANCE = 2
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text, as an unsigned number."""
    # bytes.lower() and bytes.split() know just A-Z and ASCII white space, whatever the text's language.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-shingle]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def covering_masks(distance: int) -> list[int]:
    """2^(distance+1) - 1 masks; any ``distance`` bits are left out together by at least one of them.

    Each bit gets a non-zero vector of distance+1 binary digits; a mask keeps the bits whose vector has an
    odd product with the mask's own. As many equations as bits differ always leave a non-zero solution.
    """
    n = (1 << (distance + 1)) - 1
    return [sum(1 << bit for bit in range(BITS) if ((bit % n + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _around(fp: Column, flips: int) -> Column:
    """All patterns that differ from ``fp`` in up to ``flips`` bits, with the number of bits."""
    near = [(k, sum(1 << b for b in bits)) for k in range(flips + 1) for bits in combinations(range(BITS), k)]
    table = F.array(*[F.struct(F.lit(k).alias("flips"), F.lit(_signed(m)).alias("mask")) for k, m in near])
    return F.transform(table, lambda x: F.struct(x["flips"].alias("flips"), x["mask"].bitwiseXOR(fp).alias("pattern")))


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fp`` values within the distance of each other."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(covering_masks(distance))])
    tables = fingerprints.select("fp", F.explode(keys).alias("key"))
    shared = stored(
        tables.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high").select("key"), "shared-buckets"
    )
    candidates = tables.join(shared, "key", "left_semi").select("fp").distinct()
    met = candidates.select("fp", F.explode(_around(F.col("fp"), (distance + 1) // 2)).alias("at"))
    # For an odd distance the one side lies a bit closer to the pattern than the other.
    hub = F.min(F.when(F.col("at.flips") <= distance // 2, F.col("fp"))).over(Window.partitionBy("at.pattern"))
    return met.select(F.col("fp").alias("a"), hub.alias("b")).where("a <> b").distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, text_key (a hash of its text), fp (long), root (the smallest fingerprint of its
    group, which no other group has), component_id (the smallest doc_id reachable, itself included) and component_size."""

    def make():
        return lambda texts: {"fp": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = stored(per_text(docs.select("doc_id", text_key.alias("text_key"), "text"), "doc_id long, text_key long, fp long", make), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct, distance))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first_id", "n"
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("component_size"))
    named = stored(rooted.select("fp", "root").join(groups, "root"), "components")
    return rows.join(named, "fp").select("doc_id", "text_key", "fp", "root", "component_id", "component_size")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` with one left of each group, the one with the smallest doc_id, with all columns.
    Ids may be missing or repeat: groups are told apart by their fingerprints."""
    grouped = (
        group_near_duplicates(docs, shingle, distance)
        .where("component_size > 1")
        .groupBy("doc_id", "text_key")
        .agg(F.min("root").alias("root"))
    )
    grouped = stored(grouped, "near-duplicates").alias("g")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("g.doc_id")) & (rows["text_key"] == F.col("g.text_key"))
    joined = rows.join(grouped, same, "left").select("row", "root")
    first = joined.where("root is not null").groupBy("root").agg(F.min(F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row")).alias("first"))
    return joined.where("root is null").select("row.*").unionByName(first.select("first.row.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates that it belongs to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return group_near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
