"""Building and incrementally refreshing the chunk index.

A refresh re-renders and re-chunks the current catalog (cheap, JVM-side),
compares a per-restaurant fingerprint of its chunks with the stored index,
and sends only new or changed restaurants through the encoder. Unchanged
restaurants keep their stored rows and vectors; vanished ones drop out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.operators import documents, inference
from mezze.schemas import DOCUMENT_METADATA
from mezze.sources import index_store

_FINGERPRINTED = ("chunk_no", "text", *DOCUMENT_METADATA)


def catalog_chunks(catalog: DataFrame) -> DataFrame:
    """Rendered and chunked catalog rows with their metadata, before embedding."""
    return documents.chunk_documents(documents.render_documents(catalog))


def embed_chunks(chunks: DataFrame, encoder_factory: Callable[[], object] = inference.HashingEncoder) -> DataFrame:
    return chunks.withColumn("embedding", inference.embed_column(F.col("text"), encoder_factory))


def fingerprints(chunks: DataFrame) -> DataFrame:
    """(id, _n, _fp): chunk count and an order-sensitive hash of every chunk's text and metadata."""
    row_hash = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in _FINGERPRINTED])))
    return chunks.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(row_hash).alias("_fp"))


def build_index(catalog: DataFrame, root: str, encoder_factory=inference.HashingEncoder) -> str:
    """Write the full index of ``catalog`` as a new version under ``root``."""
    return index_store.write_index(embed_chunks(catalog_chunks(catalog), encoder_factory), root)


def refreshed_index(current: DataFrame, stored: DataFrame, encoder_factory=inference.HashingEncoder) -> DataFrame:
    """The index of the ``current`` catalog, reusing ``stored`` rows of restaurants whose chunks are unchanged."""
    chunks = catalog_chunks(current)
    same = fingerprints(chunks).join(fingerprints(stored.drop("embedding")), ["id", "_n", "_fp"]).select("id")
    kept = stored.join(same, "id", "left_semi")
    fresh = embed_chunks(chunks.join(same, "id", "left_anti"), encoder_factory)
    return kept.select(*index_store.INDEX_COLUMNS).unionByName(fresh.select(*index_store.INDEX_COLUMNS))


def refresh_index(spark: SparkSession, current: DataFrame, root: str, encoder_factory=inference.HashingEncoder) -> str:
    """Merge ``current`` into the newest index under ``root`` and write the result as a new version."""
    stored = index_store.read_index(spark, root)
    return index_store.write_index(refreshed_index(current, stored, encoder_factory), root)
