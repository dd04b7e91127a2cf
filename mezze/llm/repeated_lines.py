"""Removes lines that repeat, also slightly changed, across a corpus.

Two lines are alike if the Jaccard similarity of their character shingles is ``SIMILARITY`` or more. Per line a
MinHash signature is cut into bands; alike lines share at least one band with a probability of 99.8 % at the
threshold, and more above it. Exact copies are found first, and count as one line here. Of the band keys only those
that a Bloom filter finds possibly repeated are shuffled. All different lines of a bucket are compared with each other by
their exact similarity, so nothing is missed there, however large the bucket. A bucket of more than ``BLOCK`` lines is
dealt into parts of about that size, and each pair of parts is compared on its own: no task holds a whole bucket, but the
comparisons grow with the square of its different lines.

Alike lines are linked to groups by union-find. Of each group the line that comes first, by doc_id and
position, stays, and all others are removed from their documents.

Lines without a letter or digit always stay. A line shorter than a shingle is alike only to its exact copies. A
null text stays null. Ids may be null or repeat: a line goes only where its very text was found to repeat an earlier line, and
lines that rows with one id have at the same place do not count as earlier than each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.llm.components import components
from mezze.llm.repeats import possibly_among, possibly_repeated
from mezze.llm.tables import stored
from mezze.sources.tables import table_path

SHINGLE = 8
SIMILARITY = 0.8
BANDS = 12
ROWS = 4
BLOCK = 512
FEW = 24
HEAVY = 1000
_CHUNK_CHARS = 1 << 18
_COLUMNS = 1 << 12
_FACTORS = np.random.default_rng(7).integers(1, 1 << 32, (BANDS * ROWS, 2), dtype=np.uint32) | np.uint32(1)


def _shingle_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of the characters from each position on; the last ones run out of the text."""
    codes = np.frombuffer((text + "\0" * SHINGLE).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    base, h, length = 0x9E3779B97F4A7C15, codes, 1
    while length < SHINGLE:  # hashes of twice the length from two neighbours
        h, base, length = h[:-length] * np.uint64(base) + h[length:], base * base % (1 << 64), length * 2
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h >> np.uint64(32)).astype(np.uint32)


def band_keys(lines: list[str]) -> np.ndarray:
    """One row per line with a 64-bit key for each band of its MinHash signature."""
    out = [np.zeros((0, BANDS), np.int64)]
    at = 0
    while at < len(lines):
        end, chars = at, 0
        while end < len(lines) and chars < _CHUNK_CHARS:
            chars += max(len(lines[end]), SHINGLE)
            end += 1
        part = [x.ljust(SHINGLE, "\0") for x in lines[at:end]]
        lengths = np.array([len(x) for x in part])
        ends = np.cumsum(lengths)
        hashes = _shingle_hashes("".join(part))
        # Every second range holds the shingles that would reach into the next line.
        ranges = np.stack([ends - lengths, ends - SHINGLE + 1], 1).ravel()
        lowest = np.stack([np.minimum.reduceat(hashes * a + b, ranges)[::2] for a, b in _FACTORS], 1).astype(np.uint64)
        keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(part), 1))
        for row in range(ROWS):
            keys = (keys ^ lowest[:, row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        out.append(keys.view(np.int64))
        at = end
    return np.concatenate(out)


def _shingles(line: str) -> set[str]:
    return {line[i : i + SHINGLE] for i in range(max(len(line) - SHINGLE + 1, 1))}


def similarity(a: set[str], b: set[str]) -> float:
    """The Jaccard similarity of two sets of shingles."""
    both = len(a & b)
    return both / (len(a) + len(b) - both)


def _shared_shingles(sets: list[set[str]]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    holders: dict[str, list[int]] = {}
    for i, shingles in enumerate(sets):
        for x in shingles:
            holders.setdefault(x, []).append(i)
    held = [h for h in holders.values() if len(h) > 1]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(held), _COLUMNS):
        some = held[at : at + _COLUMNS]
        marks = np.zeros((len(sets), len(some)), np.float32)
        marks[np.concatenate(some), np.repeat(np.arange(len(some)), [len(h) for h in some])] = 1
        both += marks @ marks.T
    return both.astype(np.float64)


def _join_many(keys: list[int], lines: list[str], parts: list[int] | None) -> list[int]:
    """``join_alike`` for long lists, by matrices."""
    sets = [_shingles(x) for x in lines]
    both, sizes = _shared_shingles(sets), np.array([len(x) for x in sets], np.float64)
    alike = both / (sizes[:, None] + sizes - both) >= SIMILARITY
    if parts:
        alike &= np.not_equal.outer(parts, parts)
    first = np.full(len(lines), -1)
    for i in range(len(lines)):
        new = np.array([i] if first[i] < 0 else [], int)
        while len(new):
            first[new] = i
            new = np.flatnonzero(alike[new].any(0) & (first < 0))
    return [keys[i] for i in first]


def join_alike(keys: list[int], lines: list[str], parts: list[int] | None = None) -> list[int]:
    """For each line the key of the first one that it is alike to, directly or through others of the list. With ``parts``
    only lines of different parts are compared."""
    if len(lines) > FEW:
        return _join_many(keys, lines, parts)
    sets, groups = [_shingles(x) for x in lines], [[i] for i in range(len(lines))]
    sizes = [len(x) for x in sets]
    for i in range(1, len(lines)):
        # Sets whose sizes differ too much need no comparison: the similarity is at most the sizes' ratio.
        least, most = sizes[i] * SIMILARITY, sizes[i] / SIMILARITY
        for j in range(i):
            if groups[i] is groups[j] or not least <= sizes[j] <= most or parts and parts[i] == parts[j]:
                continue
            if similarity(sets[i], sets[j]) >= SIMILARITY:
                one, other = sorted((groups[i], groups[j]), key=len)
                other.extend(one)
                for k in one:
                    groups[k] = other
    firsts = {id(g): keys[min(g)] for g in groups}
    return [firsts[id(g)] for g in groups]


def _judged_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the lines of each block. Rows of a block follow each other; one may go on in the next batch."""

    def judged(block: list[tuple]) -> pa.RecordBatch:
        _, low, high, parts, keys, lines = zip(*block)
        firsts = join_alike(list(keys), list(lines), list(parts) if low[0] != high[0] else None)
        linked = [(a, b) for a, b in zip(keys, firsts) if a != b]
        return pa.RecordBatch.from_pydict({n: pa.array([x[k] for x in linked], pa.int64()) for k, n in enumerate("ab")})

    block: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(n).to_pylist() for n in ("bucket", "low", "high", "part", "line_key", "line"))):
            if block and block[0][:3] != row[:3]:
                yield judged(block)
                block = []
            block.append(row)
    if block:
        yield judged(block)


def _has_sign(line):
    return line.rlike(r"[\p{L}\p{N}]")


def _signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The band keys of each line."""
    for batch in batches:
        bands = band_keys(batch.column("line").to_pylist())
        column = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("line_key"), column], ["line_key", "bands"])


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")).where(_has_sign(F.col("line")))
    return lines.withColumn("line_key", F.xxhash64("line"))


def _join_groups(rows: DataFrame, groups: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row per ``key`` and in ``n`` at least the number of its rows.

    Fewer than ``HEAVY`` keys can hold more than that part of all rows each. Those are broadcast, so the rows of a very
    frequent key stay where they are; the others are merged.
    """
    heavy = F.broadcast(groups.where(F.col("n") > n_rows / HEAVY))
    light = groups.where(F.col("n") <= n_rows / HEAVY).hint("merge")
    return rows.join(heavy, key).unionByName(rows.join(heavy.select(key), key, "left_anti").join(light, key))


def _crowded(members: DataFrame) -> DataFrame:
    """The members of buckets with several lines, and the bucket's size. Of buckets with the same lines one is enough."""
    digest = F.bit_xor(F.xxhash64("line_key"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("line_key").alias("low"), digest.alias("digest"))
    chosen = stored(sizes.where("n > 1").groupBy("n", "low", "digest").agg(F.min("bucket").alias("bucket")).select("bucket", "n"), "shared-bands")
    return stored(_join_groups(members, chosen, "bucket", members.count()), "shared-members")


def alike_links(lines: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (a, b) between the keys of alike but different lines. ``lines`` has line_key and line, ``signed`` line_key
    and bands. Both hold every line once; a few more copies do no harm."""
    keys = signed.select("line_key", F.explode("bands").alias("bucket"))
    maybe = possibly_repeated(keys.select("bucket"), signed.count() * BANDS).maybe(F.col("bucket"))
    members = _crowded(stored(keys.where(maybe).distinct(), "band-members"))
    wanted = members.select("line_key").distinct()
    among = possibly_among(wanted, wanted.count()).maybe(F.col("line_key"))
    texts = stored(lines.select("line_key", "line").where(among).dropDuplicates(["line_key"]), "candidate-lines")
    n_parts = F.ceil(F.col("n") / BLOCK)
    dealt = members.withColumn("part", F.pmod(F.xxhash64("line_key"), n_parts))
    # Every part meets every other one, and itself.
    dealt = dealt.select("bucket", "line_key", "part", F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)).alias("other"))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    blocks = dealt.join(texts.hint("merge"), "line_key").select("bucket", "low", "high", "part", "line_key", "line")
    blocks = blocks.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "line_key")
    return stored(blocks.mapInArrow(_judged_blocks, "a long, b long"), "alike-lines")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text without the lines that repeat an earlier one, n_lines and n_dropped."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = stored(_lines(docs).select("doc_id", "line_no", "line_key"), "lines")
    n_lines = lines.count()
    place = F.struct("doc_id", "line_no")
    again = possibly_repeated(lines.select("line_key"), n_lines).maybe(F.col("line_key"))
    copies = stored(lines.where(again).groupBy("line_key").agg(F.min(place).alias("first"), F.count("*").alias("n")), "copied-lines")
    # Of exact copies the first alone is compared with other lines.
    first = possibly_among(copies.select(F.xxhash64("line_key", "first.doc_id", "first.line_no").alias("key")), copies.count())
    different = _lines(docs).where(~again | first.maybe(F.xxhash64("line_key", "doc_id", "line_no")))
    signed = stored(different.select("line_key", "line").mapInArrow(_signed_lines, "line_key long, bands array<long>"), "signed-lines")
    roots = components(alike_links(different, signed))
    linked = roots.select("node").union(roots.select("root").distinct())
    alike = possibly_among(linked, linked.count()).maybe(F.col("line_key"))
    touched = stored(lines.withColumn("again", again).where(F.col("again") | alike), "touched-lines")
    known = copies.unionByName(touched.where("not again").select("line_key", place.alias("first"), F.lit(1).cast("long").alias("n")))
    known = known.join(roots.hint("merge"), F.col("line_key") == F.col("node"), "left")
    known = stored(known.select("line_key", "first", "n", F.coalesce("root", "line_key").alias("root")), "known-lines")
    groups = stored(known.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1"), "line-groups")
    firsts = _join_groups(known.select("root", "line_key", F.col("n").alias("copies")), groups, "root", n_lines)
    firsts = stored(firsts.select("line_key", "first", F.col("copies").alias("n")), "first-places")
    later = _join_groups(touched, firsts, "line_key", n_lines).where(place != F.col("first"))
    dropped = later.groupBy(F.col("doc_id").alias("from_id")).agg(F.collect_set(F.xxhash64("line_no", "line_key")).alias("dropped"))
    dropped = stored(dropped, "dropped-lines")
    # Documents that lose no line pass straight through. The others are merged, as their number grows with the corpus.
    id_key = F.xxhash64("doc_id")
    among = possibly_among(dropped.select(F.xxhash64("from_id")), dropped.count()).maybe(id_key)
    flagged = docs.withColumn("changed", among)
    changed = flagged.where("changed").join(dropped.hint("merge"), F.col("doc_id").eqNullSafe(F.col("from_id")), "left")
    same = flagged.where("not changed").withColumn("dropped", F.lit(None).cast(dropped.schema["dropped"].dataType))
    rows = changed.select("doc_id", "text", "dropped").unionByName(same.select("doc_id", "text", "dropped"))
    split = F.split("text", "\n", -1)
    # Rows that share an id share this list, so a line must also have the text that was meant.
    kept = F.filter(split, lambda line, i: ~F.array_contains("dropped", F.xxhash64(i, F.xxhash64(line))))
    rows = rows.select("doc_id", "text", F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"), F.when(F.col("dropped").isNotNull(), kept).alias("kept"))
    return rows.select(
        "doc_id",
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        "n_lines",
        F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that the corpus has already, in the same or nearly the same form."""
    return drop_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
