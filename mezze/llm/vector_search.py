"""Exact top-k search by inner product, with a table of distances to pivots.

Appending one more component to each vector, so that all have the same length, turns the largest inner
product into the smallest distance. The distances from every vector to a few dozen pivots are computed once.
For a query and a candidate, the greatest difference of their distances to one pivot is a lower bound on the
distance between them. Candidates are evaluated in the order of that bound, until it shows that none of the
others can reach the k best. The products themselves are integers, so results are exact.

Rows that have the same pivots nearest to them are dealt into the same blocks. The range of a block's distances to each
pivot bounds the score of all its rows at once. A query first searches the block of the highest bound. Its k-th best score
there rules out all blocks, and within the others all rows, whose bounds are lower; how many that are depends on how much the
vectors cluster. A block and some of the queries that need it are one task's work.

Vectors that are null, or hold null or non-finite components, take no part; a shorter vector counts as filled up with
zeros. A repeated id counts as one row, with the smallest of its vectors. With no vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mezze.llm.tables import stored
from mezze.sources.tables import table_path

TOP = 20
PIVOTS = 32
QUERY_SHARE = 20
SCALE = 64
QUERIES_PER_BLOCK = 4096
ROWS_PER_BLOCK = 8192
MOST_BLOCKS = 1 << 15  # their bounds, 512 bytes each, are broadcast; beyond that blocks grow
_FIRST_LOOK = 256
_PAIRS = 1 << 21
_ROWS_OUT = 1 << 13


def _matrix(column: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64) -> np.ndarray:
    """A list column as a matrix, short lists filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == len(column) * width:
        return flat.reshape(len(column), width).astype(dtype)
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype)
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``vector``: floor(scale * x) of every component, for the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where("vec_id is not null").where(finite).groupBy("vec_id").agg(F.min(vector).alias("vector"))


def top_products(vectors: DataFrame, is_query: str, k: int = TOP) -> DataFrame:
    """For each row of ``vectors`` (vec_id, vector of longs) that meets the condition ``is_query``: its k largest
    inner products with other rows, ties to the smaller vec_id. Returns query_id, rank, vec_id and score."""
    vectors = stored(vectors, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    width, longest = width or 1, longest or 0.0
    # PIVOTS vectors at most come to the driver.
    pivots = _matrix(pa.array([r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()], pa.list_(pa.int64())), width)
    cells = min(max(1, -(-n // (PIVOTS * ROWS_PER_BLOCK))), PIVOTS)  # per nearest pivot
    pivot_rest = np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0))

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"), width)
            norm = (x**2).sum(1)
            products = x @ pivots.T
            as_row = 2 * longest - 2 * (products + np.sqrt(np.maximum(longest - norm, 0))[:, None] * pivot_rest)
            as_query = norm[:, None] + longest - 2 * products
            kind = pa.list_(pa.float64())
            near = np.argsort(as_row, 1, kind="stable")
            cell = (near[:, 0] * PIVOTS + near[:, min(1, len(pivots) - 1)] % cells).astype(np.int64)
            columns = {n: pa.array(list(np.sqrt(np.maximum(d, 0))), kind) for n, d in (("row_pivots", as_row), ("query_pivots", as_query))}
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "cell": pa.array(cell)} | columns)

    table = stored(
        vectors.mapInArrow(add_distances, "vec_id long, vector array<long>, cell long, row_pivots array<double>, query_pivots array<double>"), "pivot-table"
    )
    full = max(ROWS_PER_BLOCK, -(-n // MOST_BLOCKS))
    sizes = table.groupBy("cell").agg(F.ceil(F.count("*") / full).alias("parts"))  # PIVOTS squared rows at most
    block = F.shiftleft("cell", 32) + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    rows = table.join(F.broadcast(sizes), "cell").select("vec_id", "vector", F.col("row_pivots").alias("pivots"), block.alias("block"))
    bounds = BlockBounds(rows, len(pivots), longest, k)
    queries = table.where(is_query).select("vec_id", "vector", F.col("query_pivots").alias("pivots"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = _search_block(asked, there, width, longest, k) if asked.num_rows and there.num_rows else ([], [], [])
        return pa.table({n: pa.array(np.concatenate(v) if v else [], pa.int64()) for n, v in zip(("query_id", "vec_id", "score"), found)})

    def visit(asked: DataFrame) -> DataFrame:
        """Search the block of each row of ``asked``. Queries of a much wanted block are dealt into parts, each with a copy of it."""
        parts = F.broadcast(asked.groupBy("block").agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("parts")))
        left = asked.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).drop("parts")
        right = rows.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        by = ["block", "part"]
        return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(search, "query_id long, vec_id long, score long")

    first = stored(visit(bounds.highest(queries)), "first-scores")
    least = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    best = first.unionByName(visit(bounds.others(queries.join(least, "vec_id", "left"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class BlockBounds:
    """For each block of ``rows`` the least and the greatest distance to each pivot, which bound the scores of its rows."""

    def __init__(self, rows: DataFrame, n_pivots: int, longest: float, k: int) -> None:
        ends = [F.array(*(f(F.col("pivots")[p]) for p in range(max(n_pivots, 1)))).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))]
        found = rows.groupBy("block").agg(F.count("*").alias("n"), *ends).orderBy("block").toArrow()
        low, high = (_matrix(found.column(n), max(n_pivots, 1)).T for n in ("low", "high"))
        values = found.column("block").to_numpy(), found.column("n").to_numpy(), low, high
        self.shared, self.longest = rows.sparkSession.sparkContext.broadcast(values), longest
        self.k = k

    def highest(self, queries: DataFrame) -> DataFrame:
        """Each query with the block that may hold the highest score, of those with enough rows if there are any."""
        return self._paired(queries.withColumn("least", F.lit(None).cast("long")), True)

    def others(self, queries: DataFrame) -> DataFrame:
        """Each query with all other blocks that may hold a score of ``least`` or more; all of them, if that is null."""
        return self._paired(queries, False)

    def _paired(self, queries: DataFrame, first: bool) -> DataFrame:
        shared, longest, k = self.shared, self.longest, self.k

        def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks, sizes, low, high = shared.value
            step = max(1, _PAIRS // max(len(blocks), 1))
            for whole in batches:
                for at in range(0, whole.num_rows, step):
                    batch = whole.slice(at, step)
                    pivots = _matrix(batch.column("pivots"), len(low))
                    norm = _square_sums(batch.column("vector"))
                    gap = np.zeros((len(norm), len(blocks)))
                    for distance, lowest, highest in zip(pivots.T[:, :, None], low, high):
                        np.maximum(gap, np.maximum(distance - highest, lowest - distance), out=gap)
                    most = _highest_score(norm[:, None], longest, gap)
                    chosen = np.argmax(np.where(sizes > k, most, most - 4 * (longest + norm[:, None] + 1)), 1)
                    if first:
                        query, block = np.arange(len(norm)), chosen
                    else:
                        wanted = most >= batch.column("least").cast(pa.float64()).fill_null(-np.inf).to_numpy(zero_copy_only=False)[:, None]
                        wanted[np.arange(len(norm)), chosen] = False
                        query, block = np.nonzero(wanted)
                    for start in range(0, len(query), _ROWS_OUT):
                        some = slice(start, start + _ROWS_OUT)
                        columns = {n: batch.column(n).take(pa.array(query[some])) for n in ("vec_id", "vector", "pivots", "least")}
                        yield pa.RecordBatch.from_pydict(columns | {"block": pa.array(blocks[block[some]])})

        return queries.select("vec_id", "vector", "pivots", "least").mapInArrow(
            pair, "vec_id long, vector array<long>, pivots array<double>, least long, block long"
        )


def _square_sums(vectors: pa.Array) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    squares = vectors.flatten().to_numpy(zero_copy_only=False).astype(float) ** 2
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), squares, len(lengths))


def _highest_score(norm, longest: float, distance: np.ndarray) -> np.ndarray:
    """No row at this distance or more has a higher score. A little is added for the rounding of distances."""
    return (norm + longest - distance**2) / 2 + 1e-5 * (longest + norm) + 1


def _search_block(asked: pa.Table, there: pa.Table, width: int, longest: float, k: int) -> tuple[list, list, list]:
    query_ids, ids = asked.column("vec_id").to_numpy(), there.column("vec_id").to_numpy()
    order = np.argsort(ids)
    ids, x = ids[order], _matrix(there.column("vector"), width)[order]
    n_pivots = len(there.column("pivots")[0])
    q, q_pivots = _matrix(asked.column("vector"), width), _matrix(asked.column("pivots"), n_pivots, np.float32)
    # By pivot, not by row: each difference is then one pass over adjacent numbers.
    x_pivots = np.ascontiguousarray(_matrix(there.column("pivots"), n_pivots, np.float32)[order].T)
    # Sums below 2^53 are exact in floating point; beyond that integers are multiplied.
    if width * max(np.abs(x).max(initial=0), 1) * max(np.abs(q).max(initial=0), 1) >= 2**53:
        x, q = _matrix(there.column("vector"), width, np.int64)[order], _matrix(asked.column("vector"), width, np.int64)
    norms = (q.astype(float) ** 2).sum(1)
    least = asked.column("least").cast(pa.float64()).fill_null(-np.inf).to_numpy()
    found: tuple[list, list, list] = ([], [], [])
    for query_id, vector, pivots, norm, floor in zip(query_ids, q, q_pivots, norms, least):
        bound = np.zeros(len(ids), np.float32)
        for row_distance, distance in zip(x_pivots, pivots):
            np.maximum(bound, np.abs(row_distance - distance), out=bound)
        most = _highest_score(norm, longest, bound.astype(float))
        within = np.flatnonzero(most >= floor)
        by_bound, at, step = within[np.argsort(-most[within], kind="stable")], 0, _FIRST_LOOK
        best_rows, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while at < len(by_bound) and (len(best_rows) < k or most[by_bound[at]] >= best_scores[-1]):
            look = by_bound[at : at + step]
            look = look[ids[look] != query_id]
            rows = np.concatenate([best_rows, look])
            scores = np.concatenate([best_scores, (x[look] @ vector).astype(np.int64)])
            top = np.lexsort((rows, -scores))[:k]
            best_rows, best_scores = rows[top], scores[top]
            at, step = at + step, step * 2
        for part, values in zip(found, (np.full(len(best_rows), query_id), ids[best_rows], best_scores)):
            part.append(values)
    return found


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all the others."""
    vectors = scaled_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return top_products(vectors, f"vec_id % {QUERY_SHARE} = 0")
