"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are dealt into blocks.  A block's index is one sorted array per random
projection.  A query opens a window around its own projection in every array;
a vector inside a window collides with it.  Windows widen step by step, each
step reusing the arrays with a larger radius, until enough vectors collide in
most projections, and exactly those are compared with the query itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import keep, with_row_number

PROJECTIONS = 64
THRESHOLD = 0.7
WIDEN = 1.25
WIDENINGS = 24
BLOCK_ROWS = 8192
QUERY_ROWS = 1024


class CollisionIndex:
    """Sorted projections of the rows of one matrix."""

    def __init__(self, vectors: np.ndarray, projections: int, seed: int = 11):
        self.vectors = vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], projections))
        values = (vectors @ self.lines).T
        self.order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, axis=1)
        self.unit = max(float(np.median(values.std(axis=1))) / 8, 1e-300)

    def candidates(self, query: np.ndarray, wanted: int, threshold: float = THRESHOLD) -> np.ndarray:
        """Rows that collide with the query in at least ``threshold`` of the projections, ``wanted`` of them or all."""
        m, n = self.order.shape
        if n <= wanted:
            return np.arange(n)
        centre = query @ self.lines
        radii = self.unit * WIDEN ** np.arange(WIDENINGS)
        low = np.array([np.searchsorted(row, [c, *(c - radii)]) for row, c in zip(self.sorted, centre, strict=True)])
        high = np.array([np.searchsorted(row, [c, *(c + radii)], "right") for row, c in zip(self.sorted, centre, strict=True)])
        high[:, 0] = low[:, 0]
        counts = np.zeros(n, np.int64)
        for a, b, c, d in zip(low.T[1:].tolist(), low.T[:-1].tolist(), high.T[:-1].tolist(), high.T[1:].tolist(), strict=True):
            entered = [self.order[j, a[j]:b[j]] for j in range(m)] + [self.order[j, c[j]:d[j]] for j in range(m)]
            counts += np.bincount(np.concatenate(entered), minlength=n)
            found = np.flatnonzero(counts >= threshold * m)
            if len(found) >= wanted:
                return found
        return np.arange(n)  # the query lies far from all rows


def _usable(vector: Column) -> Column:
    """Non-null, finite in every component and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(batch: pa.Table, column: str) -> np.ndarray:
    flat = batch.column(column).combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
            extra: int = 500, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` holds for, by Euclidean distance.

    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without an id; vectors of another length than the query's
    are no candidates.  Rows repeating an id and its vector count once, and rows
    with the query's id are never its neighbours.  Each block verifies at least
    ``k + extra`` rows a query.  Ties go to the smaller id.  Fewer candidates than
    ``k`` give fewer rows; no queries or an empty table give none.

    Returns query_id, rank (from 1), vec_id and score.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = keep(with_row_number(
        vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
        .select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), "is_query")
        .where(F.col("id").isNotNull() & _usable(F.col("vector"))).distinct()), "vectors")
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, chunks = max(1, -(-count // block_rows)), max(1, -(-asked // query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    draw = F.xxhash64("id", "row_id")
    # Names of their own: both sides of the search come from one table.
    index = rows.select(F.col("id").alias("vec_id"), F.col("vector").alias("place"), F.size("vector").alias("width"), F.pmod(draw, F.lit(blocks)).cast("int").alias("block"),
                        every(chunks).alias("chunk"))
    queries = rows.where("is_query").select("row_id", "id", "vector", F.size("vector").alias("width"), every(blocks).alias("block"),
                                            F.pmod(draw, F.lit(chunks)).cast("int").alias("chunk"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids, places = right.column("vec_id").to_numpy(), CollisionIndex(_matrix(right, "place"), PROJECTIONS)
            for row, own, query in zip(left.column("row_id").to_numpy(), left.column("id").to_numpy(), _matrix(left, "vector"), strict=True):
                found = places.candidates(query, k + extra)
                found = found[ids[found] != own]
                distance = np.sqrt(((places.vectors[found] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[found], distance))[:k]
                out += [(int(row), int(own), int(ids[found[i]]), float(distance[i])) for i in best]
        columns = list(zip(*out, strict=True)) if out else [[]] * 4
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                         pa.array(columns[3], pa.float64())], names=["query_row", "query_id", "vec_id", "score"])

    keys = ["width", "block", "chunk"]
    found = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(
        search, "query_row long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
