"""Approximate nearest neighbours by collision-counting hashing.

Vectors are dealt into blocks, and each block is indexed by many random projections, each a sorted array. A query
opens a window around its own projection in every array and widens all windows step by step (virtual
rehashing). A vector that falls into enough windows is close with high probability, so its exact cosine
is computed. The search of a block ends once it has enough neighbours within the radius that the windows
stand for. Blocks are searched independently and the best of all blocks win.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 128
#: The radii that windows stand for, up to the greatest distance between unit vectors.
RADII = [0.25 * 1.15**step for step in range(15)]
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024

#: A vector at distance R collides in a window of half-width R with the probability that a normal variable is
#: within one deviation. The threshold lies two deviations of the count below its mean: 98 % of such vectors reach it.
COLLIDES = math.erf(math.sqrt(0.5))
THRESHOLD = math.floor(PROJECTIONS * COLLIDES - 2 * math.sqrt(PROJECTIONS * COLLIDES * (1 - COLLIDES)))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class SortedProjections:
    """The index of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.axes = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], PROJECTIONS))
        projected = (vectors / self.norms[:, None]) @ self.axes
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def nearest(self, query_ids: list[int], queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """(query, id, cosine) of the ``k`` vectors found nearest to each query, its own left out; ties go to the smaller id."""
        norms = np.sqrt((queries * queries).sum(axis=1))
        centres = (queries / norms[:, None]) @ self.axes
        windows: list[np.ndarray] = []
        for number, (query_id, query, norm) in enumerate(zip(query_ids, queries, norms)):
            collisions = np.zeros(len(self.ids), np.int64)
            waiting = self.ids != query_id
            found, cosines = np.zeros(0, np.int64), np.zeros(0)
            for step, radius in enumerate([*RADII, None]):
                if radius is None:  # the windows hold everything
                    new = np.flatnonzero(waiting)
                else:
                    if step == len(windows):
                        windows.append(self._windows(centres, radius))
                    wide = windows[step][number].tolist()
                    inner = windows[step - 1][number].tolist() if step else [(low, low) for low, _ in wide]
                    parts = [p for o, (x, y), (a, b) in zip(self.order, wide, inner) for p in (o[x:a], o[b:y])]
                    collisions += np.bincount(np.concatenate(parts), minlength=len(collisions))
                    new = np.flatnonzero(waiting & (collisions >= THRESHOLD))
                waiting[new] = False
                found = np.concatenate([found, new])
                cosines = np.concatenate([cosines, (self.vectors[new] * query).sum(axis=1) / (self.norms[new] * norm)])
                if not waiting.any() or radius and np.count_nonzero(cosines >= 1 - radius * radius / 2) >= k:
                    break
            for best in np.lexsort((self.ids[found], -cosines))[:k]:
                yield query_id, int(self.ids[found[best]]), float(cosines[best])

    def _windows(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """For every query and projection, the range of the sorted array within ``radius`` of the query."""
        ends = [np.searchsorted(v, np.stack([c - radius, c + radius], axis=1)) for v, c in zip(self.sorted, centres.T)]
        return np.stack(ends, axis=1).astype(np.int32)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row the ``k`` other vectors of largest cosine found: query_id, rank from 1, vec_id, score.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; ``is_query`` picks the queries among them. Vectors of
    different length are not compared. With ``k`` or fewer others, all of them are returned.
    """
    usable_rows = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("length"), is_query.alias("asks")
    )
    rows, asking = usable_rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-rows // BLOCK_VECTORS)), max(1, -(-asking // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_blocks - 1).cast("bigint")))
        )

    def matrix(table: pa.Table) -> np.ndarray:
        return np.array(table.column("embedding").combine_chunks().flatten()).reshape(len(table), -1)

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(queries):
            index = SortedProjections(block.column("vec_id").to_numpy(), matrix(block))
            out += index.nearest(queries.column("vec_id").to_pylist(), matrix(queries), k)
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else ((), (), ()), kinds.values())], names=list(kinds))

    keys = ("length", "block", "query_block")
    found = (
        dealt(usable_rows, "block", blocks, "query_block", query_blocks)
        .groupBy(*keys)
        .cogroup(dealt(usable_rows.where("asks"), "query_block", query_blocks, "block", blocks).groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
