"""Exact nearest neighbours by inner product, as a join of blocks of vectors.

Queries and candidates are dealt to the cells of a grid; each cell compares all of
its queries with all of its candidates. Vectors are rounded to 8-bit codes, whose
product tiles give every inner product to within a known error. Only pairs that
can still be among the nearest by that bound are computed in double precision and
enter the query's heap. The heaps of a query's cells are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeboard.llm.staging import staged

# Bytes of vectors in double precision: most of one side of a cell, and the unit that the number of candidate blocks grows from.
SIDE_BYTES = 64 << 20
UNIT_BYTES = 256 << 10
# Queries and candidates of one product tile.
TILE_QUERIES, TILE_CANDIDATES = 512, 8192
# Pairs computed exactly at a time.
PAIRS = 1 << 16


class _Coded:
    """Vectors with their 8-bit codes, norms, and how far the codes are off."""

    def __init__(self, ids: pd.Series, vectors: pd.Series) -> None:
        self.ids = ids.to_numpy()
        self.vectors = np.stack(vectors.to_numpy())
        self.step = np.abs(self.vectors).max(axis=1) / 127
        self.codes = np.rint(self.vectors / self.step[:, None]).astype(np.int8)
        # A little more than the true lengths, so that rounding can't break the bound.
        self.norm = np.linalg.norm(self.vectors, axis=1) * (1 + 1e-9)
        self.off = np.linalg.norm(self.vectors - self.codes * self.step[:, None], axis=1) + 1e-9 * self.norm

    def __len__(self) -> int:
        return len(self.ids)


def _tile(queries: _Coded, candidates: _Coded, q: slice, c: slice) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of the codes, and how far the true ones can be from them."""
    # Whole numbers up to 2 ** 24 are exact in single precision, those beyond in double.
    exact = np.float32 if queries.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    products = queries.codes[q].astype(exact) @ candidates.codes[c].astype(exact).T
    about = products * queries.step[q, None] * candidates.step[c]
    return about, queries.off[q, None] * candidates.norm[c] + (queries.norm[q] + queries.off[q])[:, None] * candidates.off[c]


def _search(queries: _Coded, candidates: _Coded, k: int) -> Iterator[tuple[int, int, float]]:
    """``(query, candidate, score)`` of the ``k`` best candidates of every query."""
    for low in range(0, len(queries), TILE_QUERIES):
        q = slice(low, min(low + TILE_QUERIES, len(queries)))
        heaps: list[list[tuple[float, int]]] = [[] for _ in range(q.stop - q.start)]
        for first in range(0, len(candidates), TILE_CANDIDATES):
            c = slice(first, min(first + TILE_CANDIDATES, len(candidates)))
            about, error = _tile(queries, candidates, q, c)
            own = queries.ids[q, None] == candidates.ids[c]
            least = np.array([h[0][0] if len(h) == k else -math.inf for h in heaps])
            surely = np.where(own, -math.inf, about - error)
            if surely.shape[1] > k:
                least = np.maximum(least, np.partition(surely, -k, axis=1)[:, -k])
            rows, columns = np.nonzero((about + error >= least[:, None]) & ~own)
            for at in range(0, len(rows), PAIRS):
                r, s = rows[at : at + PAIRS], columns[at : at + PAIRS]
                scores = (queries.vectors[low + r] * candidates.vectors[first + s]).sum(axis=1)
                for i, item in zip(r.tolist(), zip(scores.tolist(), (-candidates.ids[first + s]).tolist())):
                    heap = heaps[i]
                    if len(heap) < k:
                        heapq.heappush(heap, item)
                    elif item > heap[0]:
                        heapq.heapreplace(heap, item)
        for query, heap in zip(queries.ids[q].tolist(), heaps):
            for score, other in heap:
                yield query, -other, score


def _search_cell(k: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        for _, same in cell.groupby(cell["vector"].map(len)):
            queries, candidates = same[same["asks"]], same[~same["asks"]]
            if len(queries) and len(candidates):
                found += _search(_Coded(queries["id"], queries["vector"]), _Coded(candidates["id"], candidates["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    return run


def _usable(rows: DataFrame, vector: str, key: str) -> DataFrame:
    """``(id, vector)`` in double precision, without rows that take no part."""
    numbers: Column = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(key).cast("long").alias("id"), F.when(finite & F.exists(numbers, lambda x: x != 0), numbers).alias("vector")).where(
        "id is not null and vector is not null"
    )


def nearest_vectors(queries: DataFrame, candidates: DataFrame, vector: str, key: str, k: int) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` nearest candidates of every query, nearest first.

    ``score`` is the inner product in double precision, the nearest has the
    largest, and of equal ones the smaller ``key`` comes first. A query's own key is
    no candidate for it; with fewer than ``k`` candidates all are returned. ``key``
    is a whole number; rows without one, and vectors that are null, empty, zero, or
    hold null or non-finite components take no part. Vectors of different lengths
    are not compared. Of rows that repeat a key and vector one takes part.
    """
    asked = staged(_usable(queries, vector, key).distinct(), "query_vectors")
    # Beyond the k + 1 smallest ids of equal vectors, none can be among the k nearest of a query.
    copies = Window.partitionBy("vector").orderBy("id")
    searched = _usable(candidates, vector, key).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    searched = staged(searched.drop("copy"), "candidate_vectors")
    size = F.coalesce(F.sum(8 * F.size("vector")), F.lit(0))
    asked_bytes, searched_bytes = asked.agg(size).first()[0], searched.agg(size).first()[0]
    # The longest lists of results come from many small blocks, so their number grows with the root of the table first.
    query_blocks = asked_bytes // SIDE_BYTES + 1
    blocks = max(math.isqrt(searched_bytes // UNIT_BYTES), searched_bytes // SIDE_BYTES) + 1

    def placed(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    left = placed(asked, "row", query_blocks, "column", blocks).withColumn("asks", F.lit(True))
    right = placed(searched, "column", blocks, "row", query_blocks).withColumn("asks", F.lit(False))
    found = left.unionByName(right).groupBy("row", "column").applyInPandas(_search_cell(k), "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
