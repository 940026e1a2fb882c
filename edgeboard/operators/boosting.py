"""Boosted regression trees for squared error, over rows that stay binned in Spark's cache.

Each feature is kept as one of ``BINS`` bins between quantiles, in blocks of rows.
For each level of a tree every task adds up its residuals per node, feature and
bin, and the splits are chosen from these small sums.

The first tree counts in full, later ones by the learning rate. Each tree leaves
out a share of the rows, picked by a hash of their values, so the choice doesn't
depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeboard.settings import BoostedTrees

BIN_BITS = 5
BINS = 1 << BIN_BITS
# Smaller shares cost more in starting tasks than they save in counting.
ROWS_PER_TASK = 100_000
# Residuals are kept anew after so many trees. Until then each level works out the latest
# trees again, which costs less than to move all rows into the cache for every tree.
KEEP_EVERY = 6
# After so many trees, residuals are worked out from the first tree on, which bounds
# what has to be repeated when an executor is lost. A multiple of the above.
RESTART_EVERY = 48
# Blocks are bytes already; packing them once more would cost more than the counting.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER
TREE_SCHEMA = "tree int, split_feature array<int>, split_at array<double>, leaf array<double>"
BLOCK_SCHEMA = "residual binary, pairs binary, hashes binary"
BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class TreeModel:
    """Complete trees: per tree its splits from the root down, level by level, and its scaled leaves.

    A value up to ``split_at`` goes left.
    """

    features: tuple[str, ...]
    training_rows: int
    split_feature: np.ndarray
    split_at: np.ndarray
    leaf: np.ndarray

    def table(self, spark) -> DataFrame:
        """One row per tree, each with the ordered feature list."""
        rows = [(i, *(part[i].tolist() for part in (self.split_feature, self.split_at, self.leaf)),
                 list(self.features), self.training_rows) for i in range(len(self.leaf))]
        return spark.createDataFrame(rows, f"{TREE_SCHEMA}, features array<string>, training_rows bigint")

    @staticmethod
    def from_table(frame: DataFrame) -> TreeModel:
        rows = sorted(frame.collect(), key=lambda r: r["tree"])
        return _model(rows, rows[0]["features"], rows[0]["training_rows"])

    def predict(self, values: np.ndarray) -> np.ndarray:
        """The projection of each row of ``values``, whose columns are the features in order."""
        at = np.arange(len(values))
        total = np.zeros(len(values))
        inner = self.split_at.shape[1]
        for feature, cut, leaf in zip(self.split_feature, self.split_at, self.leaf):
            node = np.zeros(len(values), np.intp)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (values[at, feature[node]] > cut[node])
            total += leaf[node - inner] if len(node) else 0.0
        return total

    def prediction(self, *values: Column) -> Column:
        """The projection from one column per feature, in order; none may be null."""
        @F.pandas_udf("double")
        def projected(*columns: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.column_stack(columns)))

        return projected(*values)


def _model(rows: list, features: list[str], training_rows: int) -> TreeModel:
    parts = (np.array([r[name] for r in rows]) for name in ("split_feature", "split_at", "leaf"))
    return TreeModel(tuple(features), training_rows, *parts)


@dataclass(frozen=True)
class _Block:
    """Some rows: what the trees so far leave of the target, the bins and the hashes.

    A line of ``pairs`` holds the bins of two features as one number, so that one
    count over both gives the counts of each.
    """

    residual: np.ndarray
    pairs: np.ndarray
    hashes: np.ndarray

    def nodes(self, splits: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The node of each row below the given levels of splits."""
        node = np.zeros(len(self.residual), np.uint16)
        for feature, last in splits:
            right = np.zeros(len(node), bool)
            # Plain numbers, as NumPy's own would widen every value before comparing.
            for k, (f, b) in enumerate(zip(feature.tolist(), last.tolist())):
                pair = self.pairs[f // 2]
                right |= (node == k) & ((pair & (BINS - 1) if f % 2 else pair >> BIN_BITS) > b)
            node = 2 * node + right
        return node

    def after(self, trees: list[tuple[list, np.ndarray]]) -> _Block:
        residual = self.residual.copy()
        for splits, leaf in trees:
            residual -= leaf[self.nodes(splits)]
        return _Block(residual, self.pairs, self.hashes)


def fit_boosted_trees(rows: DataFrame, target: str, features: list[str], trees: BoostedTrees) -> TreeModel:
    """Fit ``trees`` to the ``target`` of all ``rows``, which hold doubles without nulls."""
    held = rows.select(F.col(target).alias("_target"), *features, F.hash(target, *features).alias("_hash"))
    held = held.persist(StorageLevel.MEMORY_AND_DISK)
    marks = [i / BINS for i in range(1, BINS)]
    count, *quantiles = held.agg(
        F.count(F.lit(1)), *[F.percentile_approx(c, marks, 32 * BINS) for c in features]).first()
    if not count:
        held.unpersist()
        raise ValueError("no complete training rows for the tree model")
    cuts = [np.unique(q) for q in quantiles]
    tasks = trees.partitions or min(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK))
    packed = held.repartition(tasks).mapInArrow(lambda batches: _packed(batches, cuts), BLOCK_SCHEMA)
    blocks = packed.rdd.map(lambda r: _Block(
        np.frombuffer(r[0]), np.frombuffer(r[1], np.uint16).reshape(-(-len(cuts) // 2), -1), np.frombuffer(r[2], np.uint32)))
    blocks.persist(KEPT)
    blocks.count()
    held.unpersist()
    try:
        return _model(_grown(blocks, cuts, trees), features, count)
    finally:
        blocks.unpersist()


def _packed(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Batches of target, features and hash as blocks of at least ``BLOCK_ROWS`` rows, but for the last."""
    held, size = [], 0

    def block() -> pa.RecordBatch:
        target, *values, hashes = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        bins = [np.searchsorted(c, v).astype(np.uint16) for c, v in zip(cuts, values)]
        if len(bins) % 2:
            bins.append(np.zeros(size, np.uint16))
        pairs = np.stack([a * BINS + b for a, b in zip(bins[::2], bins[1::2])]).astype(np.uint16)
        parts = [pa.array([part.tobytes()], pa.binary()) for part in (target, pairs, hashes)]
        return pa.record_batch(parts, names=["residual", "pairs", "hashes"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK_ROWS:
            yield block()
            held, size = [], 0
    if size:
        yield block()


def _sums(blocks: Iterable[_Block], splits: list, features: int, factor: np.uint32, limit: np.uint32) -> np.ndarray:
    """Row counts and residuals by node, feature and bin, without the rows whose scrambled hash is above ``limit``."""
    nodes = 1 << len(splits)
    size = nodes * BINS * BINS
    total = np.zeros((2, -(-features // 2), size))
    for block in blocks:
        at = np.flatnonzero(block.hashes * factor <= limit)
        residual = block.residual.take(at)
        start = block.nodes(splits).take(at).astype(np.intp) * (BINS * BINS)
        for k, pair in enumerate(block.pairs):
            cell = pair.take(at).astype(np.intp)
            if splits:
                cell += start
            total[0, k] += np.bincount(cell, minlength=size)
            total[1, k] += np.bincount(cell, residual, size)
    both = total.reshape(2, -1, nodes, BINS, BINS)
    each = np.stack([both.sum(axis=4), both.sum(axis=3)], axis=2).reshape(2, -1, nodes, BINS)
    return each[:, :features].swapaxes(1, 2)


def _best_splits(sums: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature and last left bin of the best split, and the mean residual on either side.

    ``sums`` holds row counts and residuals by node, feature and bin. A node that
    no split improves sends all its rows left.
    """
    left = sums.cumsum(axis=3)
    whole = left[..., -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
    usable = (left[0] > 0) & (right[0] > 0) & allowed[:, :, None]
    gain = np.where(usable, gain, 0.0).reshape(len(allowed), -1)
    best = gain.argmax(axis=1)
    node = np.arange(len(best))
    splits = gain[node, best] > 1e-12 * np.maximum(1.0, np.abs(whole[1, :, 0, 0]))
    feature, last = np.divmod(np.where(splits, best, BINS - 1), BINS)
    sides = np.stack([left[:, node, feature, last], right[:, node, feature, last]], axis=-1)
    return feature, last, sides[1] / np.maximum(sides[0], 1.0)


def _grown(blocks: RDD, cuts: list[np.ndarray], trees: BoostedTrees) -> list[dict]:
    edges = [np.append(c, [np.inf] * (BINS - len(c))) for c in cuts]
    tried = int(np.ceil(trees.feature_share * len(cuts)))
    random = np.random.default_rng(trees.seed)
    limit = np.uint32(min(int(trees.row_share * 2.0**32), 2**32 - 1))
    kept, before, grown, rows = blocks, blocks, [], []
    for tree in range(trees.trees):
        factor = np.uint32(random.integers(1 << 31) * 2 + 1)
        if tree and tree % KEEP_EVERY == 0:
            source, new = (blocks, list(grown)) if tree % RESTART_EVERY == 0 else (kept, grown[-KEEP_EVERY:])
            before, kept = kept, source.map(lambda b, new=new: b.after(new)).persist(KEPT)
        latest = grown[tree - tree % KEEP_EVERY:]
        splits = []
        for level in range(trees.depth):
            parts = kept.mapPartitions(lambda b, s=tuple(splits), f=factor, latest=latest: [
                _sums((x.after(latest) for x in b), s, len(cuts), f, limit)]).collect()
            if before is not blocks:
                before.unpersist()
                before = blocks
            order = random.random((1 << level, len(cuts))).argsort(axis=1).argsort(axis=1)
            feature, last, means = _best_splits(sum(parts), order < tried)
            splits.append((feature, last))
        leaf = means.ravel() * (trees.learning_rate if tree else 1.0)
        grown.append((splits, leaf))
        rows.append({
            "split_feature": [int(f) for feature, _ in splits for f in feature],
            "split_at": [float(edges[f][b]) for feature, last in splits for f, b in zip(feature, last)],
            "leaf": leaf.tolist(),
        })
    if kept is not blocks:
        kept.unpersist()
    return rows
