"""Whitened embeddings: uncorrelated components of equal variance.

Vectors are put on a grid first, so that equal ones can be grouped: each distinct
vector is weighed (by its copies, or as one), multiplied and whitened once, and
its rows take the result over. Sums are whole numbers and therefore exact. The
covariance is a sum of matrix products, one for each slice of rows; only tables of
the size of the covariance matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeboard.llm.staging import staged

_WHOLE = "decimal(38,0)"
_LONG = np.iinfo(np.int64)
_PART = (1 << 22) - 1


@dataclass(frozen=True)
class Whitening:
    """The fit of all vectors of one length: ``count`` weighs them, ``axes`` has one column per component."""

    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def _matrices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The arrays of a column as one matrix per length, each with its row numbers."""
    vectors = batch.column(column)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[starts[rows][:, None] + np.arange(size)]


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted sums per length and column, in three parts that can't overflow."""
    for batch in batches:
        weights = batch.column(1).to_numpy()
        for rows, matrix in _matrices(batch, 0):
            w = weights[rows]
            n, size = int(w.sum()), matrix.shape[1]
            parts = {"high": matrix >> 44, "middle": matrix >> 22 & _PART, "low": matrix & _PART}
            yield pa.RecordBatch.from_pydict(
                {"size": np.full(size, size), "place": np.arange(size), "n": np.full(size, n)} | {name: w @ part for name, part in parts.items()}
            )


def _products(means: dict[int, np.ndarray]):
    """Rows of the weighted, centred product matrix of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = {size: np.zeros((size, size)) for size in means}
        for batch in batches:
            weights = batch.column(1).to_numpy()
            for rows, matrix in _matrices(batch, 0):
                centred = matrix - means[matrix.shape[1]]
                done[matrix.shape[1]] += (centred * weights[rows][:, None]).T @ centred
        for size, product in done.items():
            if product.any():
                places = np.arange(size)
                yield pa.RecordBatch.from_pydict({
                    "size": np.full(size * size, size), "row": np.repeat(places, size), "place": np.tile(places, size), "value": product.ravel()
                })

    return run


def _covariances(vectors: DataFrame, means: dict[int, np.ndarray], counts: dict[int, int]) -> dict[int, np.ndarray]:
    """The covariance matrix of each length over the columns ``vector`` and ``weight``."""
    out = {size: np.zeros((size, size)) for size in means}
    parts = vectors.select("vector", "weight").mapInArrow(_products(means), "size long, row long, place long, value double")
    for r in parts.groupBy("size", "row", "place").agg(F.sum("value").alias("value")).collect():
        out[r["size"]][r["row"], r["place"]] = r["value"] / counts[r["size"]]
    return out


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """A fit for each length of the whole-numbered ``vector``, which counts ``weight`` times.

    Variance within rounding error of none counts as none.
    """
    sums = vectors.select("vector", "weight").mapInArrow(_column_sums, "size long, place long, n long, high long, middle long, low long")
    whole = [F.sum(F.col(c).cast(_WHOLE)).alias(c) for c in ("n", "high", "middle", "low")]
    counts: dict[int, int] = {}
    totals: dict[int, dict[int, int]] = {}
    for r in sums.groupBy("size", "place").agg(*whole).collect():
        counts[r["size"]] = int(r["n"])
        totals.setdefault(r["size"], {})[r["place"]] = (int(r["high"]) << 44) + (int(r["middle"]) << 22) + int(r["low"])
    ordered = {size: tuple(places[i] for i in range(size)) for size, places in totals.items()}
    means = {size: np.array([s / counts[size] for s in places]) for size, places in ordered.items()}
    fits = {}
    for size, covariance in _covariances(vectors, means, counts).items():
        variances, axes = np.linalg.eigh(covariance)
        variances, axes = variances[::-1], axes[:, ::-1]
        nothing = variances <= variances[0] * size * np.finfo(float).eps
        kept = slice(0, min(components, size))
        fits[size] = Whitening(counts[size], ordered[size], axes[:, kept], np.where(nothing, 0.0, variances)[kept], float(np.trace(covariance)))
    return fits


def _deviations(matrix: np.ndarray, fit: Whitening) -> list[int | None]:
    """Sums over the columns of ``(count * x - sum) ** 2``, exactly; None beyond a long."""
    widest = fit.count * max(abs(int(matrix.min())), abs(int(matrix.max()))) + max(map(abs, fit.sums))
    kind = np.int64 if widest**2 * len(fit.sums) <= _LONG.max else object
    apart = matrix.astype(kind) * fit.count - np.array(fit.sums, dtype=kind)
    return [int(d) if d <= _LONG.max else None for d in (apart * apart).sum(axis=1)]


def _whiten_rows(fits: dict[int, Whitening]):
    """Each vector's components; those without variance are null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, weights = batch.column(2), batch.column(1)
            for rows, matrix in _matrices(batch, 0):
                fit = fits[matrix.shape[1]]
                some = fit.variances > 0
                scale = np.where(some, np.sqrt(np.where(some, fit.variances, 1)), np.nan)
                white = (matrix - fit.mean) @ fit.axes / scale
                taken = pa.array(rows)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel(), from_pandas=True), white.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [keys.take(taken), weights.take(taken), pa.array(np.full(len(rows), matrix.shape[1])), pa.array(_deviations(matrix, fit), pa.int64()), lists.cast(pa.list_(pa.float64()))],
                    names=["key", "weight", "size", "deviation", "whitened"],
                )

    return run


def _identity_error(white: DataFrame, size: int, fit: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, over axes with variance."""
    kept = int((fit.variances > 0).sum())
    if not kept:
        return None
    vectors = white.where(F.col("size") == size).select(F.slice("whitened", 1, kept).alias("vector"), "weight")
    places = vectors.select("weight", F.posexplode("vector").alias("place", "value")).groupBy("place")
    sums = places.agg(F.sum(F.col("value") * F.col("weight")).alias("sum")).collect()
    mean = np.array([r["sum"] / fit.count for r in sorted(sums)])
    return float(np.abs(_covariances(vectors, {kept: mean}, {kept: fit.count})[kept] - np.eye(kept)).max())


def on_grid(vector: Column, steps: int) -> Column:
    """The components rounded down to multiples of ``1 / steps``, as whole numbers; null if any is null or not finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda c: F.floor(c * steps).cast("long")))


def whiten_vectors(rows: DataFrame, vector: str, components: int = 4, steps: int = 256, weigh_copies: bool = False) -> DataFrame:
    """The rows with a usable vector, with ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors are put on a grid of ``steps`` steps to one (see ``on_grid``). With
    ``weigh_copies`` the fit counts every row, else each distinct vector once.
    ``whitened`` holds up to ``components`` numbers: the distance from the mean
    along the axes of the largest variance, in standard deviations, or null on an
    axis without variance. ``explained`` has each axis's share of the whole
    variance, null if there is none. ``n`` counts the vectors fitted, and
    ``deviation`` is the squared distance from their mean times ``n`` squared, a
    whole number, null if it exceeds a long. ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity.

    Rows whose vector is null, empty, or has null or non-finite components are
    left out. Vectors of different lengths are fitted apart. No usable rows give an
    empty table. Existing columns of the added names are replaced.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    grid = rows.select("*", on_grid(F.col(vector), steps).alias("_x")).where(F.size("_x") > 0)
    grid = grid.withColumn("_key", F.unhex(F.md5(F.array_join(F.col("_x").cast("array<string>"), ",").cast("binary"))))
    weight = F.count(F.lit(1)) if weigh_copies else F.lit(1).cast("long")
    distinct = staged(
        grid.groupBy(F.col("_key").alias("key")).agg(F.first("_x").alias("vector"), weight.alias("weight")), "distinct_vectors"
    )
    fits = fit_whitening(distinct, components)
    whitened = distinct.select("vector", "weight", "key").mapInArrow(
        _whiten_rows(fits), "key binary, weight long, size long, deviation long, whitened array<double>"
    )
    white = staged(whitened, "whitened_vectors")
    facts = rows.sparkSession.createDataFrame(
        [
            (size, f.count, [float(v / f.total_variance) if f.total_variance else None for v in f.variances], _identity_error(white, size, f))
            for size, f in fits.items()
        ],
        "size long, n long, explained array<double>, identity_error double",
    )
    of_key = white.join(F.broadcast(facts), "size").select(F.col("key").alias("_key"), *added)
    return grid.drop("_x", *added).join(of_key, "_key").drop("_key")
