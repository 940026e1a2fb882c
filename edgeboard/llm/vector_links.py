"""Near-duplicate vectors by p-stable hashing and exact cosines.

Normalised vectors that are close in cosine are close in Euclidean distance.
A hash adds a random shift to a Gaussian projection and rounds it down to a
multiple of the width; ``hashes`` of them form the bucket key of one table.
Vectors that share a bucket in any of the tables are compared exactly in
double precision. At a cosine of 0.98 and the defaults a pair is missed about
once in a thousand cases, and closer pairs less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.llm.components import connected_components
from edgeboard.llm.staging import staged

# Rows of a crowded bucket that are compared with each other at a time.
BLOCK_ROWS = 2048
# Rows that one comparing task aims at.
TASK_ROWS = 20_000


def _bucket_keys(unit: np.ndarray, tables: int, hashes: int, width: float) -> np.ndarray:
    """One 64-bit key per row and table; the projections depend only on the dimension."""
    rng = np.random.default_rng(unit.shape[1])
    planes = rng.standard_normal((unit.shape[1], tables * hashes))
    shifts = rng.uniform(0, width, tables * hashes)
    cells = np.floor((unit @ planes + shifts) / width).astype(np.int64).reshape(len(unit), tables, hashes)
    keys = np.zeros(cells.shape[:2], dtype=np.uint64)
    for h in range(hashes):
        keys = (keys ^ cells[:, :, h].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _unit(vectors: pd.Series) -> np.ndarray:
    raw = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    raw /= np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _hash_rows(tables: int, hashes: int, width: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                yield same[["class"]].assign(keys=list(_bucket_keys(_unit(same["vector"]), tables, hashes, width)))

    return run


def _compare(left: pd.DataFrame, right: pd.DataFrame, table: int, least: float, out: list) -> None:
    """Links between two blocks of one bucket that no earlier table has found."""
    a, b = np.stack(left["unit"]), np.stack(right["unit"])
    linked = a @ b.T >= least
    if left is right:
        np.fill_diagonal(linked, False)
    if table:
        keys_a, keys_b = np.stack(left["keys"])[:, :table], np.stack(right["keys"])[:, :table]
        for i in np.flatnonzero(linked.any(axis=1)):
            js = np.flatnonzero(linked[i])
            linked[i, js[(keys_b[js] == keys_a[i]).any(axis=1)]] = False
    if not linked.any():
        return
    names_a, names_b = left["class"].to_numpy(), right["class"].to_numpy()
    copies_a, copies_b = left["copies"].to_numpy(), right["copies"].to_numpy()
    rows = np.flatnonzero(linked.any(axis=1))
    # A link to the smallest partner of every row on both sides keeps all of them connected:
    # rows of one component that differ in it are joined through the partners' own links.
    out.append(pd.DataFrame({"class": names_a[rows], "links": linked[rows] @ copies_b, "partner": None}))
    if left is not right:
        columns = np.flatnonzero(linked.any(axis=0))
        out.append(pd.DataFrame({"class": names_b[columns], "links": copies_a @ linked[:, columns], "partner": None}))
    out.append(_spanning(linked, names_a, names_b if left is not right else None))


def _spanning(linked: np.ndarray, names_a: np.ndarray, names_b: np.ndarray | None) -> pd.DataFrame:
    """A link per row to the first row of its component, found by spreading the lowest label."""
    n = len(names_a)
    if names_b is None:
        names, label = names_a, np.arange(n)
    else:
        names, label = np.concatenate([names_a, names_b]), np.arange(n + len(names_b))
    far = len(names)
    while True:
        before = label.copy()
        if names_b is None:
            label = np.minimum(label, np.where(linked, label[None, :], far).min(axis=1))
        else:
            label[:n] = np.minimum(label[:n], np.where(linked, label[None, n:], far).min(axis=1))
            label[n:] = np.minimum(label[n:], np.where(linked, label[:n, None], far).min(axis=0))
        if (label == before).all():
            moved = np.flatnonzero(label != np.arange(far))
            return pd.DataFrame({"class": names[moved], "links": 0, "partner": names[label[moved]]})


def _compare_task(least: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out: list[pd.DataFrame] = []
        rows = rows.assign(unit=list(_unit(rows["vector"])) if rows["vector"].map(len).nunique() == 1 else [_unit(pd.Series([v]))[0] for v in rows["vector"]])
        for (table, _, low, high), group in rows.groupby(["table", "bucket", "low", "high"], sort=False):
            if low == high:
                _compare(group, group, int(table), least, out)
            else:
                _compare(group[group["block"] == low], group[group["block"] == high], int(table), least, out)
        if not out:
            return pd.DataFrame({"class": pd.Series(dtype=object), "links": pd.Series(dtype="int64"), "partner": pd.Series(dtype=object)})
        return pd.concat(out, ignore_index=True).astype({"links": "int64"})

    return run


def link_vectors(
    rows: DataFrame,
    vector: str,
    key: str,
    within: str,
    min_cosine: float,
    tables: int = 24,
    hashes: int = 16,
    width: float = 2.0,
) -> DataFrame:
    """Adds ``n_links``, ``component_id`` and ``kept`` to every row.

    Only rows with equal, non-null ``within`` are compared. ``n_links`` counts
    the other rows at a cosine of at least ``min_cosine``; ``component_id`` is
    the smallest ``key`` reachable over links, and ``kept`` marks the row that
    has it. Vectors that are null, empty, zero, or hold null or non-finite
    components have no links. Equal vectors are hashed once and counted with
    their copies. Existing columns of the added names are replaced.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = (
        F.col(within).isNotNull()
        & F.coalesce(F.size(numbers) > 0, F.lit(False))
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0)
    )
    same = F.concat_ws("-", F.hex(F.xxhash64(F.col(within), numbers)), F.hex(F.xxhash64(F.lit("second"), numbers, F.col(within))))
    marked = rows.withColumn("_class", F.when(F.coalesce(usable, F.lit(False)), same))
    classes = staged(
        marked.where("_class is not null")
        .groupBy(F.col("_class").alias("class"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("first"), F.first(F.xxhash64(F.col(within), F.size(numbers))).alias("within"), F.first(numbers).alias("vector")),
        "vectors",
    )
    hashed = staged(classes.select("class", "vector").mapInPandas(_hash_rows(tables, hashes, width), "class string, keys array<long>"), "vector_keys")
    members = hashed.join(classes.select("class", "within"), "class").select(
        "class", "within", F.posexplode("keys").alias("table", "key")
    ).select("class", "table", F.xxhash64("within", "table", "key").alias("bucket"))
    crowded = staged(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    tasks = max(1, -(-(crowded.agg(F.sum("n")).first()[0] or 0) // TASK_ROWS))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    placed = (
        members.join(crowded, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("class", "table", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = staged(
        placed.join(classes.select("class", "copies", "vector"), "class")
        .join(hashed, "class")
        .groupBy(F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks)))
        .applyInPandas(_compare_task(min_cosine), "class string, links long, partner string"),
        "vector_links",
    )
    linked = found.where("partner is null").groupBy("class").agg(F.sum("links").alias("_links"))
    roots = connected_components(found.where("partner is not null"), "class", "partner")
    named = roots.join(classes.select(F.col("class").alias("node"), "first"), "node")
    lowest = named.groupBy("root").agg(F.min("first").alias("_lowest"))
    summary = (
        classes.select("class", "copies", "first")
        .join(linked, "class", "left")
        .join(roots.withColumnRenamed("node", "class"), "class", "left")
        .join(lowest, "root", "left")
        .select(
            F.col("class").alias("_class"),
            (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("_lowest", "first").alias("component_id"),
        )
    )
    added = ["n_links", "component_id", "kept"]
    kept = [F.col(c) for c in rows.columns if c not in added]
    return (
        marked.drop(*added).join(summary, "_class", "left")
        .select(*kept, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", key).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(key), F.lit(False)))
    )
