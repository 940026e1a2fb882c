"""Near-duplicate documents by MinHash with tensored banding.

A band key of six MinHash values would cost six fresh values per table.
Here each document gets ``factors`` small hashes of three values, and every
pair of them forms the key of one table: 16 factors, 48 values in all, serve
120 tables that would otherwise need 720. Two documents meet in a table as soon
as two of their factors agree. Candidates are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.llm.candidates import BITMAP_WORDS, group_candidates
from edgeboard.llm.shingles import mixed, shingle_hashes
from edgeboard.llm.staging import staged

_VALUES_PER_FACTOR = 3
# Document ids up to this count (some 20 MB) are broadcast to the scan that fetches their texts.
BROADCAST_IDS = 1_000_000


def _factors(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One hash per factor, made of its three MinHash values."""
    lowest = np.full(seeds.shape, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, ((shingles[at : at + 4096, None] ^ seeds) * (seeds | np.uint64(1))).min(axis=0))
    out = np.zeros(len(seeds) // _VALUES_PER_FACTOR, dtype=np.uint64)
    for k in range(_VALUES_PER_FACTOR):
        out = mixed(out + lowest[k::_VALUES_PER_FACTOR])
    return out.view(np.int64)


def _signatures(words: int, factors: int):
    seeds = np.random.default_rng(20).integers(1, 1 << 63, factors * _VALUES_PER_FACTOR, dtype=np.uint64)

    @F.pandas_udf("n_shingles long, factors array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes, keys = [], []
            for text in texts:
                found = shingle_hashes(text, words)
                sizes.append(len(found))
                keys.append(_factors(found, seeds) if len(found) else None)
            yield pd.DataFrame({"n_shingles": sizes, "factors": keys})

    return signed


def _bitmap(values: np.ndarray) -> np.ndarray:
    """``BITMAP_WORDS`` words in which every value sets one bit."""
    bits = np.zeros(BITMAP_WORDS, np.uint64)
    np.bitwise_or.at(bits, values % np.uint64(BITMAP_WORDS), np.uint64(1) << (values >> np.uint64(8) & np.uint64(63)))
    return bits.view(np.int64)


def _shingle_sets(words: int):
    @F.pandas_udf("item array<long>, bits array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shingle_hashes(t, words) for t in texts]
            yield pd.DataFrame({"item": [s.view(np.int64) for s in found], "bits": [_bitmap(s) for s in found]})

    return sets


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    words: int = 5,
    min_percent: int = 80,
    factors: int = 16,
) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked if their distinct ``words``-word shingles have a
    Jaccard similarity of at least ``min_percent`` percent; ``component_id`` is
    the smallest key reachable over links. Equal texts are compared once. A
    null text, or one without words, has no shingles and no links. Rows that
    repeat a key keep their own result each. At a similarity of 0.8 about one
    pair in 5,000 shares no table; closer pairs are missed far less often.
    """
    signed = docs.select(F.col(key).alias("id"), F.md5(F.col(text)).alias("copy"), _signatures(words, factors)(F.col(text)).alias("s"))
    rows = staged(signed.select("id", "copy", "s.*"), "signatures")
    texts = staged(
        rows.where("n_shingles > 0")
        .groupBy("copy")
        .agg(F.min("id").alias("first"), F.first("n_shingles").alias("size"), F.first("factors").alias("factors"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct_texts",
    )
    tables = [F.xxhash64(F.lit(n), F.col("factors")[i], F.col("factors")[j]) for n, (i, j) in enumerate(combinations(range(factors), 2))]
    members = texts.select(F.explode(F.array(*tables)).alias("key"), "node")

    def fetch(nodes: DataFrame) -> DataFrame:
        wanted = staged(texts.join(nodes, "node").select("node", "copy", "first", "size"), "candidate_texts")
        small = wanted.count() <= BROADCAST_IDS
        source = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(
            F.broadcast(wanted) if small else wanted,
            (F.md5("_text") == F.col("copy")) & F.col("_id").eqNullSafe(F.col("first")),
        )
        # A repeated row brings its text more than once.
        return source.select("node", "size", _shingle_sets(words)("_text").alias("s")).select("node", "size", "s.*").dropDuplicates(["node"])

    roots = group_candidates(members, fetch, min_percent)
    named = texts.select("copy", "first", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = named.groupBy("root").agg(F.min("first").alias("component"))
    of_copy = named.join(lowest, "root").select("copy", "component")
    component = F.coalesce("component", "id")
    return rows.join(of_copy, "copy", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")
    )
