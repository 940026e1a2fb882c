"""Packing token pieces into fixed-length sequences with a grouping genetic algorithm.

Pieces are dealt at random into regions of bounded size. Several islands
evolve packings of the same region: a crossover injects whole well-filled
sequences of one packing into another, drops the sequences that now repeat a
piece, and puts the displaced pieces where they fit best. Between epochs each
island passes its best packing to the next one. The best packing of a region
is kept, so bins never span regions and no task holds more than one region.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.llm.staging import staged

Packing = list[list[int]]


def _place(bins: Packing, items: list[int], lengths: list[int], capacity: int) -> Packing:
    """Put ``items``, longest first, into the fullest sequence with room, or a new one."""
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -lengths[i]):
        need = lengths[item]
        at = bisect_left(room, (need, -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(item)
        else:
            left, k = capacity, len(bins)
            bins.append([item])
        if left > need:
            insort(room, (left - need, k))
    return bins


def _fitness(bins: Packing, lengths: list[int], capacity: int) -> float:
    """Mean squared fill: fewer and fuller sequences score higher."""
    return sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins) / max(1, len(bins))


def _crossover(receiver: Packing, donor: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    full = [b for b in donor if sum(lengths[i] for i in b) >= 0.98 * capacity] or donor
    injected = [list(b) for b in rng.sample(full, max(1, len(full) // 3))]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in receiver:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    # The emptiest sequences are opened too, so that their pieces can fill gaps elsewhere.
    kept.sort(key=lambda b: -sum(lengths[i] for i in b))
    for b in kept[len(kept) - len(kept) // 20 :]:
        displaced += b
    kept = kept[: len(kept) - len(kept) // 20]
    return _place(injected + kept, displaced, lengths, capacity)


def evolve(
    lengths: list[int], capacity: int, seeds: list[Packing], seed: int, population: int = 4, generations: int = 6
) -> Packing:
    """The best packing after some generations; it never does worse than best-fit decreasing."""
    if not lengths:
        return []
    rng = random.Random(seed)
    pool = [*seeds, _place([], list(range(len(lengths))), lengths, capacity)]
    while len(pool) < population:
        shuffled = list(range(len(lengths)))
        rng.shuffle(shuffled)
        half = len(shuffled) // 2
        pool.append(_place(_place([], shuffled[:half], lengths, capacity), shuffled[half:], lengths, capacity))
    scored = sorted(((_fitness(p, lengths, capacity), k, p) for k, p in enumerate(pool)), reverse=True)
    total = sum(lengths)
    for generation in range(generations):
        if len(scored[0][2]) * capacity < total + capacity:
            break  # no packing can use fewer sequences
        a, b = rng.sample(range(min(population, len(scored))), 2)
        child = _crossover(scored[a][2], scored[b][2], lengths, capacity, rng)
        scored.append((_fitness(child, lengths, capacity), len(pool) + generation, child))
        scored = sorted(scored, reverse=True)[:population]
    return min((p for _, _, p in scored), key=len)


def _bin_numbers(packing: Packing, n: int) -> np.ndarray:
    numbers = np.zeros(n, dtype=np.int32)
    for k, items in enumerate(packing):
        numbers[items] = k
    return numbers


def _packing(numbers: np.ndarray) -> Packing:
    bins: dict[int, list[int]] = {}
    for item, k in enumerate(numbers.tolist()):
        bins.setdefault(k, []).append(item)
    return list(bins.values())


_ISLANDS = "region long, island int, ids array<long>, lengths array<int>, bins array<int>, used int"


def _evolve_islands(frame: DataFrame, capacity: int, epoch: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bins, used = [], []
            for row in batch.itertuples():
                lengths = np.asarray(row.lengths).tolist()
                seeds = [_packing(np.asarray(s)) for s in (row.bins, row.migrant) if s is not None]
                best = evolve(lengths, capacity, seeds, hash((int(row.region), int(row.island), epoch)))
                bins.append(_bin_numbers(best, len(lengths)))
                used.append(len(best))
            yield batch[["region", "island", "ids", "lengths"]].assign(bins=bins, used=used)

    return frame.mapInPandas(run, _ISLANDS)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length: str = "length",
    region_rows: int = 4096,
    islands: int = 2,
    epochs: int = 2,
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: where each piece lies in its sequence.

    Lengths must be from 1 to ``capacity``. Pieces of one sequence lie back to
    back from offset 0. All columns travel with a piece, so pass narrow rows.
    ``region_rows`` bounds what one task packs together; at the default the
    packing is within one sequence in some thousand of the best possible.
    Existing columns of the added names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = staged(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    partial = numbered.where(F.col(length) < capacity)
    regions = max(1, -(-partial.count() // region_rows))
    rows = (
        partial.groupBy(F.pmod(F.xxhash64("_piece"), F.lit(regions)).alias("region"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_piece"), F.col(length).cast("int").alias("n")))).alias("items"))
        .select("region", F.col("items._piece").alias("ids"), F.col("items.n").alias("lengths"))
    )
    state = rows.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))).withColumns(
        {"bins": F.lit(None).cast("array<int>"), "migrant": F.lit(None).cast("array<int>")}
    )
    state = staged(_evolve_islands(state.repartition("region", "island"), capacity, 0), "islands")
    for epoch in range(1, epochs):
        elites = state.select(
            "region", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("bins").alias("migrant")
        )
        state = staged(_evolve_islands(state.join(elites, ["region", "island"]), capacity, epoch), "islands")
    best = state.groupBy("region").agg(F.min_by(F.struct("ids", "bins", "lengths"), F.struct("used", "island")).alias("b"))
    # Offsets: running sum of the lengths within each sequence, inside one bounded region.
    placed = best.mapInPandas(_offsets, "_piece long, _sequence long, _offset long")
    joined = numbered.join(placed, "_piece", "left")
    return joined.select(
        *[F.col(c) for c in pieces.columns],
        F.coalesce(F.col("_sequence"), -1 - F.col("_piece")).alias("sequence_id"),
        F.coalesce("_offset", F.lit(0).cast("long")).alias("offset"),
    )


def _offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for region, b in zip(batch["region"], batch["b"]):
            ids, bins, lengths = (np.asarray(b[k]) for k in ("ids", "bins", "lengths"))
            order = np.argsort(bins, kind="stable")
            before = np.concatenate([[0], np.cumsum(lengths[order])[:-1]])
            first = np.concatenate([[True], np.diff(bins[order]) != 0])
            start = np.maximum.accumulate(np.where(first, before, 0))
            yield pd.DataFrame(
                {"_piece": ids[order], "_sequence": (int(region) << 24) + bins[order].astype(np.int64), "_offset": before - start}
            )
