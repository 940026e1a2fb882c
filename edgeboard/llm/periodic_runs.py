"""Passages in which the same words come round again and again.

A run is a stretch of words with a period ``q``: words ``q`` apart are equal. The
places where that holds form an unbroken row of at least ``2 * q`` words, so a
look at every ``2 * q``-th word meets each run. Over all periods such grids have
about ``n * log(n)`` points. From a point the run is measured in both directions
by the longest common extension (LCE) of two places.

For LCEs only a difference cover is sorted: a fifth of all places, chosen so that
any two places reach sorted ones by the same few steps. These steps are compared
word by word; the rest is a range minimum over the sorted suffixes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Residues modulo CYCLE of which any two residues are the same distance ahead.
CYCLE = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
# Text bytes searched at a time; one text may be longer.
BATCH_BYTES = 1 << 20
# Grid points looked at together.
CHUNK_POINTS = 1 << 21


def _steps_to_cover() -> np.ndarray:
    """For two residues, the fewest steps after which both stand in the cover."""
    inside = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    from_each = np.stack([inside[r : r + CYCLE] for r in range(CYCLE)])
    return (from_each[:, None] & from_each[None]).argmax(axis=2)


_STEPS = _steps_to_cover()


def _equal_ahead(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, up to ``limit``."""
    found = limit.copy()
    active = np.flatnonzero(limit > 0)
    step = 0
    while len(active):
        same = words[a[active] + step] == words[b[active] + step]
        found[active[~same]] = step
        step += 1
        active = active[same]
        active = active[limit[active] > step]
    return found


class CommonExtensions:
    """LCEs of places in ``words``, in which no two suffixes are equal up to the end of one.

    That holds if texts are laid end to end with a word of its own after each.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.concatenate([words, np.zeros(2 * CYCLE, words.dtype)])
        n = len(words)
        places = [np.arange(r, n, CYCLE) for r in COVER]
        self.offset = np.zeros(CYCLE, np.int64)
        self.offset[COVER] = np.cumsum([0, *map(len, places[:-1])])
        starts = np.concatenate(places)
        # Blocks of a whole cycle get a number each, so that the sample becomes a text of blocks.
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[starts]
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        named = [numbers[b] for b in np.ascontiguousarray(blocks).view(f"V{CYCLE * words.itemsize}").ravel().tolist()]
        self._sort(np.array(named, dtype=np.int64))

    def _sort(self, ranks: np.ndarray) -> None:
        """Orders the sampled suffixes by doubling, and prepares minima over their common blocks."""
        m, levels = len(ranks), []
        while True:
            levels.append(np.concatenate([ranks, [-1]]))
            if not m or ranks.max() == m - 1:
                break
            ahead = np.minimum(np.arange(m) + (1 << len(levels) - 1), m)
            pair = ranks * (m + 1) + levels[-1][ahead] + 1
            ranks = np.unique(pair, return_inverse=True)[1]
        self.rank = ranks
        order = np.argsort(ranks)
        a, b = order[:-1], order[1:]
        common = np.zeros(max(m - 1, 0), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            at_a, at_b = np.minimum(a + common, m), np.minimum(b + common, m)
            common += (levels[k][at_a] == levels[k][at_b]).astype(np.int64) << k
        self.minima = [common]
        while len(self.minima[-1]) > 1 << len(self.minima) - 1:
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _common_blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal whole blocks from two different sampled places on."""
        a, b = (self.rank[self.offset[p % CYCLE] + p // CYCLE] for p in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self.minima[k][low[here]], self.minima[k][high[here] - (1 << k)])
        return found

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal words from each ``a`` and its ``b`` on; the two differ."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        found = _equal_ahead(self.words, a, b, steps)
        far = np.flatnonzero(found == steps)
        a, b = a[far] + steps[far], b[far] + steps[far]
        blocks = CYCLE * self._common_blocks(a, b)
        found[far] += blocks + _equal_ahead(self.words, a + blocks, b + blocks, np.full(len(far), CYCLE))
        return found


def _grid_points(starts: np.ndarray, sizes: np.ndarray, least: int, turns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that every run covers a place together with the word one period on."""
    periods = np.where(sizes >= least, sizes // turns, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    stride = np.maximum(least - period, (turns - 1) * period)
    points = -(-(sizes[text] - period) // stride)
    turn = np.cumsum(points) // CHUNK_POINTS
    for low, high in zip(*(np.searchsorted(turn, np.unique(turn), side) for side in ("left", "right"))):
        here = slice(low, high)
        k = np.arange(points[here].sum()) - np.repeat(np.cumsum(points[here]) - points[here], points[here])
        yield np.repeat(starts[text[here]], points[here]) + k * np.repeat(stride[here], points[here]), np.repeat(period[here], points[here])


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int, turns: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, sorted by start and period.

    ``words`` holds texts of the given ``sizes`` as numbers, each followed by a
    number that stands nowhere else.
    """
    starts = np.cumsum(sizes + 1) - sizes - 1
    found = [np.empty((0, 3), np.int64)]
    forward = backward = None
    last = len(words) - 1
    for at, period in _grid_points(starts, sizes, least, turns):
        same = words[at] == words[at + period]
        at, period = at[same], period[same]
        if not len(at):
            continue
        if forward is None:
            forward = CommonExtensions(words)
            backward = CommonExtensions(np.append(words[:-1][::-1], words[-1]))
        ahead = forward.ahead(at, at + period)
        behind = backward.ahead(last - at, last - at - period)
        long = ahead + behind + period >= np.maximum(least, turns * period)
        rows = np.stack([at - behind, ahead + behind + period, period], axis=1)[long]
        # The points of one run and period follow each other.
        found.append(rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])[: len(rows)]])
    runs = np.concatenate(found)
    # A stretch that also has a smaller period is found with both; the smallest is its own.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without the later turns of each run, joined by blanks."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode()


def _most_turns(runs: np.ndarray) -> int | None:
    """Number of the run with the largest ratio of length and period; the first of several."""
    if not len(runs):
        return None
    ratio = runs[:, 1] / runs[:, 2]
    near = np.flatnonzero(ratio >= ratio.max() * (1 - 1e-9)).tolist()
    return max(near, key=lambda i: (Fraction(int(runs[i, 1]), int(runs[i, 2])), -i))


def _search(texts: list[str | None], least: int, turns: int) -> Iterator[tuple]:
    """Per text its word count, the starts, lengths and periods of its runs, its main run, and the rest of it."""
    split = [(t or "").encode().split() for t in texts]
    numbers: defaultdict[bytes, int] = defaultdict(count(len(split)).__next__)
    codes = [np.fromiter((*map(numbers.__getitem__, words), i), np.int32, len(words) + 1) for i, words in enumerate(split)]
    sizes = np.array([len(words) for words in split])
    runs = find_runs(np.concatenate(codes), sizes, least, turns)
    starts = np.cumsum(sizes + 1) - sizes - 1
    bounds = np.searchsorted(runs[:, 0], [*starts, len(runs) and runs[-1, 0] + 1])
    for i, words in enumerate(split):
        own = runs[bounds[i] : bounds[i + 1]] - [starts[i], 0, 0]
        yield len(words), own[:, 0], own[:, 1], own[:, 2], _most_turns(own), _collapsed(words, own)


def _slices(texts: pd.Series) -> Iterator[list[str | None]]:
    part: list[str | None] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= BATCH_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 24, turns: int = 3) -> DataFrame:
    """Adds ``n_words``, ``runs``, ``main_run`` and ``collapsed`` to every row.

    Words stand between ASCII white space and are numbered from 0. ``runs`` are
    all stretches ``(start, length, period)`` of at least ``least`` words and
    ``turns`` periods (two or more) that no neighbouring word extends, with their
    smallest period, by start and period. ``main_run`` has the most turns; of
    equal ones the first. ``collapsed`` has the words outside of runs and the
    first turn of each, joined by single blanks; a word in several runs stays only
    if it is in no later turn of any. A null or empty text has no words and no
    runs. Existing columns of the added names are replaced.
    """
    if turns < 2:
        raise ValueError("a run has two turns or more")

    @F.pandas_udf("n_words long, starts array<long>, lengths array<long>, periods array<long>, main int, collapsed string")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = ["n_words", "starts", "lengths", "periods", "main", "collapsed"]
        for texts in batches:
            rows = [row for part in _slices(texts) for row in _search(part, least, turns)]
            yield pd.DataFrame(rows, columns=columns).astype({"main": "Int32"})

    zipped = F.arrays_zip(F.col("_r.starts").alias("start"), F.col("_r.lengths").alias("length"), F.col("_r.periods").alias("period"))
    rows = docs.drop("n_words", "runs", "main_run", "collapsed").withColumn("_r", searched(F.col(text)))
    return rows.select(
        *[c for c in rows.columns if c != "_r"],
        "_r.n_words", zipped.alias("runs"), F.get(zipped, F.col("_r.main")).alias("main_run"), "_r.collapsed",
    )
