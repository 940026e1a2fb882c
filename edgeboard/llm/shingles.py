"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xD6E8FEB86659FD93)
# Words whose hashes a task keeps at hand before it starts afresh.
_CACHED_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_2
    return values ^ (values >> np.uint64(29))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split() if text else []


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words gives one hash of all of them; one without words
    gives none.
    """
    found = words_of(text)
    n = len(found)
    if not n:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, found), dtype=np.uint64, count=n)
    size = min(words, n)
    runs = np.full(n - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = (runs + hashes[k : n - size + 1 + k]) * _MIX
        runs ^= runs >> np.uint64(31)
    return np.unique(mixed(runs))
