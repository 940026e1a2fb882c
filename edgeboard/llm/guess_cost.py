"""How many guesses a password would take, by the cheapest way to spell it.

A value is cut into common words, dates, repeats, keyboard walks and
brute-force characters. Dynamic programming over its positions finds the cut
with the lowest total of log10 guesses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

#: Words that guessing tools try first, most frequent first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "letmein", "master", "dragon", "monkey", "shadow", "sunshine",
    "princess", "football", "baseball", "basketball", "superman", "batman", "hello", "freedom", "whatever", "secret",
    "summer", "winter", "spring", "autumn", "love", "test", "guest", "root", "user", "default",
    "changeme", "example", "sample", "pass", "access", "server", "system", "company", "office", "qwerty",
)
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_WALKS = {pair for row in _KEY_ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d[-/.]?[0-3]\d)?|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d")
_LEET = str.maketrans("013457@$", "oieastas")
# Longest word looked up, and the longest piece of a repeat or walk that is tried at every length.
_PIECE = 24


def _character_cost(c: str) -> float:
    if c.isdigit():
        return 1.0
    if c.isalpha():
        return math.log10(26)
    return math.log10(33)


def _run_ends(value: str, joined) -> list[int]:
    """For each position, where the run of joined neighbours that starts there ends."""
    ends = [len(value)] * len(value)
    for i in range(len(value) - 2, -1, -1):
        ends[i] = ends[i + 1] if joined(value[i], value[i + 1]) else i + 1
    return ends


def log10_guesses(value: str, ranks: Mapping[str, int] | None = None) -> float:
    """Log10 of the guesses needed for ``value``; 0 for an empty one.

    ``ranks`` maps lower-case words to their rank, 1 the most frequent; the
    default is ``COMMON_WORDS``. Time grows in proportion to the length.
    """
    ranks = ranks if ranks is not None else {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
    low = value.lower() if len(value.lower()) == len(value) else value
    plain = low.translate(_LEET)
    repeats = _run_ends(low, lambda a, b: a == b)
    walks = _run_ends(low, lambda a, b: (a, b) in _WALKS)
    n = len(value)
    best = [0.0] + [math.inf] * n

    def offer(end: int, cost: float) -> None:
        if cost < best[end]:
            best[end] = cost

    for i in range(n):
        here = best[i]
        offer(i + 1, here + _character_cost(value[i]))
        for end in {repeats[i], *range(i + 3, min(repeats[i], i + _PIECE) + 1)}:
            if end - i >= 3:
                offer(end, here + _character_cost(value[i]) + math.log10(end - i))
        for end in {walks[i], *range(i + 3, min(walks[i], i + _PIECE) + 1)}:
            if end - i >= 3:
                offer(end, here + math.log10(2 * len(_KEY_ROWS) * 10) + math.log10(end - i))
        if value[i].isdigit() and (date := _DATE.match(value, i)):
            offer(date.end(), here + math.log10(365 * 100 if date.end() - i > 4 else 100))
        for end in range(i + 3, min(n, i + _PIECE) + 1):
            rank, altered = ranks.get(low[i:end]), 0.0
            if rank is None and plain[i:end] != low[i:end]:
                rank, altered = ranks.get(plain[i:end]), math.log10(4)
            if rank is not None:
                shifted = 0.0 if value[i:end] == low[i:end] else math.log10(2)
                offer(end, here + math.log10(rank + 1) + altered + shifted)
    return best[n]
