"""Credentials in running text, found by format and by how hard they are to guess.

Three formats are always reported: assignments to a credential name, access
key ids and long hexadecimal strings. Beyond them, values that follow the name of a
credential or ``Bearer``, or stand as the password of a URL, are reported when
guessing them would take at least ``10 ** min_log10_guesses`` tries. Words that
are common in the corpus count as easy to guess, so that prose is not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.llm.guess_cost import COMMON_WORDS, log10_guesses

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT_NAMES = (*_ASSIGN_NAMES, "pwd", "passphrase", "passcode", "login", "credential", "auth", "private_key", "bearer", "://")
_CONTEXT = re.compile(
    r"""(?:(?:password|passwd|secret|token|api_?key|pwd|passphrase|passcode|login|credentials?|auth(?:orization)?|private_key)"""
    r"""["']?\s*(?:[:=]|\bis\b)\s*["']?(?:(?:bearer|basic|token)\s+)?|\bbearer\s+)""",
    re.IGNORECASE | re.ASCII,
)
_URL_USER = re.compile(r"://[^\s/:@]+:")
_VALUE = re.compile(r"""[^\s"'<>,;]{6,}""")
_QUOTED = {quote: re.compile(rf"[^\s{quote}]{{6,}}") for quote in "\"'"}
_URL_VALUE = re.compile(r"""[^\s"'<>@,;]{6,}""")
# Not the letters within a mixed value, which may be a credential itself.
_WHOLE_WORD = r"(?<![\p{L}\p{N}_])\p{L}{3,24}(?![\p{L}\p{N}_])"
# A word is common if at least one text in so many has it. Texts have a few hundred different
# words on average, so only some hundred times this many can be common, whatever the corpus' size.
COMMON_IN = 10_000

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,log10_guesses:double>>"


def _context_values(text: str) -> Iterator[tuple[int, int]]:
    """Where values stand that follow the name of a credential or a URL's user."""
    for m in _CONTEXT.finditer(text):
        if not _CONTEXT.match(text, m.end()):
            value = _QUOTED.get(text[m.end() - 1], _VALUE).match(text, m.end())
            if value:
                yield value.span()
    for m in _URL_USER.finditer(text):
        if value := _URL_VALUE.match(text, m.end()):
            yield value.span()


def secret_spans(text: str | None, min_log10_guesses: float, ranks: Mapping[str, int] | None = None) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, log10_guesses)`` in code points, by start and then kind."""
    if not text:
        return []
    low = text.lower()
    found: list[tuple[str, int, int, float | None]] = []
    if any(name in low for name in _ASSIGN_NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m.group(2)) >= 6:
                found.append(("assign", m.start(), m.end(), log10_guesses(m.group(2), ranks)))
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), None) for m in _HEX.finditer(text)]
    if any(name in low for name in _CONTEXT_NAMES):
        known = [(start, end) for _, start, end, _ in found]
        for start, end in sorted(set(_context_values(text))):
            if not any(a <= start and end <= b for a, b in known):
                cost = log10_guesses(text[start:end], ranks)
                if cost >= min_log10_guesses:
                    found.append(("guess", start, end, cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def word_ranks(rows: DataFrame, text: str = "text") -> dict[str, int]:
    """Ranks of common passwords and then of the words that one text in ``COMMON_IN`` has, most frequent first.

    A single text makes no word common.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(_WHOLE_WORD), 0))
    least = max(2, -(-rows.where(F.col(text).isNotNull()).count() // COMMON_IN))
    counted = rows.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    common = sorted(counted.where(F.col("n") >= least).collect(), key=lambda r: (-r["n"], r["word"]))
    return {word: i + 1 for i, word in enumerate(dict.fromkeys([*COMMON_WORDS, *(r["word"] for r in common)]))}


def find_secrets(rows: DataFrame, text: str = "text", min_log10_guesses: float = 10.0) -> DataFrame:
    """Adds ``secrets``: the spans of every row's whole text, ends exclusive.

    ``log10_guesses`` is null for kinds whose format alone decides. A null or
    empty text has no spans. An existing ``secrets`` column is replaced.
    """
    ranks = rows.sparkSession.sparkContext.broadcast(word_ranks(rows, text))

    @F.pandas_udf(SPAN_TYPE)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([secret_spans(t, min_log10_guesses, ranks.value) for t in texts], dtype=object)

    return rows.withColumn("secrets", spans(F.col(text)))
