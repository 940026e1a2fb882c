"""Benchmark items inside documents, also with other numbers, names or units.

Words are reduced to a template: numbers, units and names become typed
placeholders. Windows of the templates of items and documents are hash-joined;
windows with few plain words keep their exact words instead, and an item shorter
than a window is one window of its own length. Where a document holds most
windows of an item, the values behind the placeholders are compared: a
re-parameterised copy replaces each value of the item by one and the same value
throughout. A long verbatim run counts whatever its share of the item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from edgeboard.llm.shingles import mixed
from edgeboard.llm.staging import staged

#: Measures and currencies that count as units when written as a word of their own.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres "
    "liter liters second seconds minute minutes hour hours day days week weeks month months year years percent dollar "
    "dollars euro euros cent cents degree degrees watt watts volt volts".split()
)
#: Words that open a sentence and are no names: question words, articles, pronouns, prepositions, conjunctions, auxiliaries.
OPENERS = frozenset(
    "a an the this that these those what which who whom whose where when why how if in on at by for from to of with after before during "
    "while since until as and or but so then there here he she it they we you i his her its their our your my each every all some many "
    "most one two is are was were do does did can could will would should has have had let find give name not no".split()
)
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
_EDGES = " \t\"'`()[]{}<>.,;:!?|*_-–—“”‘’«»¿¡"
_ENDS = (".", "!", "?", ":", '."', '!"', '?"')
_PLACEHOLDERS = {"number": 1, "unit": 2, "name": 3}
_CACHED_WORDS = 300_000
# Window tables up to this size (some 50 MB) are broadcast to the documents.
BROADCAST_WINDOWS = 1_000_000
# Words in a row that tell a quotation from a common phrase.
VERBATIM_WORDS = 13


def template_word(word: str, starts_sentence: bool) -> str:
    """A placeholder's name, or the word itself in lower case; empty for mere punctuation."""
    bare = word.strip(_EDGES)
    if not bare:
        return ""
    if _NUMBER.fullmatch(bare):
        return "number"
    if bare.lower() in UNITS:
        return "unit"
    if bare[0].isupper() and not (starts_sentence and bare.lower() in OPENERS):
        return "name"
    return "=" + bare.lower()


def _code(template: str) -> int:
    return _PLACEHOLDERS.get(template) or (xxhash.xxh3_64_intdigest(template) | 8 if template else 0)


class _Templates(dict):
    """Per word: its code inside and at the start of a sentence, whether it ends one, and its exact code."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
            self.rows = []
        place = self[word] = len(self.rows)
        self.rows.append((_code(template_word(word, False)), _code(template_word(word, True)), word.endswith(_ENDS), _code("=" + word.strip(_EDGES).lower())))
        return place

    rows: list[tuple[int, int, bool, int]] = []


_templates = _Templates()


def template_codes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the template's words, of the exact words, and the place of each among the words of the text."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(_templates) + len(words) > _CACHED_WORDS:
        _templates.clear()
        _templates.rows = []
    places = [_templates[w] for w in words]
    rows = [_templates.rows[p] for p in places]
    inside, first, ends, exact = (np.array(x) for x in zip(*rows))
    starts = np.concatenate([[True], ends[:-1]])
    codes = np.where(starts, first.astype(np.uint64), inside.astype(np.uint64))
    at = np.flatnonzero(codes)
    return codes[at], exact.astype(np.uint64)[at], at


def _windows(text: str | None, sizes: list[int], window: int, whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of the given sizes, their places, and whether they stand for templates.

    A window is hashed by its template if more than half of its words are plain,
    and at least half of ``window``, else by its exact words. With ``whole``, a shorter text is one window.
    """
    codes, exact, _ = template_codes(text)
    if whole:
        sizes = [min(window, len(codes))]
    found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, bool))]
    for size in sizes:
        n = len(codes) - size + 1
        if n < 1 or not size:
            continue
        template, verbatim, plain = np.zeros(n, np.uint64), np.ones(n, np.uint64), np.zeros(n, np.int64)
        for k in range(size):
            template = mixed(template * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n])
            verbatim = mixed(verbatim * np.uint64(0x9E3779B97F4A7C15) + exact[k : k + n])
            plain += codes[k : k + n] > 3
        general = (2 * plain > size) & (2 * plain >= window)
        found.append((np.where(general, template, verbatim).view(np.int64), np.arange(n, dtype=np.int32), general))
    return tuple(np.concatenate(x) for x in zip(*found))


def _window_column(sizes: list[int], window: int, whole: bool = False, wanted: Broadcast | None = None):
    """All windows of a text, or those among the sorted ``wanted`` ones."""

    def of_text(text: str | None) -> tuple[np.ndarray, ...]:
        found = _windows(text, sizes, window, whole)
        if wanted is None:
            return found
        known = wanted.value
        here = known[np.minimum(np.searchsorted(known, found[0]), len(known) - 1)] == found[0] if len(known) else np.zeros(len(found[0]), bool)
        return tuple(x[here] for x in found)

    @F.pandas_udf("window array<long>, place array<int>, general array<boolean>")
    def windows(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([of_text(t) for t in texts], columns=["window", "place", "general"])

    return windows


def verbatim_run(document: str, item: str, places: list[tuple[int, int]]) -> int:
    """Most words in a row that both texts share around the given equal windows."""
    _, d, _ = template_codes(document)
    _, i, _ = template_codes(item)
    longest = 0
    for shift in {a - b for a, b in places}:
        low, high = max(0, -shift), min(len(i), len(d) - shift)
        differ = np.flatnonzero(i[low:high] != d[low + shift : high + shift])
        longest = max(longest, int(np.diff(np.concatenate([[-1], differ, [high - low]])).max()) - 1)
    return longest


def slot_changes(document: str, item: str, places: list[tuple[int, int]], size: int) -> tuple[int, int, int]:
    """Placeholders compared, those with another value, and those that break the one-to-one mapping.

    ``places`` are the starts of equal windows in both templates.
    """
    d_words, i_words = document.split(), item.split()
    (d_codes, _, d_at), (i_codes, _, i_at) = template_codes(document), template_codes(item)
    value = lambda words, at, k: words[at[k]].strip(_EDGES).lower()
    seen: dict[int, int] = {}
    for d, i in places:
        for k in range(min(size, len(i_codes))):
            if i_codes[i + k] <= 3:
                seen.setdefault(i + k, d + k)
    there: dict[str, str] = {}
    back: dict[str, str] = {}
    changed = broken = 0
    for i, d in sorted(seen.items()):
        old, new = value(i_words, i_at, i), value(d_words, d_at, d)
        changed += old != new
        broken += there.setdefault(old, new) != new or back.setdefault(new, old) != old
    return len(seen), changed, broken


@F.pandas_udf(IntegerType())
def _word_count(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: len(template_codes(t)[0]))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    window: int = 8,
    min_share: float = 0.5,
) -> DataFrame:
    """``(key, text_hash, item_id, share, slots, changed, broken)`` per document and item found in it.

    ``share`` is the part of the item's windows that the document holds, of all
    or of those that stand for templates. It is at least ``min_share``, unless the
    document has ``VERBATIM_WORDS`` words of the item in a row. ``changed`` counts placeholders with another
    value than in the item. Pairs where more than a quarter of the placeholders
    break a one-to-one replacement are left out: they share a form, not a
    question. Null and empty texts hold nothing. Items of any length are searched,
    so a benchmark of single words finds every document with such a word.
    """
    items = benchmark.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("item")).distinct()
    item_windows = staged(
        items.withColumn("w", _window_column([], window, whole=True)("item"))
        .select("item_id", "item", F.explode(F.arrays_zip("w.window", "w.place", "w.general")).alias("w"), F.size("w.window").alias("n"))
        .select("item_id", "item", "w.window", F.col("w.place").alias("item_place"), "w.general", "n"),
        "item_windows",
    )
    sizes = item_windows.groupBy("item_id", "item").agg(
        F.countDistinct("window").alias("windows"), F.countDistinct(F.when(F.col("general"), F.col("window"))).alias("templates")
    )
    # Only an item of one window can be shorter than a window.
    lone = item_windows.where("n = 1").select(_word_count("item").alias("words")).distinct().collect()
    small = item_windows.count() <= BROADCAST_WINDOWS
    # Tasks hand on only windows that some item has, unless the benchmark is too large to tell them.
    known = np.sort(np.array([r["window"] for r in item_windows.select("window").distinct().collect()], np.int64)) if small else None
    wanted = docs.sparkSession.sparkContext.broadcast(known) if small else None
    cut = _window_column(sorted({window, *(r["words"] for r in lone if r["words"] < window)}), window, wanted=wanted)
    searched = item_windows.select("item_id", F.xxhash64("item").alias("item_hash"), "window", "item_place", "general")
    hits = (
        docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), cut(F.col(text)).alias("w"))
        .select("id", "text_hash", F.explode(F.arrays_zip("w.window", "w.place")).alias("w"))
        .select("id", "text_hash", "w.window", "w.place")
        .join(F.broadcast(searched) if small else searched, "window")
    )
    # First match of each window, so a passage that a document repeats stays one list of the item's length.
    first = hits.groupBy("id", "text_hash", "item_id", "item_hash", "window").agg(
        F.min("place").alias("place"), F.min("item_place").alias("item_place"), F.first("general").alias("general")
    )
    found = first.groupBy("id", "text_hash", "item_id", "item_hash").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("general").alias("n_templates"), F.collect_list(F.struct("place", "item_place")).alias("places")
    )
    sizes = sizes.withColumn("item_hash", F.xxhash64("item"))
    of_templates = F.when(F.col("templates") > 0, F.col("n_templates") / F.col("templates"))
    quoted = F.col("n") > VERBATIM_WORDS - window
    likely = staged(
        found.join(sizes, ["item_id", "item_hash"])
        .withColumn("share", F.greatest(F.col("n") / F.col("windows"), of_templates))
        .where((F.col("share") >= min_share) | quoted),
        "likely_leaks",
    )

    @F.pandas_udf("slots int, changed int, broken int, run int")
    def compared(documents: pd.Series, questions: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for d, i, found_at in zip(documents, questions, places):
            pairs = [(p["place"], p["item_place"]) for p in found_at]
            rows.append((*slot_changes(d, i, pairs, window), verbatim_run(d, i, pairs)))
        return pd.DataFrame(rows, columns=["slots", "changed", "broken", "run"])

    texts = docs.select(F.col(key).alias("_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("_text"))
    wanted = likely if likely.count() > BROADCAST_WINDOWS // 20 else F.broadcast(likely)
    checked = texts.join(wanted, ["text_hash"]).where(F.col("_id").eqNullSafe(F.col("id"))).withColumn("s", compared("_text", "item", "places"))
    return (
        checked.select(F.col("id").alias(key), "text_hash", "item_id", "share", "s.*")
        .where((F.col("share") >= min_share) & F.expr("4 * broken <= slots") | (F.col("run") >= VERBATIM_WORDS))
        .drop("run")
        .dropDuplicates([key, "text_hash", "item_id"])
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows in which ``find_leaks`` finds an item."""
    leaks = find_leaks(docs, benchmark, text, key).select(F.col(key).alias("_id"), "text_hash").distinct()
    return docs.join(leaks, F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("text_hash")), "left_anti")
