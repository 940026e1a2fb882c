"""Language identification: known words first, then ever shorter character n-grams.

The model holds log frequencies of words and of character n-grams for each
language. A word that the model knows is scored by its own frequencies; an
unseen one by the longest n-grams of it that are known. A document's language
is the one with the highest total over all its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_LONGEST_GRAM = 4
# Words whose scores a task keeps at hand before it starts afresh.
_CACHED_WORDS = 200_000


@dataclass
class LanguageModel:
    """Languages, and a row of log frequencies in their order for each known word and n-gram."""

    languages: list[str]
    words: dict[str, int] = field(repr=False)
    grams: dict[str, int] = field(repr=False)
    rows: np.ndarray = field(repr=False)

    def score_words(self, words: list[str]) -> np.ndarray:
        """One row per word: its own, or the mean of its longest known n-grams; zeros if none is known."""
        used: list[int] = []
        counts = np.zeros(len(words), dtype=np.int64)
        grams = self.grams
        for k, word in enumerate(words):
            own = self.words.get(word)
            found = [own] if own is not None else []
            framed = f"^{word}$"
            size = _LONGEST_GRAM
            while not found and size:
                found = [grams[g] for g in [framed[i : i + size] for i in range(len(framed) - size + 1)] if g in grams]
                size -= 1
            used += found
            counts[k] = len(found)
        out = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        known = np.flatnonzero(counts)
        if len(known):
            starts = np.cumsum(counts[known]) - counts[known]
            out[known] = np.add.reduceat(self.rows[used], starts, axis=0) / counts[known, None]
        return out


def _log_frequencies(counts: DataFrame, item: str, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """Smoothed log frequency vectors of the ``most`` commonest items of each language."""
    common = Window.partitionBy("lang").orderBy(F.desc("n"), item)
    top = counts.withColumn("_r", F.row_number().over(common)).where(F.col("_r") <= most).select(item).distinct()
    rows = counts.join(top, item).groupBy(item).agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    smooth = 0.5
    base = np.array([totals.get(lang, 0) + smooth * most for lang in languages])
    return {
        r[item]: np.log((np.array([r["n"].get(lang, 0) for lang in languages]) + smooth) / base).astype(np.float32)
        for r in rows.collect()
    }


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    seed_column: str = "doc_id",
    documents_per_language: int = 1500,
    words_per_language: int = 20_000,
    grams_per_language: int = 20_000,
    table_cells: int = 100_000_000,
) -> LanguageModel:
    """Learn from about ``documents_per_language`` documents of each language.

    The documents are chosen by a hash of ``seed_column``, so a refit gives the
    same model. Rows with a null text or language are left out. Every language
    is learned, however rare. The table of log frequencies has a row for each word
    and n-gram and a column for each language; where languages are so many that it
    would exceed ``table_cells``, each brings fewer words and n-grams. No labelled
    rows give a model without languages, which finds every document undetermined.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = usable.groupBy(F.col(lang).alias("lang")).count().collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), dtype=np.float32))
    room = table_cells / len(languages) ** 2 / (words_per_language + grams_per_language)
    most_words, most_grams = (max(1, int(n * min(1, room))) for n in (words_per_language, grams_per_language))
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], documents_per_language / r["count"])])
    draw = F.pmod(F.xxhash64(F.col(seed_column), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.where(draw < F.element_at(share, F.col(lang)))
    words = (
        sample.select(
            F.col(lang).alias("lang"),
            F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\p{L}[\p{L}\p{M}]*"), 0)).alias("word"),
        )
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .cache()
    )
    framed = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    grams = (
        words.select("lang", "n", framed.alias("w"))
        .select("lang", "n", "w", F.explode(F.sequence(F.lit(1), F.lit(_LONGEST_GRAM))).alias("size"))
        .where(F.length("w") >= F.col("size"))
        .select("lang", "n", F.explode(F.expr("transform(sequence(1, length(w) - size + 1), i -> substr(w, i, size))")).alias("gram"))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .cache()
    )
    try:
        by_word = _log_frequencies(words.where("n > 1"), "word", languages, most_words)
        by_gram = _log_frequencies(grams, "gram", languages, most_grams)
    finally:
        grams.unpersist()
        words.unpersist()
    rows = np.array([*by_word.values(), *by_gram.values()], dtype=np.float32).reshape(-1, len(languages))
    places = {word: k for k, word in enumerate(by_word)}
    return LanguageModel(languages, places, {gram: len(places) + k for k, gram in enumerate(by_gram)}, rows)


def identify_language(rows: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) from each row's whole text.

    A text that is null or has no letter is ``und`` with score 0. The score is
    the share of the chosen language when the evidence per word is weighed by
    the square root of the number of words. Of equal languages the first in
    alphabetical order wins. Existing columns of these names are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        size = len(known.languages)
        place: dict[str, int] = {}
        table = np.zeros((_CACHED_WORDS, size), dtype=np.float32)
        for texts in batches:
            out = []
            for content in texts:
                words = Counter(_WORD.findall(content.lower())) if content else None
                if not words or not size:
                    out.append((UNDETERMINED, 0.0))
                    continue
                fresh = [word for word in words if word not in place]
                if len(place) + len(fresh) > len(table):
                    place, fresh = {}, list(words)
                    table = np.zeros((max(_CACHED_WORDS, len(fresh)), size), dtype=np.float32)
                if fresh:
                    table[len(place) : len(place) + len(fresh)] = known.score_words(fresh)
                    place.update(zip(fresh, range(len(place), len(place) + len(fresh))))
                counts = np.fromiter(words.values(), dtype=np.float64, count=len(words))
                total = counts @ table[np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words))]
                best = int(total.argmax())
                odds = np.exp((total - total[best]) / np.sqrt(counts.sum()))
                out.append((known.languages[best], float(1 / odds.sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    kept = [F.col(c) for c in rows.columns if c not in ("lang_pred", "score")]
    return rows.withColumn("_found", identified(F.col(text))).select(*kept, "_found.lang_pred", "_found.score")


def in_fold(key: Column, fold: int, folds: int) -> Column:
    """Whether the CRC-32 of ``key`` as text falls into ``fold``; false for null."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(folds)) == fold, F.lit(False))
