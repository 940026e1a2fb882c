"""Fuzzy duplicates among the lines of a corpus, with DataFrame functions only.

Equal lines are merged first. Each distinct line gets the MinHash values of its
character shingles: of all their hashes the nearest to each of 48 fixed numbers,
which two lines share with a probability of their Jaccard similarity. Three values
form a factor, and chosen pairs of the 16 factors a key, so that lines seldom meet
unless six values agree. At a similarity of 0.8 lines share none of the 32 keys in
about 1 of 120 cases, at 0.85 in 1 of 1,000. In short lines one shingle can be
nearest to many numbers; they are also keyed by every two of their lowest hashes.
Candidates are then verified on the same shingles.
"""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeboard.llm.candidates import BITMAP_WORDS, group_candidates
from edgeboard.llm.staging import staged

SHINGLE_CHARS = 5
_FACTORS, _VALUES_PER_FACTOR = 16, 3
_RANDOM = random.Random(11)
_NUMBERS = [_RANDOM.randrange(-(1 << 63), 1 << 63) for _ in range(_FACTORS * _VALUES_PER_FACTOR)]
# Each factor is paired with those one and four places on, so that few agreeing factors suffice for a key.
_PAIRS = [(i, (i + step) % _FACTORS) for i in range(_FACTORS) for step in (1, 4)]
_SHORT_LINE = 64
_LOWEST = 5
# Lines up to this count (some 40 MB) are broadcast to the scan that fetches their texts.
BROADCAST_LINES = 1_000_000


def _set(line: Column) -> Column:
    """Hashes of all runs of ``SHINGLE_CHARS`` characters; a shorter line is one run."""
    places = F.sequence(F.lit(0), F.greatest(F.length(line) - SHINGLE_CHARS, F.lit(0)))
    # The wide form is bound to a name once, as each run reads it.
    return F.transform(F.array(_wide(line)), lambda wide: F.transform(places, lambda place: _run_hash(wide, place)))[0]


def _wide(line: Column) -> Column:
    """Four bytes a character, so that every run is reached without counting characters."""
    return F.encode(line, "UTF-32")


def _run_hash(wide: Column, place: Column) -> Column:
    return F.xxhash64(F.substring(wide, 4 * place + 1, F.lit(4 * SHINGLE_CHARS)))


def _shingles(lines: DataFrame, *keys: str) -> DataFrame:
    """A row ``(*keys, shingle)`` per place in ``line``, with the hash of the run there."""
    wide = lines.select(*keys, _wide(F.col("line")).alias("wide"), F.greatest(F.length("line") - SHINGLE_CHARS, F.lit(0)).alias("last"))
    places = wide.select(*keys, "wide", F.explode(F.sequence(F.lit(0), "last")).alias("place"))
    return places.select(*keys, _run_hash(F.col("wide"), F.col("place")).alias("shingle"))


def _lines(docs: DataFrame, text: str, key: str) -> DataFrame:
    """One row per line that is not blank, with two hashes of it; ``text_hash`` tells rows with a repeated key apart."""
    parts = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return parts.where(F.trim("line") != "").withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})


def _signed(lines: DataFrame) -> DataFrame:
    """``(node, h1, h2, keys)`` for every distinct line; similar lines share at least one key."""
    distinct = lines.groupBy("h1", "h2").agg(F.any_value("line").alias("line"))
    lowest = F.slice(F.sort_array(F.array_distinct(_set(F.when(F.length("line") <= _SHORT_LINE, F.col("line"))))), 1, _LOWEST)
    low = [f"low{i}" for i in range(_LOWEST)]
    short = distinct.withColumn("lowest", lowest).select("h1", "h2", "line", *[F.get("lowest", F.lit(i)).alias(name) for i, name in enumerate(low)])
    # The rows of a line stay together, so nothing is shuffled for these minima.
    nearest = [F.min(F.col("shingle").bitwiseXOR(F.lit(number))).alias(f"near{i}") for i, number in enumerate(_NUMBERS)]
    signed = _shingles(short, "h1", "h2", *low).groupBy("h1", "h2", *low).agg(*nearest)
    factors = [F.hash(*[f"near{i + k * _FACTORS}" for k in range(_VALUES_PER_FACTOR)]) for i in range(_FACTORS)]
    return signed.select("h1", "h2", F.monotonically_increasing_id().alias("node"), F.array(*factors).alias("factors"), F.array_compact(F.array(*low)).alias("lowest"))


def _keys() -> Column:
    of_factors = [F.xxhash64(F.lit(k), F.col("factors")[i], F.col("factors")[j]) for k, (i, j) in enumerate(_PAIRS)]
    of_lowest = [F.when(F.size("lowest") > j, F.xxhash64(F.get("lowest", F.lit(i)), F.get("lowest", F.lit(j)))) for i, j in combinations(range(_LOWEST), 2)]
    return F.array_distinct(F.array_compact(F.array(*of_factors, *of_lowest)))


def fuzzy_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_percent: int = 80) -> DataFrame:
    """``(id, text_hash, line_no, first_id, first_line_no, kept)`` for every line that is not blank.

    Lines are linked if the Jaccard similarity of their distinct five-character
    shingles is at least ``min_percent`` percent; a shorter line is one shingle.
    Of each group of linked lines the first one by ``key`` and line number is
    kept, and all of them name it. A null or empty text has no lines. Copies
    of a whole row share their lines' result.
    """
    lines = _lines(docs, text, key)
    rows = staged(lines.drop("line"), "lines")
    signed = staged(_signed(lines), "distinct_lines")

    def fetch(nodes: DataFrame) -> DataFrame:
        wanted = staged(signed.join(nodes, "node").select("node", "h1", "h2"), "candidate_lines")
        small = wanted.count() <= BROADCAST_LINES
        found = staged(
            lines.join(F.broadcast(wanted) if small else wanted, ["h1", "h2"]).select("node", "line").dropDuplicates(["node"]), "candidate_texts"
        )
        # Repeats go line by line: to tell them apart among the shingles of all lines fills the disk.
        values = found.repartition("node").select("node", F.explode(F.array_distinct(_set(F.col("line")))).alias("shingle"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("shingle", 8).bitwiseAND(63).cast("int"))
        word = F.pmod("shingle", F.lit(BITMAP_WORDS))
        words = [F.coalesce(F.bit_or(F.when(word == i, bit)), F.lit(0).cast("long")) for i in range(BITMAP_WORDS)]
        outlines = values.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.array(*words).alias("bits"))
        # The text is much shorter than its shingles, so that is what travels.
        return outlines.join(found, "node").select("node", "size", "bits", F.col("line").alias("item"))

    members = signed.select(F.explode(_keys()).alias("key"), "node")
    roots = group_candidates(members, fetch, min_percent, _set)
    # Groups are named by the hashes of their root; a line without links is a group with its copies.
    root_hashes = signed.select(F.col("node").alias("root"), F.col("h1").alias("g1"), F.col("h2").alias("g2"))
    groups = roots.join(root_hashes, "root").join(signed.select("node", "h1", "h2"), "node").select("h1", "h2", "g1", "g2")
    grouped = rows.join(groups, ["h1", "h2"], "left").withColumns({"g1": F.coalesce("g1", "h1"), "g2": F.coalesce("g2", "h2")})
    place = F.struct("id", "line_no", "text_hash")
    first = grouped.groupBy("g1", "g2").agg(F.min(place).alias("kept_line"))
    return grouped.join(first, ["g1", "g2"]).select(
        "id", "text_hash", "line_no",
        F.col("kept_line.id").alias("first_id"), F.col("kept_line.line_no").alias("first_line_no"),
        place.eqNullSafe(F.col("kept_line")).alias("kept"),
    )


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_percent: int = 80) -> DataFrame:
    """``docs`` without the lines that ``fuzzy_lines`` does not keep, in the same columns.

    Blank lines stay. A document that had lines and loses all of them goes;
    one without any, or with a null text, stays as it is.
    """
    lines = fuzzy_lines(docs, text, key, min_percent)
    dropped = (
        lines.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set(F.when(~F.col("kept"), F.col("line_no"))).alias("_gone"), F.max("kept").alias("_any"))
        .where(F.size("_gone") > 0)
    )
    joined = docs.join(dropped, F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")
    split = F.split(text, "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_gone"))
    left = F.array_join(F.transform(places, lambda i: F.get(split, i)), "\n")
    shorter = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left)
    return joined.where("_any is null or _any").select(*[shorter.alias(c) if c == text else F.col(c) for c in docs.columns])
