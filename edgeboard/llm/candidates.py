"""From rows that share hash keys to groups of rows with similar shingle sets.

A key with few rows has all of its pairs compared. For a key with many that
would grow with the square of its rows; there every row is first compared with
a few pivots, which joins groups of copies in time proportional to their size.
Rows of such keys that still hold several groups are matched by prefix filtering:
two sets can only reach the similarity if they share one of their rarest shingles,
with enough others behind it in both. Rows that merely have a common passage in
common, and differ in too much else, therefore never meet.

Before any set is sent for a pair, its sizes and bitmaps are compared. A bitmap
has one bit set for each value of a set, so two sets differ in at
least as many values as their bitmaps differ in bits. That rules out no similar pair.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeboard.llm.components import connected_components
from edgeboard.llm.staging import staged

# Members of a key that all its other members are compared with first. A key
# with one member more than that has all its pairs compared.
PIVOTS = 3
# 64-bit words of a set's bitmap. The lowest bits of a value choose the word, the next six above bit 8 the bit.
BITMAP_WORDS = 16
# All keys together take more disk than the texts, so they are dealt out in parts, one after the other.
KEY_PARTS = 3


def _may_match(a: Column, b: Column, min_percent: int) -> Column:
    """Whether two sets, given as structs of ``size`` and ``bits``, can reach the similarity."""
    differ = sum((F.bit_count(a["bits"][i].bitwiseXOR(b["bits"][i])) for i in range(BITMAP_WORDS)), F.lit(0))
    close = 100 * F.least(a["size"], b["size"]) >= min_percent * F.greatest(a["size"], b["size"])
    return close & ((100 + min_percent) * differ <= (100 - min_percent) * (a["size"] + b["size"]))


def _similar(pairs: DataFrame, items: DataFrame, as_set: Callable[[Column], Column], min_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets have a Jaccard similarity of ``min_percent`` or more."""
    left, right = items.toDF("a", "size_a", "item_a"), items.toDF("b", "size_b", "item_b")
    joined = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect(as_set(F.col("item_a")), as_set(F.col("item_b"))))
    # Written so that the intersection stands only once, as each mention would be computed.
    return joined.where((100 + min_percent) * common >= min_percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _prefix_pairs(rows: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different ``root`` that share a shingle among the rarest of both sets.

    In the order of frequency, the first shingle that two sets share has all others
    behind it. So it stands so early in both that the rest can reach the similarity:
    among the first fifth at 80 percent, and in the smaller set among the first
    ninth. No similar pair is missed.
    """
    each = rows.select("node", F.size("set").alias("of"), F.explode("set").alias("shingle"))
    frequency = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Shingles that no other row has count among the rarest, but need no row here.
    found = each.join(frequency, "shingle")
    rarest = Window.partitionBy("node").orderBy("n", "shingle")
    alone = F.col("of") - F.count(F.lit(1)).over(Window.partitionBy("node"))
    needed = F.floor((F.col("of") * min_percent + 99) / 100)
    rarest_of_each = (
        found.withColumn("rank", F.row_number().over(rarest) + alone)
        .where(F.col("rank") <= F.col("of") - needed + 1)
        .select("node", "shingle", (F.col("of") - F.col("rank") + 1).alias("left"))
    )
    prefix = staged(rarest_of_each.join(rows.select("node", "root", "outline"), "node").select("shingle", "node", "root", "outline", "left"), "rare_shingles")

    def enough(left: str, sizes: Column) -> Column:
        return (100 + min_percent) * F.col(left) >= min_percent * sizes

    smaller = prefix.where(enough("left", 2 * F.col("outline.size"))).toDF("shingle", "b", "root_b", "outline_b", "left_b")
    size, size_b = F.col("outline.size"), F.col("outline_b.size")
    return (
        prefix.join(smaller, "shingle")
        .where((size > size_b) | (size == size_b) & (F.col("node") < F.col("b")))
        .where(enough("left", size + size_b) & enough("left_b", size + size_b) & (F.col("root") != F.col("root_b")))
        .where(_may_match(F.col("outline"), F.col("outline_b"), min_percent))
        .select(F.col("node").alias("a"), "b")
        .distinct()
    )


def _shared_keys(members: DataFrame) -> DataFrame:
    """``(key, node, n)`` for the keys that more than one node has."""
    # Both sides of the join read the same two columns, so that the rows are dealt out once for both.
    dealt = members.repartition("key")
    counted = dealt.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
    return staged(dealt.join(counted.where("low != high").select("key", "n"), "key"), "shared_keys")


def group_candidates(
    members: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    min_percent: int,
    as_set: Callable[[Column], Column] = lambda item: item,
) -> DataFrame:
    """``(node, root)`` for every node with a similar partner.

    ``members`` has the columns ``key`` and ``node``; nodes that share a key are
    candidates. ``fetch`` takes a table of nodes and returns their
    ``(node, size, bits, item)``; ``as_set`` makes the array of its values, ``size``
    of them distinct, from an item, which may be the shorter thing to send.
    ``bits`` is the bitmap of the values.
    """
    shared = reduce(DataFrame.union, [_shared_keys(members.where(F.pmod("key", F.lit(KEY_PARTS)) == part)) for part in range(KEY_PARTS)])
    fetched = fetch(shared.select("node").distinct())
    items = staged(fetched.select("node", "size", "item", F.struct("size", "bits").alias("outline")), "candidate_items")
    outlines, sized_items = items.select("node", "outline"), items.select("node", "size", "item")
    # A key has at most PIVOTS pivots, or all of its members if they are hardly more.
    lowest = [F.min(F.when(F.col("n") > PIVOTS + 1, F.struct(F.xxhash64("node", F.lit(i)), "node")))["node"] for i in range(PIVOTS)]
    everyone = F.collect_list(F.when(F.col("n") <= PIVOTS + 1, F.col("node")))
    pivots = shared.groupBy("key").agg(F.array_distinct(F.array_compact(F.concat(F.array(*lowest), everyone))).alias("pivots"))
    stars = shared.join(pivots, "key").select("node", F.explode("pivots").alias("pivot")).where("node != pivot")
    pairs = stars.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    hopeful = (
        pairs.join(outlines.toDF("a", "outline_a"), "a")
        .join(outlines.toDF("b", "outline_b"), "b")
        .where(_may_match(F.col("outline_a"), F.col("outline_b"), min_percent))
        .select("a", "b")
    )
    links = staged(_similar(staged(hopeful, "pivot_pairs"), sized_items, as_set, min_percent), "pivot_links")
    roots = connected_components(links)
    large = shared.where(F.col("n") > PIVOTS + 1).select("key", "node")
    labelled = staged(large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "labelled_keys")
    mixed = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    unsettled = items.join(labelled.join(mixed, "key").select("node", "root").distinct(), "node")
    distinct = F.array_distinct(as_set(F.col("item")))
    pairs = _prefix_pairs(unsettled.select("node", "root", "outline", distinct.alias("set")), min_percent)
    more = staged(_similar(staged(pairs, "rare_pairs"), sized_items, as_set, min_percent), "rare_links")
    return connected_components(links.union(more))
