"""Gap-free row numbers over a total order, without a single-task sort.

A window with no ``PARTITION BY`` sorts every row in one task. Instead the
rows are range-partitioned on the ordering keys and sorted within each
partition; each row takes its position in its partition plus the number of
rows in earlier partitions. The tagged rows are first written as a table in
the shared checkpoint folder, so both passes read the same rows even if an
executor is lost in between.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeboard.session import checkpoint_root, new_work_dir
from edgeboard.sources.store import write_table

# Span tables (one row per partition and group) up to this size are broadcast.
SPAN_BROADCAST_ROWS = 200_000


def rank_rows(
    frame: DataFrame,
    order: list[Column],
    name: str,
    within: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ``order``, restarting for each ``within`` group.

    Rows equal in every ordering key take consecutive numbers in any order.
    """
    spark = frame.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order)
    staged = (
        frame.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    )
    tagged = write_table(staged, new_work_dir(spark, "ranking"))
    spans = tagged.groupBy("_part", *within).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = (Window.partitionBy(*within) if within else Window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    spans = spans.select(
        F.col("_part").alias("_s_part"), *[F.col(c).alias(f"_s_{c}") for c in within], "_first", "_before"
    )
    # Without groups the span table has one row per partition.
    if not within or spans.count() <= SPAN_BROADCAST_ROWS:
        spans = F.broadcast(spans)
    cond = reduce(
        lambda a, b: a & b,
        [tagged["_part"] == spans["_s_part"]] + [tagged[c].eqNullSafe(spans[f"_s_{c}"]) for c in within],
    )
    joined = tagged.join(spans, cond, "inner")
    rank = (F.col("_before") + (F.col("_row") - F.col("_first")) + 1).cast("long")
    return joined.select(*[F.col(c) for c in frame.columns], rank.alias(name))
