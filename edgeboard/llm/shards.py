"""Contiguous shards of nearly equal bytes, from global prefix sums.

Rows are range-partitioned by the ordering columns. Each partition sums its
own sizes; the running totals of the earlier partitions, one number per
partition, turn these into global offsets, and equal cuts of the total give
the shards. No task sees more than one range of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeboard.llm.staging import staged


def balanced_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    Shards follow ``order`` (nulls first; ties in arrival order) and differ
    from an equal share of the bytes by at most one row. A row larger than a
    share leaves the shards it spans empty. ``size`` must be positive; a null
    size counts as 0. Pass narrow rows: all columns go through one shuffle.
    Existing columns of the added names are replaced; rows can't be ordered by them.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("shard", "slot")
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    arrived = rows.withColumn("_arrival", F.monotonically_increasing_id())
    keys = [F.col(c).asc_nulls_first() for c in order] + [F.col("_arrival").asc()]
    ranged = (
        arrived.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    )
    here = Window.partitionBy("_part").orderBy("_row")
    bytes_of = F.coalesce(F.col(size).cast("long"), F.lit(0))
    local = staged(
        ranged.withColumn("_end", F.sum(bytes_of).over(here.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_nth", F.row_number().over(here) - 1)
        .drop("_arrival", "_row"),
        "shard_offsets",
    )
    # One row per range partition, so the window over all of them stays small.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts_table = (
        local.groupBy("_part")
        .agg(F.max("_end").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_part",
            F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
            F.sum("_bytes").over(everything).alias("_total"),
        )
    )
    middle = 2 * (F.col("_bytes_before") + F.col("_end")) - bytes_of
    cut = F.floor(middle * shards / (2 * F.greatest("_total", F.lit(1))))
    placed = (
        local.join(F.broadcast(parts_table), "_part")
        .withColumn("shard", F.least(cut, F.lit(shards - 1)).cast("int"))
        .withColumn("_nth", F.col("_rows_before") + F.col("_nth"))
    )
    # At most one row per shard.
    firsts = placed.groupBy("shard").agg(F.min("_nth").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *[F.col(c) for c in rows.columns], "shard", (F.col("_nth") - F.col("_first")).alias("slot")
    )
