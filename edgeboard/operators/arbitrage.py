"""Pairs of an over and an under that together win whatever the result.

The under's threshold must not be lower than the over's. Instead of joining lines
with each other, the lines of a player and market are sorted by threshold, and
each under meets the cheapest over so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeboard.functions.odds import implied_probability

_MARKET = ("game_id", "player_id", "market")


def _offer(side: str) -> Column:
    """The price of one side with its line, or null if it is not on offer."""
    odds = F.nullif(F.col(side), F.lit(0))
    return F.when(odds.isNotNull(), F.struct(implied_probability(odds).alias("cost"), "prop_id", odds.alias("odds")))


def _share(odds: Column) -> tuple[Column, Column]:
    """Break-even probability as a fraction of whole numbers."""
    whole = odds.cast("decimal(18,0)")
    return F.when(whole > 0, F.lit(100).cast("decimal(18,0)")).otherwise(-whole), F.abs(whole) + 100


def sure_profits(lines: DataFrame) -> DataFrame:
    """``game_id, player_id, market, cost, sure_profit, over_prop_id, under_prop_id`` of the cheapest sure pair.

    ``lines`` holds priced lines. ``cost`` is what a sure return of 1 costs; pairs
    of 1 or more are no profit and left out, exactly and not to rounding.
    """
    finite = F.col("line").isNotNull() & ~F.isnan("line") & (F.abs("line") < float("inf"))
    # One row per threshold: a player's many alternate lines are combined before the shuffle.
    thresholds = lines.where(finite).groupBy(*_MARKET, "line").agg(F.min(_offer("over_odds")).alias("over"), F.min(_offer("under_odds")).alias("under"))
    so_far = Window.partitionBy(*_MARKET).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = thresholds.withColumn("over", F.min("over").over(so_far)).where("over is not null and under is not null")
    pair = F.struct((F.col("over.cost") + F.col("under.cost")).alias("cost"), "over", "under")
    best = pairs.groupBy(*_MARKET).agg(F.min(pair).alias("best")).select(*_MARKET, "best.*")
    (a, of_a), (b, of_b) = _share(F.col("over.odds")), _share(F.col("under.odds"))
    return best.where(a * of_b + b * of_a < of_a * of_b).select(
        *_MARKET, "cost", (1 / F.col("cost") - 1).alias("sure_profit"),
        F.col("over.prop_id").alias("over_prop_id"), F.col("under.prop_id").alias("under_prop_id"),
    )
