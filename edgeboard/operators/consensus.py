"""What the other sportsbooks think of a price.

Each book's over and under give a probability of the over once its margin is
taken out. A price is judged by the mean of the other books on the same line, so
a book that posts a line often has no more say, and none on its own prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.functions.odds import expected_value, implied_probability

_SAME_LINE = ["game_id", "player_id", "market", "line"]


def consensus_value(prices: DataFrame) -> DataFrame:
    """Adds ``books``, ``consensus_over``, ``ev_over`` and ``ev_under`` to two-sided prices.

    Rows without a finite line, without a price on both sides, or on a line that
    no other book offers are left out.
    """
    priced = prices.where("line is not null and abs(line) < double('infinity') and over_odds <> 0 and under_odds <> 0")
    over, under = implied_probability(F.col("over_odds")), implied_probability(F.col("under_odds"))
    fair = priced.withColumn("_fair", over / (over + under))
    by_book = fair.groupBy(*_SAME_LINE, "sportsbook").agg(F.avg("_fair").alias("fair"))
    # One entry per sportsbook: short however many rows a line has.
    opinions = by_book.groupBy(*_SAME_LINE).agg(F.sort_array(F.collect_list(F.struct("sportsbook", "fair"))).alias("_all"))
    others = F.filter("_all", lambda o: o["sportsbook"] != F.col("sportsbook"))
    judged = priced.join(opinions.where(F.size("_all") > 1), _SAME_LINE).withColumn("_others", others)
    total = F.aggregate("_others", F.lit(0.0), lambda so_far, o: so_far + o["fair"])
    judged = judged.withColumn("books", F.size("_others").cast("long")).withColumn("consensus_over", total / F.col("books"))
    p, q = F.col("consensus_over"), 1 - F.col("consensus_over")
    return judged.select(
        *prices.columns, "books", "consensus_over",
        expected_value(p, q, F.col("over_odds")).alias("ev_over"), expected_value(q, p, F.col("under_odds")).alias("ev_under"),
    )
