"""Live prices: applying the stream of line moves to the posted board.

The latest move of a line is the one with the largest ``moved_at`` (ties to
the largest ``move_id``); when a move arrived plays no part. Repeated
deliveries of a move are dropped first by ``move_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeboard.operators.cleaning import distinct_props

MOVE_ORDER = ("moved_at", "move_id")


def distinct_moves(moves: DataFrame) -> DataFrame:
    return moves.dropDuplicates(["move_id"])


def latest_moves(moves: DataFrame) -> DataFrame:
    """Per prop: the latest move's price fields, move counts and line extremes."""
    order = F.struct(*MOVE_ORDER)
    return distinct_moves(moves).groupBy("prop_id").agg(
        F.max_by(F.struct("line", "over_odds", "under_odds", "status", "moved_at"), order).alias("_last"),
        F.count(F.lit(1)).alias("moves"),
        F.count(F.when(F.col("status") == "suspended", F.lit(1))).alias("suspensions"),
        F.max(F.when(F.col("line").isNotNull(), F.struct(*MOVE_ORDER, "line"))).alias("_last_line"),
        F.max(F.when(F.col("over_odds").isNotNull(), F.struct(*MOVE_ORDER, "over_odds"))).alias("_last_over"),
        F.max(F.when(F.col("under_odds").isNotNull(), F.struct(*MOVE_ORDER, "under_odds"))).alias("_last_under"),
        F.max("line").alias("_max_line"),
        F.min("line").alias("_min_line"),
    )


def current_prices(board: DataFrame, moves: DataFrame) -> DataFrame:
    """Every distinct posted line at its current price.

    With moves, the latest move's line, odds and status (nulls included);
    without, the board's line and odds with status ``open``.
    """
    props = distinct_props(board).drop("deliveries")
    joined = props.join(latest_moves(moves), "prop_id", "left")
    moved = F.col("_last").isNotNull()
    return joined.select(
        *[F.col(c) for c in props.columns if c not in ("line", "over_odds", "under_odds")],
        F.when(moved, F.col("_last.line")).otherwise(F.col("line")).alias("line"),
        F.when(moved, F.col("_last.over_odds")).otherwise(F.col("over_odds")).alias("over_odds"),
        F.when(moved, F.col("_last.under_odds")).otherwise(F.col("under_odds")).alias("under_odds"),
        F.when(moved, F.col("_last.status")).otherwise(F.lit("open")).alias("status"),
        F.col("_last.moved_at").alias("last_moved_at"),
        F.coalesce(F.col("moves"), F.lit(0)).alias("moves"),
        F.col("line").alias("board_line"),
        F.col("over_odds").alias("board_over_odds"),
        F.col("under_odds").alias("board_under_odds"),
        "_last_line", "_last_over", "_last_under", "_max_line", "_min_line", "suspensions",
    )


def price_history(board: DataFrame, moves: DataFrame) -> DataFrame:
    """Every price of every posted line with the time it held, from ``valid_from`` up to ``valid_to``.

    The first price is the board's own, from ``posted_at``; a move dated before
    that counts from then. A price replaced at the instant it began never held
    and has no row, so the intervals of a line have no gaps and no overlaps. The
    last one is open and equals :func:`current_prices`.
    """
    posted = distinct_props(board).select(
        "prop_id", "posted_at", F.struct(F.lit(0).alias("moved"), F.col("posted_at").alias("at"), F.lit(None).cast("long").alias("move_id")).alias("order"),
        F.struct("line", "over_odds", "under_odds", F.lit("open").alias("status")).alias("price"))
    moved = distinct_moves(moves).join(posted.select("prop_id", "posted_at"), "prop_id").select(
        "prop_id", F.greatest("moved_at", "posted_at").alias("valid_from"),
        F.struct(F.lit(1).alias("moved"), F.col("moved_at").alias("at"), "move_id").alias("order"),
        F.struct("line", "over_odds", "under_odds", "status").alias("price"))
    prices = posted.withColumnRenamed("posted_at", "valid_from").unionByName(moved)
    held = prices.groupBy("prop_id", "valid_from").agg(F.max_by("price", "order").alias("price"))
    following = F.lead("valid_from").over(Window.partitionBy("prop_id").orderBy("valid_from"))
    return held.select("prop_id", "valid_from", following.alias("valid_to"), "price.*")
