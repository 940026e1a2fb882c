"""Settling posted lines against box scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeboard.functions.odds import odds_profit
from edgeboard.operators.cleaning import LOG_KEY, clean_game_logs, distinct_props

# Board labels that name a box-score stat, and the combined
# points-plus-rebounds-plus-assists label.
STAT_MARKETS = ("points", "rebounds", "assists", "threes_made", "steals")
COMBINED_MARKET = "pts_reb_ast"
SETTLED_MARKETS = STAT_MARKETS + (COMBINED_MARKET,)


def market_stat(market: Column) -> Column:
    """The settled stat of a line's market from the joined box-score columns."""
    expr = F.when(market == COMBINED_MARKET, F.col("points") + F.col("rebounds") + F.col("assists"))
    for m in STAT_MARKETS:
        expr = expr.when(market == m, F.col(m))
    return expr.cast("long")


def settlement_columns(actual: Column, line: Column) -> dict[str, Column]:
    """``result`` and the profit of each side given the actual stat."""
    result = (
        F.when(actual.isNull(), F.lit(None).cast("string"))
        .when(actual > line, "over").when(actual < line, "under").otherwise("push")
    )

    def side_profit(side: str, odds: str) -> Column:
        return (
            F.when(result.isNull() | F.col(odds).isNull(), F.lit(None).cast("double"))
            .when(result == side, odds_profit(F.col(odds)))
            .when(result == "push", F.lit(0.0))
            .otherwise(F.lit(-1.0))
        )

    return {"result": result, "profit_over": side_profit("over", "over_odds"),
            "profit_under": side_profit("under", "under_odds")}


def settle(board: DataFrame, clean_logs: DataFrame) -> DataFrame:
    """Every line of a settled market whose player-game has a clean box score."""
    lines = board.where(F.col("market").isin(*SETTLED_MARKETS))
    scores = clean_logs.select("player_id", "game_id", *STAT_MARKETS)
    joined = lines.join(scores, ["player_id", "game_id"], "inner")
    joined = joined.withColumn("actual", market_stat(F.col("market")))
    cols = settlement_columns(F.col("actual"), F.col("line"))
    return joined.select(
        "prop_id", "market", "player_id", "game_id", "line", "actual",
        cols["result"].alias("result"), cols["profit_over"].alias("profit_over"),
        cols["profit_under"].alias("profit_under"), "slate_date",
    )


def regraded_lines(board: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Lines whose stat was corrected after it was first delivered, settled on both values.

    A stat that was merely missing at first is no correction. The changes in
    profit are null on a side without odds.
    """
    stats = {m: F.col(m) for m in STAT_MARKETS}
    stats[COMBINED_MARKET] = F.col("points") + F.col("rebounds") + F.col("assists")
    delivery = ["ingested_at", "log_id"]
    known = [F.min(F.when(stat.isNotNull(), F.struct(*delivery, stat.cast("long").alias("stat")))).alias(f"first_{m}") for m, stat in stats.items()]
    latest = F.max(F.struct(*delivery, *[stat.cast("long").alias(m) for m, stat in stats.items()])).alias("latest")
    scores = game_logs.groupBy(*LOG_KEY).agg(*known, latest)
    changes = F.array(*[
        F.when(F.col(f"first_{m}.stat") != F.col(f"latest.{m}"),
               F.struct(F.lit(m).alias("market"), F.col(f"first_{m}.stat").alias("first_actual"), F.col(f"latest.{m}").alias("actual")))
        for m in stats
    ])
    # Corrections are few, so they are found before the board is joined.
    corrected = scores.select(*LOG_KEY, F.col("latest.ingested_at").alias("corrected_at"), F.explode(changes).alias("change"))
    corrected = corrected.where("change is not null").select(*LOG_KEY, "corrected_at", "change.*")
    finite = board.where("line is not null and abs(line) < double('infinity')")
    lines = distinct_props(finite.where(F.col("market").isin(*SETTLED_MARKETS))).join(corrected, [*LOG_KEY, "market"])
    before = settlement_columns(F.col("first_actual"), F.col("line"))
    after = settlement_columns(F.col("actual"), F.col("line"))
    return lines.select(
        "prop_id", "market", "player_id", "game_id", "line", "first_actual", "actual",
        before["result"].alias("first_result"), after["result"].alias("result"),
        (after["profit_over"] - before["profit_over"]).alias("profit_over_change"),
        (after["profit_under"] - before["profit_under"]).alias("profit_under_change"), "corrected_at",
    )


def unsettled_lines(board: DataFrame, game_logs: DataFrame, run_day: date) -> DataFrame:
    """Lines of slates before ``run_day`` that can't be settled, each with the first reason that applies.

    The reasons are ``unknown_market``, ``no_box_score``, ``player_absent`` and
    ``stat_missing``. A player who sat out has a box score.
    """
    past = distinct_props(board.where(F.col("slate_date") < F.lit(run_day)))
    games = game_logs.select("game_id", F.lit(True).alias("played")).distinct()
    scores = clean_game_logs(game_logs, with_count=False).select(*LOG_KEY, *STAT_MARKETS, F.lit(True).alias("present"))
    reason = (
        F.when(~F.coalesce(F.col("market").isin(*SETTLED_MARKETS), F.lit(False)), "unknown_market")
        .when(F.col("played").isNull(), "no_box_score")
        .when(F.col("present").isNull(), "player_absent")
        .when(market_stat(F.col("market")).isNull(), "stat_missing")
    )
    joined = past.join(games, "game_id", "left").join(scores, list(LOG_KEY), "left").withColumn("reason", reason)
    return joined.where("reason is not null").select(
        "prop_id", "slate_date", "sportsbook", "market", "player_id", "game_id", "reason")
