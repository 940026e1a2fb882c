"""Pricing several stat markets in one job.

Game order does not depend on the stat, so one shuffle and sort of the logs
serves every market: each row is unpivoted into one ``(market, value)`` pair
per stat and rates are aggregated per player and market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeboard.functions.dates import with_parsed_game_date
from edgeboard.operators.form import training_totals_by
from edgeboard.operators.order import game_order_names
from edgeboard.operators.pricing import with_edge, with_odds_columns, with_outcome_probabilities
from edgeboard.plans.scoring import rank_by_edge
from edgeboard.session import new_work_dir
from edgeboard.sources.store import write_table

MARKET_COLUMNS = [
    "prop_id", "market", "player_id", "line", "projected_mean", "prob_under", "prob_push",
    "prob_over", "edge_to_line", "ev_over", "ev_under", "market_rank",
]


def order_columns(logs: DataFrame) -> list[str]:
    return game_order_names(logs)


def market_rates(game_logs: DataFrame, stats: dict[str, Column], min_history: int, shrinkage: float):
    """Per (player, market) shrunk Poisson rates and each market's league mean."""
    logs = with_parsed_game_date(game_logs)
    named = logs.select("player_id", *order_columns(logs), *[e.cast("long").alias(f"_v_{m}") for m, e in stats.items()])
    per_player = training_totals_by(named, [f"_v_{m}" for m in stats], min_history)
    pairs = F.array(*[
        F.struct(F.lit(m).alias("market"), F.col(f"sum_{'_v_' + m}").alias("total"), F.col(f"n_{'_v_' + m}").alias("values"))
        for m in stats
    ])
    by_market = per_player.where(F.col("games") > 0).select("player_id", "games", F.explode(pairs).alias("_p")).select(
        "player_id", "_p.market", "games", F.coalesce(F.col("_p.total"), F.lit(0)).alias("total"), F.col("_p.values").alias("values"),
    )
    totals = write_table(by_market, new_work_dir(game_logs.sparkSession, "market_totals"))
    league = {
        r["market"]: (r["t"], r["v"], r["g"])
        for r in totals.groupBy("market").agg(
            F.sum("total").alias("t"), F.sum("values").alias("v"), F.sum("games").alias("g")).collect()
    }
    return totals, league


def project_markets(game_logs: DataFrame, board: DataFrame, stats: dict[str, Column],
                    min_history: int = 3, shrinkage: float = 6.0, require_rows: bool = False) -> DataFrame:
    """The board's lines of the given markets with ``projected_mean`` and the edge by their own stat's model."""
    lines = board.where(F.col("market").isin(*stats.keys()))
    offered = {r["market"] for r in lines.select("market").distinct().collect()}
    if require_rows and not offered:
        raise ValueError(f"no line on the board is labelled {' or '.join(stats)}")
    totals, league = market_rates(game_logs, stats, min_history, shrinkage)
    mus = {}
    for m in offered:
        t, v, g = league.get(m, (None, 0, 0))
        if not g:
            raise ValueError(f"no training rows for market '{m}'")
        if not v:
            raise ValueError(f"league mean of '{m}' is undefined")
        mus[m] = float(t) / v
    mu = F.lit(None).cast("double") if not mus else None
    for m, value in mus.items():
        mu = (F.when(F.col("market") == m, F.lit(value)) if mu is None else mu.when(F.col("market") == m, F.lit(value)))
    k = F.lit(float(shrinkage))
    rates = totals.select("player_id", "market", "games", "total")
    joined = lines.where(F.col("market").isin(*offered)).join(rates, ["player_id", "market"], "left")
    rate = (F.col("total") + k * mu) / (F.col("games") + k)
    return with_edge(joined.withColumn("projected_mean", F.coalesce(rate, mu))).select(*board.columns, "projected_mean", "edge_to_line")


def score_markets(game_logs: DataFrame, board: DataFrame, stats: dict[str, Column], require_rows: bool = False) -> DataFrame:
    """Price every board line of the given markets with its own stat's model."""
    projected = project_markets(game_logs, board, stats, require_rows=require_rows)
    ranked = rank_by_edge(projected, "market_rank", within=("market",))
    priced = with_odds_columns(with_outcome_probabilities(ranked))
    return priced.select(*MARKET_COLUMNS)
