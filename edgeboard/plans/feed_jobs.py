"""Feed jobs: cleaning deliveries, board checks, live prices and odds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeboard.functions.odds import implied_probability as implied
from edgeboard.functions.odds import odds_profit as profit
from edgeboard.operators import cleaning
from edgeboard.operators.arbitrage import sure_profits
from edgeboard.operators import consensus
from edgeboard.operators.linkage import link_names
from edgeboard.operators.prices import current_prices
from edgeboard.operators.prices import price_history as held_prices
from edgeboard.operators.pricing import with_edge, with_odds_columns, with_outcome_probabilities
from edgeboard.plans.scoring import rank_by_edge
from edgeboard.plans.scoring_jobs import fit_points
from edgeboard.session import dataset_key, new_work_dir
from edgeboard.sources.store import read_latest, write_table, write_version
from edgeboard.sources.tables import read_table

# Split point of the two-run load: rows ingested before this instant (UTC)
# form the first load, the rest arrive in the second.
UPSERT_SPLIT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def clean_game_logs_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the unparsed-date report and the clean player-game table under ``out_dir``."""
    logs = read_table(spark, tables_dir, "game_logs")
    cleaning.unparsed_game_dates(logs).write.mode("errorifexists").parquet(f"{out_dir}/unparsed_game_dates")
    return write_table(cleaning.clean_game_logs(logs), f"{out_dir}/clean_game_logs")


def clean_game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per player-game, latest delivery winning; written with a report of bad dates."""
    return clean_game_logs_to(spark, tables_dir, new_work_dir(spark, "tables", dataset_key(tables_dir), "clean_logs"))


def clean_prop_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per prop_id with its delivery count; written to storage."""
    board = read_table(spark, tables_dir, "prop_board")
    path = new_work_dir(spark, "tables", dataset_key(tables_dir), "clean_prop_board")
    return write_table(cleaning.distinct_props(board), path)


def validate_prop_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (prop_id, broken rule) with the prop's row count."""
    return cleaning.board_problems(read_table(spark, tables_dir, "prop_board"))


def upsert_into(spark: SparkSession, tables_dir: str, store_dir: str, first_load: bool) -> DataFrame:
    """One run of the two-run load into a versioned clean table.

    The first run cleans rows ingested before the split; the second merges
    the rest into the stored table. Each run adds a new version, so a rerun
    of either leaves the same final table.
    """
    logs = read_table(spark, tables_dir, "game_logs")
    early = F.col("ingested_at") < F.lit(UPSERT_SPLIT)
    if first_load:
        write_version(cleaning.clean_game_logs(logs.where(early), with_count=False), store_dir)
    else:
        stored = read_latest(spark, store_dir)
        write_version(cleaning.merge_latest(stored, logs.where(~early)), store_dir)
    return read_latest(spark, store_dir)


def upsert_game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load, then the upsert of later arrivals; returns the final table."""
    store = new_work_dir(spark, "stores", dataset_key(tables_dir), "clean_logs")
    upsert_into(spark, tables_dir, store, first_load=True)
    return upsert_into(spark, tables_dir, store, first_load=False)


def _prices(spark: SparkSession, tables_dir: str, market: str | None = None) -> DataFrame:
    board = read_table(spark, tables_dir, "prop_board")
    if market is not None:
        board = board.where(F.col("market") == market)
    return current_prices(board, read_table(spark, tables_dir, "line_moves"))


def current_board_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posted line's live price after its moves."""
    return _prices(spark, tables_dir).select(
        "prop_id", "line", "over_odds", "under_odds", "status", "last_moved_at", "moves"
    )


def line_movement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per moved line: opening and closing line, move and suspension counts, range."""
    p = _prices(spark, tables_dir).where(F.col("moves") > 0)
    return p.select(
        "prop_id",
        F.col("board_line").alias("opening_line"),
        F.col("_last_line.line").alias("closing_line"),
        "moves",
        F.col("suspensions").cast("long").alias("suspensions"),
        (F.greatest("_max_line", "board_line") - F.least("_min_line", "board_line")).alias("line_range"),
    )


def closing_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in the over's break-even probability from posting to the last price."""
    p = _prices(spark, tables_dir, "points").where(F.col("moves") > 0)
    open_p = implied(F.col("board_over_odds"))
    close_p = implied(F.col("_last_over.over_odds"))
    return p.select(
        "prop_id",
        open_p.alias("open_implied_over"),
        close_p.alias("close_implied_over"),
        (close_p - open_p).alias("clv_over"),
    )


def score_current_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open points lines priced at their current line and odds, ranked by edge."""
    fitted = fit_points(spark, tables_dir)
    live = _prices(spark, tables_dir, "points").where(F.col("status") == "open")
    live = live.select("prop_id", "player_id", "sportsbook", "market", "line", "over_odds", "under_odds")
    projected = with_edge(fitted.project(live).select(*live.columns, "projected_mean"))
    ranked = rank_by_edge(projected)
    priced = with_odds_columns(with_outcome_probabilities(ranked))
    return priced.select(
        "prop_id", "player_id", "sportsbook", "line", "over_odds", "under_odds", "projected_mean",
        "prob_under", "prob_push", "prob_over", "edge_to_line",
        "implied_prob_over", "ev_over", "implied_prob_under", "ev_under", "edge_rank",
    )


def odds_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = read_table(spark, tables_dir, "prop_board")
    return board.select(
        "prop_id", profit(F.col("over_odds")).alias("over_profit"), profit(F.col("under_odds")).alias("under_profit")
    )


def implied_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = read_table(spark, tables_dir, "prop_board")
    return board.select(
        "prop_id",
        implied(F.col("over_odds")).alias("implied_prob_over"),
        implied(F.col("under_odds")).alias("implied_prob_under"),
    )


def book_margin_by_sportsbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest overround of two-sided lines per book, market and line type."""
    board = read_table(spark, tables_dir, "prop_board")
    two_sided = cleaning.distinct_props(board.where(F.col("over_odds").isNotNull() & F.col("under_odds").isNotNull()))
    over = implied(F.col("over_odds")) + implied(F.col("under_odds")) - 1.0
    return two_sided.withColumn("_overround", over).groupBy("sportsbook", "market", "is_alternate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("_overround").alias("mean_overround"),
        F.max("_overround").alias("max_overround"),
    )


def best_price_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line shopping: best over and under price across books for each line."""
    board = read_table(spark, tables_dir, "prop_board")

    def best(side: str):
        return F.min(F.when(F.col(side).isNotNull(), F.struct((-F.col(side)).alias("o"), F.col("sportsbook").alias("b"))))

    grouped = board.groupBy("game_id", "player_id", "market", "line").agg(
        F.count_distinct("sportsbook").alias("books"),
        best("over_odds").alias("_over"),
        best("under_odds").alias("_under"),
    )
    return grouped.select(
        "game_id", "player_id", "market", "line", "books",
        (-F.col("_over.o")).alias("best_over_odds"), F.col("_over.b").alias("best_over_book"),
        (-F.col("_under.o")).alias("best_under_odds"), F.col("_under.b").alias("best_under_book"),
    )


def cross_book_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players and markets where an over and an under at live prices win whatever the result."""
    return sure_profits(_prices(spark, tables_dir).where(F.col("status") == "open"))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price of every line with the time it held; written, to look up the board of any past moment."""
    held = held_prices(read_table(spark, tables_dir, "prop_board"), read_table(spark, tables_dir, "line_moves"))
    return write_table(held, new_work_dir(spark, "tables", dataset_key(tables_dir), "price_history"))


def consensus_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected value of every live price if the other sportsbooks are right, margins removed."""
    live = _prices(spark, tables_dir).where(F.col("status") == "open")
    live = live.select("prop_id", "game_id", "player_id", "market", "sportsbook", "line", "over_odds", "under_odds")
    return consensus.consensus_value(live).drop("game_id", "player_id", "market")


def link_board_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box-score player behind each name on the board, where it is clear."""
    return link_names(read_table(spark, tables_dir, "prop_board"), read_table(spark, tables_dir, "game_logs"))


def closing_line_value_of_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Did the market move toward the side the model favours?

    Moved points lines are priced as of their slate (only earlier games), the
    pick is the side the edge favours (``none`` at zero edge), and its
    closing-line value is the change in that side's break-even probability
    from the posted price to the latest move with a price on that side. One
    row per pick: lines with both prices, mean value and the share above 0.
    """
    from edgeboard.plans.backtest import as_of_means

    prices = _prices(spark, tables_dir, "points").where(F.col("moves") > 0)
    lines = prices.select(
        "prop_id", "slate_date", "player_id", F.col("board_line").alias("line"),
        "board_over_odds", "board_under_odds",
        F.col("_last_over.over_odds").alias("close_over"), F.col("_last_under.under_odds").alias("close_under"),
    )
    projected = as_of_means(read_table(spark, tables_dir, "game_logs"), lines)
    edge = F.col("projected_mean") - F.col("line")
    pick = F.when(edge > 0, "over").when(edge < 0, "under").otherwise("none")
    open_p = F.when(pick == "under", implied(F.col("board_under_odds"))).otherwise(implied(F.col("board_over_odds")))
    close_p = F.when(pick == "under", implied(F.col("close_under"))).otherwise(implied(F.col("close_over")))
    valued = projected.select(pick.alias("pick"), (close_p - open_p).alias("clv")).where(F.col("clv").isNotNull())
    return valued.groupBy("pick").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("clv").alias("mean_clv"),
        F.avg((F.col("clv") > 0).cast("double")).alias("positive_share"),
    )
