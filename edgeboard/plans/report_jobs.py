"""Desk reports: board coverage, data conflicts, feed lateness and edge summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeboard.functions.dates import with_parsed_game_date
from edgeboard.functions.text import normal_name
from edgeboard.operators.board import join_players
from edgeboard.operators.cleaning import distinct_props
from edgeboard.operators.pricing import price_lines, with_edge, with_outcome_probabilities
from edgeboard.plans.form_jobs import latest_game
from edgeboard.plans.scoring_jobs import fit_points
from edgeboard.operators.board import market_filter
from edgeboard.sources.tables import read_table

SHORT_HISTORY = 3
LATE_AFTER_SECONDS = 2 * 86400
TOP_PER_SLATE = 20
QUANTILE_ACCURACY = 10_000


def board_history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slate: points lines, lines of players without logs, and with three or fewer games."""
    logs = read_table(spark, tables_dir, "game_logs")
    games = logs.groupBy("player_id").agg(F.count(F.lit(1)).alias("_games"))
    lines = distinct_props(read_table(spark, tables_dir, "prop_board").where(F.col("market") == "points"))
    joined = join_players(lines.select("prop_id", "slate_date", "player_id"), games, None)
    return joined.groupBy("slate_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_games").isNull(), F.lit(1))).alias("no_history"),
        F.count(F.when(F.col("_games") <= SHORT_HISTORY, F.lit(1))).alias("short_history"),
    )


def board_team_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose team differs from the player's latest box-score team."""
    latest = latest_game(spark, tables_dir).select("player_id", F.col("team").alias("latest_team"))
    lines = distinct_props(read_table(spark, tables_dir, "prop_board").where(F.col("team").isNotNull()))
    joined = lines.select("prop_id", "player_id", "team").join(latest, "player_id", "inner")
    differs = F.upper(F.trim(F.col("team"))) != F.upper(F.trim(F.col("latest_team")))
    return joined.where(differs).select("prop_id", "player_id", F.col("team").alias("board_team"), "latest_team")


def player_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: distinct raw spellings and distinct spellings after normalising."""
    logs = read_table(spark, tables_dir, "game_logs").select(
        "player_id", "player_name", F.lit(1).alias("_log"), F.lit(0).alias("_board"))
    board = read_table(spark, tables_dir, "prop_board").select(
        "player_id", "player_name", F.lit(0).alias("_log"), F.lit(1).alias("_board"))
    names = logs.unionByName(board).groupBy("player_id", "player_name").agg(
        F.sum("_log").alias("_log"), F.sum("_board").alias("_board"))
    names = names.withColumn("_normal", normal_name(F.col("player_name")))
    return names.groupBy("player_id").agg(
        F.count("player_name").alias("raw_names"),
        F.count_distinct("_normal").alias("normal_names"),
        F.sum("_log").cast("long").alias("log_rows"),
        F.sum("_board").cast("long").alias("board_rows"),
    )


def feed_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: dated rows, rows over two days late and the largest delay in hours."""
    logs = with_parsed_game_date(read_table(spark, tables_dir, "game_logs")).where(F.col("game_date").isNotNull())
    delay = F.unix_micros("ingested_at") / 1e6 - F.unix_date("game_date").cast("double") * 86400.0
    return logs.withColumn("_delay", delay).groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > LATE_AFTER_SECONDS, F.lit(1))).alias("late_rows"),
        (F.max("_delay") / 3600.0).alias("max_delay_hours"),
    )


def _projected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted = fit_points(spark, tables_dir)
    lines = market_filter(read_table(spark, tables_dir, "prop_board"), "points")
    return with_edge(fitted.project(lines))


def approx_edge_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: line count and approximate 10th, 50th and 90th percentiles of edge."""
    edges = _projected_points(spark, tables_dir)
    q = F.percentile_approx("edge_to_line", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = edges.groupBy("sportsbook").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return out.select("sportsbook", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book and slate: rows and a mergeable sketch estimate of distinct players."""
    board = read_table(spark, tables_dir, "prop_board")
    return board.groupBy("sportsbook", "slate_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id")).alias("players"),
    )


def top_edges_per_slate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest-edge points lines of each slate day.

    ``row_number() <= 20`` lets Spark keep at most twenty rows per slate in
    each task before the shuffle, so a busy slate never moves whole.
    """
    edges = _projected_points(spark, tables_dir)
    lines = edges.dropDuplicates(["prop_id"])
    w = Window.partitionBy("slate_date").orderBy(F.col("edge_to_line").desc(), F.col("prop_id").asc())
    top = lines.withColumn("slate_rank", F.row_number().over(w)).where(F.col("slate_rank") <= TOP_PER_SLATE)
    priced = with_outcome_probabilities(top)
    return priced.select(
        "slate_date", F.col("slate_rank").cast("int").alias("slate_rank"), "prop_id", "player_id",
        "sportsbook", "line", "edge_to_line", "prob_over",
    )


def best_ev_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's single highest-EV bet per slate among priced points lines."""
    fitted = fit_points(spark, tables_dir)
    lines = market_filter(read_table(spark, tables_dir, "prop_board"), "points").dropDuplicates(["prop_id"])
    priced = price_lines(fitted.project(lines))
    offers = priced.select(
        "slate_date", "player_id", "prop_id",
        F.explode(F.array(
            F.struct(F.lit("over").alias("side"), F.col("ev_over").alias("ev"), F.col("over_odds").alias("odds"), F.lit(1).alias("pref")),
            F.struct(F.lit("under").alias("side"), F.col("ev_under").alias("ev"), F.col("under_odds").alias("odds"), F.lit(0).alias("pref")),
        )).alias("o"),
    ).where(F.col("o.ev").isNotNull())
    best = offers.groupBy("slate_date", "player_id").agg(
        F.max(F.struct(F.col("o.ev"), (-F.col("prop_id")).alias("neg_prop"), F.col("o.pref"),
                       F.col("prop_id"), F.col("o.side"), F.col("o.odds"))).alias("b")
    )
    return best.select("slate_date", "player_id", F.col("b.prop_id").alias("prop_id"),
                       F.col("b.side").alias("side"), F.col("b.ev").alias("ev"), F.col("b.odds").alias("odds"))
