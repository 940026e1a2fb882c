"""Pricing jobs over a folder of tables (``game_logs``, ``prop_board``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Defaults are the
desk's points model: windows 3, 5 and 10 games, warm-up ``m = 3`` games and
prior weight ``k = 6`` games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeboard.operators.board import join_players
from edgeboard.operators.board import market_filter as select_market
from edgeboard.operators.cleaning import clean_game_logs, distinct_props
from edgeboard.operators.matchup import conceded_factors, team_key
from edgeboard.operators.pricing import with_edge, with_odds_columns, with_outcome_probabilities
from edgeboard.plans.scoring import FittedPoisson, PropScorer, fitted_from_rates, rank_by_edge
from edgeboard.session import dataset_key, stable_work_dir
from edgeboard.settings import PropModel
from edgeboard.sources.store import read_latest, write_version
from edgeboard.sources.tables import read_table

POINTS = PropModel("points")


def fit_points(spark: SparkSession, tables_dir: str, settings: PropModel = POINTS) -> FittedPoisson:
    return PropScorer(settings).fit(read_table(spark, tables_dir, "game_logs"))


def score_props_poisson(spark: SparkSession, tables_dir: str, settings: PropModel = POINTS) -> DataFrame:
    """The ranked, priced points board from a Poisson model fitted on all logs."""
    fitted = fit_points(spark, tables_dir, settings)
    return fitted.score_ranked(read_table(spark, tables_dir, "prop_board"))


def score_player_points_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points model priced on a book's own label, ``player_points``."""
    settings = PropModel("points", label="player_points")
    return score_props_poisson(spark, tables_dir, settings)


def score_props_matchup(spark: SparkSession, tables_dir: str, settings: PropModel = POINTS) -> DataFrame:
    """The points board priced with each player's rate times what the opponent concedes."""
    logs = clean_game_logs(read_table(spark, tables_dir, "game_logs"), with_count=False)
    fitted = PropScorer(settings).fit(logs)
    rates = fitted.rates()
    factors = conceded_factors(logs, rates, fitted.league_mean, settings.stat, settings.warm_up_games, settings.fit.prior_games)
    lines = distinct_props(select_market(read_table(spark, tables_dir, "prop_board"), settings.label))
    lines = join_players(lines, rates.select("player_id", "poisson_mean"), fitted.players)
    lines = lines.withColumn("_team", team_key(F.col("opponent"))).join(factors, "_team", "left")
    factor = F.coalesce("opponent_factor", F.lit(1.0))
    mean = F.coalesce("poisson_mean", F.lit(fitted.league_mean)) * factor
    projected = lines.select("prop_id", "player_id", "opponent", "line", "over_odds", "under_odds",
                             factor.alias("opponent_factor"), mean.alias("projected_mean"))
    ranked = rank_by_edge(with_edge(projected))
    return with_odds_columns(with_outcome_probabilities(ranked)).select(
        "prop_id", "player_id", "opponent", "line", "opponent_factor", "projected_mean", "prob_under", "prob_push",
        "prob_over", "edge_to_line", "ev_over", "ev_under", "edge_rank")


def market_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board lines of the ``points`` market; fails when there are none."""
    return select_market(read_table(spark, tables_dir, "prop_board"), "points")


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_points(spark, tables_dir).score(read_table(spark, tables_dir, "prop_board"))


def attach_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points lines with their player's next-game features."""
    fitted = fit_points(spark, tables_dir)
    lines = select_market(read_table(spark, tables_dir, "prop_board"), "points")
    return fitted.project(lines).drop("projected_mean")


def poisson_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each points line's projected mean: the player's rate or the league mean."""
    fitted = fit_points(spark, tables_dir)
    lines = select_market(read_table(spark, tables_dir, "prop_board"), "points")
    return fitted.project(lines).select("prop_id", "player_id", "projected_mean")


def outcome_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).select(
        "prop_id", "line", "projected_mean", "prob_under", "prob_push", "prob_over"
    )


def edge_to_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).select("prop_id", "line", "projected_mean", "edge_to_line")


def expected_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).select("prop_id", "prob_under", "prob_over", "ev_over", "ev_under")


def rank_by_edge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points lines numbered by signed edge, largest first."""
    return rank_by_edge(_scored(spark, tables_dir).select("prop_id", "edge_to_line")).select(
        "edge_rank", "prop_id", "edge_to_line"
    )


def league_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row count, non-null target count and the league mean."""
    fitted = fit_points(spark, tables_dir)
    fitted.unpersist()
    return spark.createDataFrame(
        [(fitted.training_rows, fitted.value_rows, float(fitted.league_mean))],
        "training_rows bigint, points_rows bigint, league_mean double",
    )


def model_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder where a model's versions lie, the same in every session."""
    return stable_work_dir(spark, "models", dataset_key(tables_dir), name)


def fit_poisson_model_to(spark: SparkSession, tables_dir: str, store_dir: str,
                         settings: PropModel = POINTS) -> DataFrame:
    """Fit the rate table and write it (league mean on every row) to ``store_dir``."""
    fitted = fit_points(spark, tables_dir, settings)
    path = write_version(fitted.rates(), store_dir)
    fitted.unpersist()
    return spark.read.parquet(path)


def fit_poisson_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the points rate table; returns the stored table."""
    return fit_poisson_model_to(spark, tables_dir, model_store(spark, tables_dir, "poisson_points"))


def score_board_from_store(spark: SparkSession, tables_dir: str, store_dir: str,
                           settings: PropModel = POINTS) -> DataFrame:
    """Price the board with a stored rate table; fails if none is stored."""
    rates = read_latest(spark, store_dir)
    logs = read_table(spark, tables_dir, "game_logs")
    fitted = fitted_from_rates(logs, rates, settings)
    return fitted.score_ranked(read_table(spark, tables_dir, "prop_board"))


def score_board_from_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price the board with the model that ``fit_poisson_model`` stored last; never trains."""
    return score_board_from_store(spark, tables_dir, model_store(spark, tables_dir, "poisson_points"))


def score_props_clean_poisson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points board priced after deduplicating the box-score feed."""
    logs = clean_game_logs(read_table(spark, tables_dir, "game_logs"), with_count=False)
    fitted = PropScorer(POINTS).fit(logs)
    return fitted.score_ranked(read_table(spark, tables_dir, "prop_board"))


def score_all_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Poisson model per box-score stat, each pricing its own market."""
    from edgeboard.operators.settlement import STAT_MARKETS
    from edgeboard.plans.markets import score_markets

    stats = {m: F.col(m) for m in STAT_MARKETS}
    return score_markets(read_table(spark, tables_dir, "game_logs"), read_table(spark, tables_dir, "prop_board"), stats)


def score_combined_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points-plus-rebounds-plus-assists market, modelled on the combined stat."""
    from edgeboard.operators.settlement import COMBINED_MARKET
    from edgeboard.plans.markets import score_markets

    pra = F.col("points") + F.col("rebounds") + F.col("assists")
    return score_markets(read_table(spark, tables_dir, "game_logs"), read_table(spark, tables_dir, "prop_board"),
                         {COMBINED_MARKET: pra}, require_rows=True)
