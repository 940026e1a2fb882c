"""How much each team concedes, measured against what its opponents' players usually score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeboard.operators.form import training_totals_by


def team_key(team: Column) -> Column:
    return F.upper(F.trim(team))


def conceded_factors(logs: DataFrame, rates: DataFrame, league_mean: float, stat: str = "points",
                     warm_up_games: int = 3, prior_games: float = 6.0) -> DataFrame:
    """``_team, opponent_factor``: what was scored against a team over what its opponents' rates promised.

    ``rates`` holds ``player_id`` and ``poisson_mean``. Both sums are pulled
    towards each other by ``prior_games`` average games, so a team with few games
    stays near 1, and a team whose opponents score their rates is at 1.
    """
    named = logs.withColumn("_team", team_key(F.col("opponent")))
    # Per player and team first, so that no row of the logs meets the rates.
    met = training_totals_by(named, [stat], warm_up_games, by=("_team",)).where(F.col(f"n_{stat}") > 0)
    teams = met.join(rates.select("player_id", "poisson_mean"), "player_id").groupBy("_team").agg(
        F.sum(f"sum_{stat}").alias("scored"), F.sum(F.col(f"n_{stat}") * F.col("poisson_mean")).alias("expected"))
    prior = F.lit(float(prior_games * league_mean))
    factor = (F.col("scored") + prior) / (F.col("expected") + prior) if league_mean else F.lit(1.0)
    return teams.where("_team is not null").select("_team", factor.alias("opponent_factor"))
