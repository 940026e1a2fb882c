"""Empirical-Bayes Poisson rates: each player's mean shrunk toward the league's.

``rate = (sum of the player's training values + k * mu) / (training games + k)``
where ``mu`` is the mean of the target over all training rows, weighted by
game. Training rows are a player's games after the first ``m``; a null value
counts as a game that adds 0 to the sum but is left out of ``mu``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TrainingTotals:
    players: int
    training_rows: int
    value_rows: int
    league_mean: float


def training_totals(form: DataFrame) -> TrainingTotals:
    """League totals from a :func:`player_form` table with training columns.

    One small aggregate over per-player rows; fails when there is nothing to
    fit on.
    """
    row = form.agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("train_games").alias("games"),
        F.sum("train_sum").alias("total"),
        F.sum("train_values").alias("values"),
    ).first()
    games = int(row["games"] or 0)
    if games == 0:
        raise ValueError("no training rows: every player has too few earlier games")
    values = int(row["values"] or 0)
    if values == 0 or row["total"] is None:
        raise ValueError("league mean is undefined: the target is null on every training row")
    mean = float(row["total"]) / values
    if mean != mean:
        raise ValueError("league mean is NaN")
    return TrainingTotals(int(row["players"]), games, values, mean)


def poisson_rates(form: DataFrame, league_mean: float, shrinkage_games: float, target: str = "points") -> DataFrame:
    """Per-player rate table: ``player_id, games, {target}_sum, poisson_mean, league_mean``."""
    k = float(shrinkage_games)
    mu = F.lit(float(league_mean))
    total = F.coalesce(F.col("train_sum"), F.lit(0).cast(form.schema["train_sum"].dataType))
    return form.where(F.col("train_games") > 0).select(
        "player_id",
        F.col("train_games").alias("games"),
        total.alias(f"{target}_sum"),
        ((total + F.lit(k) * mu) / (F.col("train_games") + F.lit(k))).alias("poisson_mean"),
        mu.alias("league_mean"),
    )
