"""Gradient-boosted regression trees as the projection backend.

Training rows are the leakage-safe training features after the warm-up with
every engineered feature and the target present; the trees see only those
engineered features, unless others are listed. At scoring a missing feature reads
as 0, so players without logs share the prediction of the all-zero row.
Predictions are floored at 0.

Projections are made once per player. If the board supplies a listed feature, such
as expected minutes, they are made per line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeboard.operators.board import attach_features
from edgeboard.operators.boosting import TreeModel, fit_boosted_trees
from edgeboard.operators.form import feature_names, player_form, training_features
from edgeboard.plans.form_jobs import complete_case_filter, zero_imputed
from edgeboard.plans.scoring import FittedPoisson
from edgeboard.settings import PropModel
from edgeboard.sources.store import read_latest


def tree_features(settings: PropModel) -> list[str]:
    if settings.fit.features:
        return list(settings.fit.features)
    return feature_names(settings.stat, settings.form.windows)


def training_rows(game_logs: DataFrame, settings: PropModel) -> DataFrame:
    names = tree_features(settings)
    feats = training_features(
        game_logs, settings.stat, settings.form.windows, settings.form.tie_break, carried=tuple(names))
    absent = [c for c in names if c not in feats.columns]
    if absent:
        raise ValueError(f"training rows have no column for the listed features {', '.join(absent)}")
    rows = complete_case_filter(feats, settings.stat, names, settings.warm_up_games)
    return rows.select(
        F.col(settings.stat).cast("double").alias(settings.stat),
        *[F.col(c).cast("double").alias(c) for c in names],
    )


def fit_tree_model(rows: DataFrame, settings: PropModel) -> TreeModel:
    """Fit the trees; fails when no complete training row remains."""
    return fit_boosted_trees(rows, settings.stat, tree_features(settings), settings.fit)


def predict_floor0(model: TreeModel, frame: DataFrame) -> DataFrame:
    """Adds ``prediction`` floored at 0."""
    projected = model.prediction(*[F.col(c).cast("double") for c in model.features])
    return frame.withColumn("prediction", F.greatest(projected, F.lit(0.0)))


def _or_zero(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(value.isNull() | F.isnan(value), 0.0).otherwise(value)


@dataclass
class FittedTrees(FittedPoisson):
    """Tree projections on the same per-player card as the Poisson backend."""

    model: TreeModel | None = None

    def project(self, lines: DataFrame) -> DataFrame:
        """Lines with features and ``projected_mean``, per line where the board supplies a listed feature.

        The board's column is used where both it and the player's form have one.
        """
        names = self.model.features
        form = self.features()
        absent = [c for c in names if c not in {*lines.columns, *form.columns}]
        if absent:
            raise ValueError(f"neither the board nor the players' form has the listed features {', '.join(absent)}")
        if not any(c in lines.columns for c in names):
            return super().project(lines)
        attached = attach_features(lines, form, self.players)
        projected = self.model.prediction(*[_or_zero(c) for c in names])
        return attached.withColumn("projected_mean", F.greatest(projected, F.lit(0.0)))

    def rates(self) -> DataFrame:
        raise TypeError("a tree model has no rate table")


def trees_card(game_logs: DataFrame, model: TreeModel, settings: PropModel) -> tuple[DataFrame, float, int]:
    names = model.features
    form = player_form(game_logs, settings.stat, settings.form.windows, None, settings.form.tie_break)
    form = form.persist(StorageLevel.MEMORY_AND_DISK)
    if not set(names) <= set(form.columns):
        # The board has to supply the rest, so there is no projection per player.
        card = form.withColumns({"_rate": F.lit(None).cast("double"), "_games": F.lit(None).cast("long"), "_sum": F.lit(None).cast("long")}).persist(StorageLevel.MEMORY_AND_DISK)
        players = card.count()
        form.unpersist()
        return card, 0.0, players
    preds = predict_floor0(model, zero_imputed(form, names)).select("player_id", F.col("prediction").alias("_rate"))
    card = form.join(preds, "player_id", "left").withColumn("_games", F.lit(None).cast("long")).withColumn(
        "_sum", F.lit(None).cast("long")).persist(StorageLevel.MEMORY_AND_DISK)
    players = card.count()
    form.unpersist()
    fallback = max(0.0, float(model.predict(np.zeros((1, len(names))))[0]))
    return card, fallback, players


def fitted_trees(game_logs: DataFrame, model: TreeModel, settings: PropModel) -> FittedTrees:
    card, fallback, players = trees_card(game_logs, model, settings)
    return FittedTrees(settings, card, players, fallback, -1, -1, None, model)


def fit_trees(game_logs: DataFrame, settings: PropModel) -> FittedTrees:
    model = fit_tree_model(training_rows(game_logs, settings), settings)
    return fitted_trees(game_logs, model, settings)


def load_trees(spark: SparkSession, store_dir: str) -> TreeModel:
    """The newest trees of a store; fails when it holds none."""
    return TreeModel.from_table(read_latest(spark, store_dir))
