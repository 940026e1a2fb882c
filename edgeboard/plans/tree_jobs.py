"""Tree-model jobs over a folder of tables: fit and store, project, score, evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeboard.operators.form import feature_names, training_features
from edgeboard.plans.form_jobs import complete_case_filter
from edgeboard.plans.scoring import PropScorer
from edgeboard.plans.scoring_jobs import model_store
from edgeboard.plans.trees import (
    fit_tree_model,
    fitted_trees,
    load_trees,
    predict_floor0,
    training_rows,
)
from edgeboard.settings import BoostedTrees, PropModel
from edgeboard.sources.store import write_version
from edgeboard.sources.tables import read_table

TREES = PropModel("points", fit=BoostedTrees())


def fit_boosted_model_to(spark: SparkSession, tables_dir: str, store_dir: str,
                         settings: PropModel = TREES) -> DataFrame:
    """Train the trees and store them as the next version in ``store_dir``.

    A version is a small table with one row per tree. Returns one row per
    feature in model order with the training-row count.
    """
    model = fit_tree_model(training_rows(read_table(spark, tables_dir, "game_logs"), settings), settings)
    write_version(model.table(spark), store_dir)
    return spark.createDataFrame(
        [(i + 1, n, model.training_rows) for i, n in enumerate(model.features)],
        "position int, feature string, training_rows bigint",
    )


def fit_boosted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_boosted_model_to(spark, tables_dir, model_store(spark, tables_dir, "trees_points"))


def boosted_projection(spark: SparkSession, tables_dir: str, settings: PropModel = TREES) -> DataFrame:
    """Train and store the trees, then project each player's next-game points."""
    store = model_store(spark, tables_dir, "trees_points")
    fit_boosted_model_to(spark, tables_dir, store, settings)
    fitted = fitted_trees(read_table(spark, tables_dir, "game_logs"), load_trees(spark, store), settings)
    return fitted.card.select("player_id", F.col("_rate").alias("projected_points"))


def score_props_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked, priced points board with tree projections."""
    fitted = PropScorer(TREES).fit(read_table(spark, tables_dir, "game_logs"))
    return fitted.score_ranked(read_table(spark, tables_dir, "prop_board"))


def score_board_from_trees(spark: SparkSession, tables_dir: str, store_dir: str,
                           settings: PropModel = TREES) -> DataFrame:
    """Price the board with a stored tree model; fails when none is stored."""
    model = load_trees(spark, store_dir)
    fitted = fitted_trees(read_table(spark, tables_dir, "game_logs"), model, settings)
    return fitted.score_ranked(read_table(spark, tables_dir, "prop_board"))


def score_board_from_saved_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price the board with the trees that ``fit_boosted_model`` stored last; never trains."""
    return score_board_from_trees(spark, tables_dir, model_store(spark, tables_dir, "trees_points"))


HOLDOUT_SEASON = 2025


def boosted_holdout_evaluation(spark: SparkSession, tables_dir: str, settings: PropModel = TREES) -> DataFrame:
    """Trees against the Poisson baseline on the held-out season: rows, RMSE, MAE."""
    logs = read_table(spark, tables_dir, "game_logs")
    names = feature_names("points", (3, 5, 10))
    feats = training_features(logs, "points", (3, 5, 10), carried=("season",))
    complete = complete_case_filter(feats, "points", names, 3).select(
        "player_id", "season", F.col("points").cast("double").alias("points"),
        *[F.col(c).cast("double").alias(c) for c in names]).persist()
    fit_rows = complete.where(F.col("season") < HOLDOUT_SEASON)
    test_rows = complete.where(F.col("season") == HOLDOUT_SEASON)

    model = fit_tree_model(fit_rows.select("points", *names), settings)
    boosted = predict_floor0(model, test_rows).select("points", F.col("prediction").alias("projection"))

    fitted = PropScorer(PropModel("points")).fit(logs.where(F.col("season") < HOLDOUT_SEASON))
    rates = fitted.card.select("player_id", "_rate")
    poisson = test_rows.join(rates, "player_id", "left").select(
        "points", F.coalesce(F.col("_rate"), F.lit(fitted.league_mean)).alias("projection"))

    def errors(frame: DataFrame, name: str) -> DataFrame:
        err = F.col("projection") - F.col("points")
        return frame.agg(
            F.lit(name).alias("model"), F.count(F.lit(1)).alias("rows"),
            F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"))

    result = errors(poisson, "poisson").unionByName(errors(boosted, "boosted"))
    return result
