"""Form-feature jobs over a folder of tables, for the points model.

Each job takes ``(spark, tables_dir)``. Row-level features come from
:func:`training_features` (one shuffle on ``player_id`` and a sort in game
order); per-player rows from :func:`player_form` (the same shuffle, then an
aggregate that reuses its partitioning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from edgeboard.functions.dates import parse_game_date as parse_date_text
from edgeboard.operators.form import feature_names, numeric_feature_columns, player_form
from edgeboard.operators.form import training_features as build_training
from edgeboard.operators.order import chronological_order as order_rows
from edgeboard.operators.pricing import with_poisson_cdf
from edgeboard.session import dataset_key, new_work_dir
from edgeboard.sources.store import write_table
from edgeboard.sources.tables import read_table

TARGET = "points"
WINDOWS = (3, 5, 10)
MIN_HISTORY = 3
FEATURES = feature_names(TARGET, WINDOWS)


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_logs")


def _features(spark: SparkSession, tables_dir: str, carried: tuple[str, ...] | None = None) -> DataFrame:
    return build_training(_logs(spark, tables_dir), TARGET, WINDOWS, carried=carried)


def parse_game_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row's date text and its parsed date (null when it does not parse)."""
    logs = _logs(spark, tables_dir)
    return logs.select(
        "log_id",
        F.col("game_date").alias("game_date_text"),
        parse_date_text(F.col("game_date")).alias("game_date"),
    )


def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's rows numbered in game order."""
    logs = _logs(spark, tables_dir).select("player_id", "log_id", "game_id", "game_date")
    return order_rows(logs).select("player_id", "seq", "log_id", "game_id", "game_date")


def _row_features(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    return _features(spark, tables_dir, carried=()).select("player_id", "seq", "log_id", *cols)


def games_played_entering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_features(spark, tables_dir, ["games_played_entering"])


def previous_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_features(spark, tables_dir, ["minutes_prev", "points_prev"])


def expanding_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_features(spark, tables_dir, ["minutes_player_avg", "points_player_avg"])


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"{x}_roll{w}" for w in WINDOWS for x in (TARGET, "minutes")]
    return _row_features(spark, tables_dir, cols)


def min_history_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows: games after the player's first three."""
    rows = _row_features(spark, tables_dir, ["games_played_entering"])
    return rows.where(F.col("games_played_entering") >= MIN_HISTORY)


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the leakage-safe training table and write it; returns the written table."""
    path = new_work_dir(spark, "tables", dataset_key(tables_dir), "training_features")
    return write_table(_features(spark, tables_dir), path)


def _form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_form(_logs(spark, tables_dir), TARGET, WINDOWS)


def latest_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _form(spark, tables_dir).select(
        "player_id", "player_name", "team", "opponent_prev", "last_game_date", "minutes_prev", "points_prev"
    )


def career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _form(spark, tables_dir).select(
        "player_id", "games_played_entering", "minutes_player_avg", "points_player_avg"
    )


def trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"{x}_roll{w}" for w in WINDOWS for x in (TARGET, "minutes")]
    return _form(spark, tables_dir).select("player_id", *cols)


def next_game_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the per-player next-game feature table and write it."""
    path = new_work_dir(spark, "tables", dataset_key(tables_dir), "next_game_features")
    return write_table(_form(spark, tables_dir), path)


def poisson_cdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(X <= actual points) under the player's pre-game mean, for each past game."""
    rows = _row_features(spark, tables_dir, ["points", "points_player_avg"])
    rows = rows.where(F.col("points").isNotNull() & F.col("points_player_avg").isNotNull())
    return with_poisson_cdf(rows, "points", "points_player_avg", "cdf")


def numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns a tree model would infer as numeric features, in schema order."""
    logs = _logs(spark, tables_dir)
    # The answer lies in the schema, so no row has to be built.
    frame = build_training(logs.limit(0), TARGET, WINDOWS).drop("seq")
    ordered = frame.select(*[c for c in logs.columns if c in frame.columns], *FEATURES)
    picked = numeric_feature_columns(ordered, TARGET)
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(picked)], "position int, column_name string"
    )


def complete_case_filter(features: DataFrame, target: str, names: list[str], min_history: int) -> DataFrame:
    """Rows past the warm-up with the target and every feature present (NaN counts as missing)."""
    cond = F.col("games_played_entering") >= min_history
    for c in [target, *names]:
        col = F.col(c)
        missing = col.isNull()
        if isinstance(features.schema[c].dataType, (FloatType, DoubleType)):
            missing = missing | F.isnan(col)
        cond = cond & ~missing
    return features.where(cond)


def complete_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows usable by the tree model; fails when none remain."""
    rows = complete_case_filter(_features(spark, tables_dir, carried=()), TARGET, FEATURES, MIN_HISTORY)
    rows = rows.select("player_id", "seq", "log_id", TARGET)
    if rows.isEmpty():
        raise ValueError("no complete training rows")
    return rows


def zero_imputed(frame: DataFrame, names: list[str]) -> DataFrame:
    """Features as doubles with null and NaN read as 0 (a copy for model input)."""
    return frame.select(
        "player_id",
        *[F.when(F.isnan(F.col(c).cast("double")), 0.0).otherwise(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c)
          for c in names],
    )


def zero_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_imputed(_form(spark, tables_dir), FEATURES)
