"""Feed hygiene: deduplicating deliveries and checking the board's contract.

Each reduction is an aggregate keyed on the natural key with ``max_by`` or
``any_value``, so Spark combines map-side before the shuffle and a hot key
(one player with many rows) never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.functions.dates import parse_game_date, with_parsed_game_date
from edgeboard.sources.tables import REQUIRED_BOARD_COLUMNS, check_contract

LOG_KEY = ("player_id", "game_id")


def latest_delivery(rows: DataFrame, key: tuple[str, ...] = LOG_KEY, with_count: bool = True) -> DataFrame:
    """One row per key: the latest ``ingested_at``, ties to the largest ``log_id``."""
    cols = rows.columns
    aggs = [F.max_by(F.struct(*cols), F.struct("ingested_at", "log_id")).alias("_row")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    out = rows.groupBy(*key).agg(*aggs)
    return out.select(*[F.col(f"_row.{c}").alias(c) for c in cols], *(["deliveries"] if with_count else []))


def clean_game_logs(game_logs: DataFrame, with_count: bool = True) -> DataFrame:
    """One row per player-game, latest delivery winning, with parsed game dates.

    Text is kept exactly as delivered; ``deliveries`` counts the pair's input
    rows, exact repeats included.
    """
    return latest_delivery(with_parsed_game_date(game_logs), LOG_KEY, with_count)


def unparsed_game_dates(game_logs: DataFrame) -> DataFrame:
    """Log rows whose ``game_date`` text is missing or does not parse."""
    return game_logs.where(parse_game_date(F.col("game_date")).isNull()).select(
        "log_id", "player_id", "game_id", F.col("game_date").alias("game_date_text")
    )


def merge_latest(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert arrivals into a clean table: a later delivery replaces the stored row.

    Taking the latest of both sides is idempotent, so repeating a merge or
    rerunning one that stopped part-way gives the same table.
    """
    fresh = clean_game_logs(arrivals, with_count=False).select(*stored.columns)
    return latest_delivery(stored.unionByName(fresh), LOG_KEY, with_count=False)


def distinct_props(board: DataFrame) -> DataFrame:
    """One row per ``prop_id`` (repeated deliveries are equal in every column).

    Columns that later steps don't use are never read. Filter the board before
    this step: a filter can't pass through the aggregate to the scan.
    """
    others = [c for c in board.columns if c != "prop_id"]
    out = board.groupBy("prop_id").agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("deliveries"))
    return out.select(*board.columns, "deliveries")


def board_problems(board: DataFrame) -> DataFrame:
    """``(prop_id, problem, rows)`` for each scoring rule a prop breaks."""
    check_contract(board, REQUIRED_BOARD_COLUMNS, "prop_board")
    line = F.col("line").cast("double")
    not_finite = line.isNull() | F.isnan(line) | (line == float("inf")) | (line == float("-inf"))
    zero = F.lit(False)
    for side in ("over_odds", "under_odds"):
        if side in board.columns:
            zero = zero | F.coalesce(F.col(side) == 0, F.lit(False))
    per_prop = board.groupBy("prop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(not_finite).alias("_not_finite"),
        F.max(F.coalesce(line < 0, F.lit(False))).alias("_negative"),
        F.max(zero).alias("_zero"),
    )
    problems = F.array(
        F.when(F.col("_not_finite"), F.lit("line_not_finite")),
        F.when(F.col("_negative"), F.lit("negative_line")),
        F.when(F.col("_zero"), F.lit("zero_odds")),
        F.when(F.col("rows") > 1, F.lit("repeated_prop_id")),
    )
    flagged = per_prop.select("prop_id", "rows", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    return flagged.select("prop_id", "problem", "rows")

