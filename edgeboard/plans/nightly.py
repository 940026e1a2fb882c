"""The nightly run: a priced sheet for each coming slate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeboard.operators.cleaning import clean_game_logs
from edgeboard.operators.prices import current_prices
from edgeboard.operators.pricing import with_odds_columns, with_outcome_probabilities
from edgeboard.operators.settlement import COMBINED_MARKET, STAT_MARKETS
from edgeboard.plans.markets import project_markets
from edgeboard.plans.scoring import rank_by_edge
from edgeboard.session import dataset_key, new_work_dir, stable_work_dir
from edgeboard.sources.store import latest_version, write_table, write_version
from edgeboard.sources.tables import read_table

# The first slate without box scores: everything before it has been played.
RUN_DAY = date(2025, 9, 16)

SHEET_SCHEMA = (
    "slate_date date, market string, sheet_rank bigint, prop_id bigint, player_id bigint, sportsbook string, line double, "
    "over_odds bigint, under_odds bigint, projected_mean double, prob_under double, prob_push double, prob_over double, "
    "edge_to_line double, ev_over double, ev_under double"
)
SHEET_COLUMNS = [c.split()[0] for c in SHEET_SCHEMA.split(", ")]


def modelled_stats() -> dict[str, Column]:
    """The box-score value behind each market that has a model."""
    return {m: F.col(m) for m in STAT_MARKETS} | {COMBINED_MARKET: F.col("points") + F.col("rebounds") + F.col("assists")}


def open_lines(board: DataFrame, moves: DataFrame, run_day: date) -> DataFrame:
    """Open lines of modelled markets on slates from ``run_day`` on, at live prices, with what keeps them from being priced.

    ``reason`` is null for a line that can be priced.
    """
    coming = board.where((F.col("slate_date") >= F.lit(run_day)) & F.col("market").isin(*modelled_stats()))
    live = current_prices(coming, moves).where("status = 'open'")
    finite = F.col("line").isNotNull() & ~F.isnan("line") & (F.abs("line") < float("inf"))
    zero = (F.coalesce("over_odds", F.lit(1)) == 0) | (F.coalesce("under_odds", F.lit(1)) == 0)
    reason = F.concat_ws(", ", F.when(~finite, "line_not_finite"), F.when(zero, "zero_odds"))
    return live.select(
        "prop_id", "slate_date", "market", "player_id", "sportsbook", "line", "over_odds", "under_odds",
        F.nullif(reason, F.lit("")).alias("reason"),
    )


def write_slate_sheets(spark: SparkSession, tables_dir: str, store_dir: str, run_day: date = RUN_DAY) -> DataFrame:
    """Price the coming slates and write their sheets and the lines set aside.

    ``store_dir`` gets a new version of ``sheets``, with a folder per slate date, and
    of ``set_aside``. Readers see the newest complete version of a run day, so a
    rerun replaces its sheets as a whole and one that stops part-way changes
    nothing. Returns the sheets.
    """
    lines = write_table(
        open_lines(read_table(spark, tables_dir, "prop_board"), read_table(spark, tables_dir, "line_moves"), run_day),
        new_work_dir(spark, "open_lines"),
    )
    write_version(lines.where("reason is not null"), _folder(store_dir, "set_aside", run_day))
    logs = clean_game_logs(read_table(spark, tables_dir, "game_logs"), with_count=False)
    projected = project_markets(logs, lines.where("reason is null").drop("reason"), modelled_stats())
    ranked = rank_by_edge(projected, "sheet_rank", within=("slate_date", "market"))
    priced = with_odds_columns(with_outcome_probabilities(ranked))
    write_version(priced.select(*SHEET_COLUMNS), _folder(store_dir, "sheets", run_day), partition_by=("slate_date",))
    return read_sheets(spark, store_dir, run_day)


def _folder(store_dir: str, kind: str, run_day: date) -> str:
    return f"{store_dir.rstrip('/')}/{kind}/run_day={run_day}"


def read_sheets(spark: SparkSession, store_dir: str, run_day: date = RUN_DAY) -> DataFrame:
    """The sheets that the last complete run for ``run_day`` wrote; fails if there is none."""
    path = latest_version(spark, _folder(store_dir, "sheets", run_day))
    if path is None:
        raise FileNotFoundError(f"no sheets of {run_day} in {store_dir}")
    return spark.read.schema(SHEET_SCHEMA).parquet(path).select(*SHEET_COLUMNS)


def read_set_aside(spark: SparkSession, store_dir: str, run_day: date = RUN_DAY) -> DataFrame:
    """The lines that the last run for ``run_day`` could not price, with the reason."""
    return spark.read.parquet(latest_version(spark, _folder(store_dir, "set_aside", run_day)))


def nightly_slate_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price every modelled market of the coming slates at live prices, one sheet per slate."""
    return write_slate_sheets(spark, tables_dir, stable_work_dir(spark, "nightly", dataset_key(tables_dir)))
