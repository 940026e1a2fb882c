"""Input tables and their column contracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

# Columns the form features need from the box scores (besides the target),
# and the columns a board needs to be priced.
REQUIRED_LOG_COLUMNS = ("game_date", "player_id", "player_name", "team", "opponent", "minutes")
REQUIRED_BOARD_COLUMNS = ("player_id", "market", "line")

GAME_LOG_SCHEMA = (
    "log_id bigint, game_id bigint, game_date string, season int, player_id bigint, "
    "player_name string, team string, opponent string, home boolean, starter boolean, "
    "minutes bigint, points bigint, rebounds bigint, assists bigint, threes_made bigint, "
    "steals bigint, blocks bigint, turnovers bigint, fouls bigint, ingested_at timestamp"
)
PROP_BOARD_SCHEMA = (
    "prop_id bigint, posted_at timestamp, sportsbook string, game_id bigint, slate_date date, "
    "start_time timestamp, player_id bigint, player_name string, team string, opponent string, "
    "market string, line double, over_odds bigint, under_odds bigint, is_alternate boolean"
)
LINE_MOVE_SCHEMA = (
    "move_id bigint, prop_id bigint, sportsbook string, moved_at timestamp, "
    "received_at timestamp, status string, line double, over_odds bigint, under_odds bigint"
)
SCHEMAS = {"game_logs": GAME_LOG_SCHEMA, "prop_board": PROP_BOARD_SCHEMA, "line_moves": LINE_MOVE_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def check_contract(frame: DataFrame, needed: Iterable[str], table: str) -> DataFrame:
    """Fail before any work if ``frame`` can't serve as ``table``.

    Every column of ``needed`` must exist, and one that the declared schema
    holds as a number must be numeric, ids excepted: they are only compared.
    The error lists all faults together.
    """
    declared = dict(c.split() for c in SCHEMAS[table].split(", "))
    numeric = {f.name: isinstance(f.dataType, NumericType) for f in frame.schema}
    faults = []
    for name in sorted(set(needed)):
        if name not in numeric:
            faults.append(f"no {name}")
        elif declared.get(name) in ("int", "bigint", "double") and not name.endswith("_id") and not numeric[name]:
            faults.append(f"{name} is not a number")
    if faults:
        raise ValueError(f"{table} can't be used: " + ", ".join(faults))
    return frame
