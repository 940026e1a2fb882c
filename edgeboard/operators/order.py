"""Game order within a player, the order every leakage-safe feature depends on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeboard.functions.dates import with_parsed_game_date
from edgeboard.operators.ranking import rank_rows

# Tie-breakers after the date, used when the feed carries them.
DEFAULT_TIE_BREAK = ("game_id", "log_id")


def tie_break_columns(frame: DataFrame, tie_break: tuple[str, ...] | None) -> tuple[str, ...]:
    if tie_break is not None:
        return tuple(tie_break)
    return tuple(c for c in DEFAULT_TIE_BREAK if c in frame.columns)


def game_order_names(frame: DataFrame, tie_break: tuple[str, ...] | None = None) -> list[str]:
    """The columns of game order: the date, then the tie-breakers."""
    return ["game_date", *tie_break_columns(frame, tie_break)]


def game_order(frame: DataFrame, tie_break: tuple[str, ...] | None = None) -> list[Column]:
    """Oldest first: date ascending with null dates first, then the tie-breakers."""
    return [F.col(c).asc_nulls_first() for c in game_order_names(frame, tie_break)]


def reverse_game_order(frame: DataFrame, tie_break: tuple[str, ...] | None = None) -> list[Column]:
    """Latest first: the exact reverse of :func:`game_order`."""
    return [F.col(c).desc_nulls_last() for c in game_order_names(frame, tie_break)]


def chronological_order(game_logs: DataFrame, tie_break: tuple[str, ...] | None = None) -> DataFrame:
    """Every log row with ``seq``: 1 for the player's first game, counting up.

    Repeats and corrections stay separate games; exact repeats are adjacent.
    A long history is numbered by several tasks.
    """
    logs = with_parsed_game_date(game_logs)
    return rank_rows(logs, game_order(logs, tie_break), "seq", within=("player_id",))
