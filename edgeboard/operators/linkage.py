"""Linking a sportsbook's player names to box-score players.

Names are reduced to keys and the players of each key are counted before
anything is joined, so a name that many rows or players share is one row on
either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.functions.text import name_key

# A key that is an initial and a surname, and one with a first name to abbreviate.
_INITIAL = "^[a-z] (.+)$"
_FULL = "^([a-z])[a-z]* (.+)$"


def _short(key: str):
    """Initial and surname of a key with at least two words, else null."""
    parts = F.regexp_extract(key, _FULL, 1), F.regexp_extract(key, _FULL, 2)
    return F.when(F.col(key).rlike(_FULL), F.concat_ws(" ", *parts))


def link_names(board: DataFrame, game_logs: DataFrame) -> DataFrame:
    """``board_name, lines, candidates, player_id`` for each player name on the board.

    Candidates are the players with any spelling of the same key (see
    ``name_key_text``); if there are none, a name of an initial and a surname
    finds the players it can stand for. ``player_id`` is set if there is exactly
    one. The board's own ids are not used. A name without letters, and a null
    name, finds nobody.
    """
    names = board.groupBy(F.col("player_name").alias("board_name")).agg(F.count_distinct("prop_id").alias("lines"))
    keyed = names.withColumn("key", name_key("board_name"))
    spelled = game_logs.select("player_id", "player_name").distinct().select("player_id", name_key("player_name").alias("key"))
    players = spelled.where("key != ''").distinct().withColumn("short", _short("key"))

    def found(by: str, prefix: str) -> DataFrame:
        people = players.where(F.col(by).isNotNull()).groupBy(F.col(by).alias(f"_{by}"))
        return people.agg(F.count_distinct("player_id").alias(f"{prefix}_players"), F.min("player_id").alias(f"{prefix}_id"))

    same, shortened = found("key", "same"), found("short", "short")
    initial = F.when(F.col("key").rlike(_INITIAL), F.col("key"))
    joined = keyed.join(same, keyed["key"] == same["_key"], "left").join(shortened, initial == shortened["_short"], "left")
    exact = F.col("same_players").isNotNull()
    candidates = F.coalesce("same_players", "short_players", F.lit(0).cast("long"))
    return joined.select(
        "board_name", "lines", candidates.alias("candidates"),
        F.when(candidates == 1, F.when(exact, F.col("same_id")).otherwise(F.col("short_id"))).alias("player_id"),
    )


def with_linked_players(board: DataFrame, game_logs: DataFrame) -> DataFrame:
    """``board`` with ``player_id`` set by name, ready to be scored; null where no single player is found."""
    links = link_names(board, game_logs).select(F.col("board_name").alias("_name"), F.col("player_id").alias("_linked"))
    joined = board.drop("player_id").join(links, F.col("player_name").eqNullSafe(F.col("_name")), "left")
    return joined.withColumn("player_id", F.col("_linked")).drop("_name", "_linked")
