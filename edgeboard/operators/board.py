"""Board operators: market selection and attaching per-player features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.sources.tables import REQUIRED_BOARD_COLUMNS, check_contract

# Per-player tables up to this many rows (about 150 bytes each, so ~30 MB) are
# broadcast to the board; larger ones are joined by shuffle, where adaptive
# execution splits the partitions of hot players.
BROADCAST_MAX_ROWS = 200_000


def market_lines(board: DataFrame, market: str) -> DataFrame:
    """Board rows whose ``market`` equals ``market`` exactly (labels, case kept)."""
    check_contract(board, REQUIRED_BOARD_COLUMNS, "prop_board")
    return board.where(F.col("market") == F.lit(market))


def require_market(lines: DataFrame, market: str) -> DataFrame:
    """Fail when the board offers no line of the market (one cheap action)."""
    if lines.isEmpty():
        raise ValueError(f"no line on the board is labelled '{market}'; labels are matched exactly, case included")
    return lines


def market_filter(board: DataFrame, market: str) -> DataFrame:
    return require_market(market_lines(board, market), market)


def hist_names(board: DataFrame, features: DataFrame) -> dict[str, str]:
    """Feature columns renamed with ``_hist`` where the board already has the name."""
    taken = {c.lower() for c in board.columns}
    return {c: (f"{c}_hist" if c.lower() in taken else c) for c in features.columns if c != "player_id"}


def join_players(
    board: DataFrame,
    per_player: DataFrame,
    per_player_rows: int | None,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left join of board rows to a one-row-per-player table on ``player_id``.

    The per-player side is broadcast only when its counted size is within
    bounds; otherwise both sides shuffle on ``player_id``.
    """
    limit = BROADCAST_MAX_ROWS if max_broadcast_rows is None else max_broadcast_rows
    small = per_player_rows is not None and per_player_rows <= limit
    right = F.broadcast(per_player) if small else per_player
    return board.join(right, on="player_id", how="left")


def attach_features(
    board: DataFrame,
    features: DataFrame,
    features_rows: int | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """Board columns unchanged, then the player's features (``_hist`` on a clash).

    Lines of players without logs get nulls; players are matched on
    ``player_id`` only. ``extra`` names private columns of ``features`` to carry
    along after the feature columns.
    """
    check_contract(board, REQUIRED_BOARD_COLUMNS, "prop_board")
    extra = extra or []
    renames = hist_names(board, features.drop(*extra))
    right = features.select("player_id", *[F.col(c).alias(n) for c, n in renames.items()], *extra)
    joined = join_players(board, right, features_rows)
    return joined.select(*[F.col(c) for c in board.columns], *renames.values(), *extra)
