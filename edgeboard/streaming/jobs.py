"""Streaming jobs over feed folders (Parquet files arriving in a folder).

Every job reads its feed with ``readStream``, keeps a checkpoint so a stop and
restart resumes where it left off, and writes to a sink that a restart can
replay without loss or double counting. ``available_now`` processes what has
arrived and stops; otherwise the query keeps running and is returned.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from edgeboard.functions.dates import with_parsed_game_date
from edgeboard.operators.cleaning import latest_delivery
from edgeboard.operators.settlement import settle
from edgeboard.plans.scoring import FittedPoisson
from edgeboard.operators.pricing import price_lines
from edgeboard.session import new_work_dir
from edgeboard.sources.tables import GAME_LOG_SCHEMA, LINE_MOVE_SCHEMA, PROP_BOARD_SCHEMA
from edgeboard.streaming.changelog import batch_writer, compact, read_changes, resolve_latest, resolve_latest_batch


def _source(spark: SparkSession, folder: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ---- clean game logs -------------------------------------------------------

LOG_KEY = ["player_id", "game_id"]
LOG_ORDER = ["ingested_at", "log_id"]


def stream_clean_game_logs(spark: SparkSession, feed: str, sink: str, checkpoint: str,
                           available_now: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Upsert the latest delivery per player-game from each micro-batch."""
    logs = _source(spark, feed, GAME_LOG_SCHEMA, max_files)

    def changes(batch: DataFrame, _: int) -> DataFrame:
        return latest_delivery(with_parsed_game_date(batch), tuple(LOG_KEY), with_count=False)

    return _run(logs.writeStream.foreachBatch(batch_writer(sink, changes)), checkpoint, available_now)


def read_clean_game_logs(spark: SparkSession, sink: str) -> DataFrame:
    """The clean player-game table: latest delivery per key over all batches."""
    changes = read_changes(spark, sink)
    if changes is None:
        raise FileNotFoundError(f"no committed batches in {sink}")
    return resolve_latest(changes, LOG_KEY, [F.col(c) for c in LOG_ORDER])


# ---- live prices -----------------------------------------------------------

def stream_latest_prices(spark: SparkSession, feed: str, sink: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Keep each line's latest move (by move time, never arrival) and its move count.

    Repeated moves are dropped by ``move_id`` in the state store; the
    per-line aggregate is updated in place, so a late move counts but never
    replaces a later one.
    """
    moves = _source(spark, feed, LINE_MOVE_SCHEMA, max_files).dropDuplicates(["move_id"])
    latest = moves.groupBy("prop_id").agg(
        F.max_by(F.struct("line", "over_odds", "under_odds", "status", "moved_at"),
                 F.struct("moved_at", "move_id")).alias("_last"),
        F.count(F.lit(1)).alias("moves"),
    )
    flat = latest.select(
        "prop_id", F.col("_last.line").alias("line"), F.col("_last.over_odds").alias("over_odds"),
        F.col("_last.under_odds").alias("under_odds"), F.col("_last.status").alias("status"),
        F.col("_last.moved_at").alias("last_moved_at"), "moves",
    )
    writer = flat.writeStream.outputMode("update").foreachBatch(batch_writer(sink, lambda b, _: b))
    return _run(writer, checkpoint, available_now)


def read_latest_prices(spark: SparkSession, sink: str) -> DataFrame:
    changes = read_changes(spark, sink)
    if changes is None:
        raise FileNotFoundError(f"no committed batches in {sink}")
    return resolve_latest_batch(changes, ["prop_id"])


def stream_moves_per_hour(spark: SparkSession, feed: str, sink: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Moves and suspensions per book in clock hours of move time, late moves included."""
    moves = _source(spark, feed, LINE_MOVE_SCHEMA, max_files).dropDuplicates(["move_id"])
    counts = moves.groupBy("sportsbook", F.window("moved_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.count(F.when(F.col("status") == "suspended", F.lit(1))).alias("suspensions"),
    ).select("sportsbook", F.col("w.start").alias("window_start"), "moves", "suspensions")
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink, lambda b, _: b))
    return _run(writer, checkpoint, available_now)


def read_moves_per_hour(spark: SparkSession, sink: str) -> DataFrame:
    changes = read_changes(spark, sink)
    if changes is None:
        raise FileNotFoundError(f"no committed batches in {sink}")
    return resolve_latest_batch(changes, ["sportsbook", "window_start"])


# ---- settlement ------------------------------------------------------------

SETTLEMENT_COLUMNS = ["prop_id", "market", "player_id", "game_id", "line", "actual", "result",
                      "profit_over", "profit_under"]


def stream_settle_props(spark: SparkSession, board: DataFrame, feed: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Settle lines as box scores arrive; a later delivery's settlement replaces earlier ones."""
    logs = _source(spark, feed, GAME_LOG_SCHEMA, max_files)

    def changes(batch: DataFrame, _: int) -> DataFrame:
        latest = latest_delivery(batch, tuple(LOG_KEY), with_count=False)
        settled = settle(board, latest).drop("slate_date")
        tags = latest.select(*LOG_KEY, F.col("ingested_at").alias("_ingested"), F.col("log_id").alias("_log"))
        return settled.join(tags, LOG_KEY, "inner")

    return _run(logs.writeStream.foreachBatch(batch_writer(sink, changes)), checkpoint, available_now)


def _winning_settlements(changes: DataFrame) -> DataFrame:
    winner = changes.groupBy(*LOG_KEY).agg(F.max(F.struct("_ingested", "_log", "_batch")).alias("_w"))
    rows = changes.join(winner, LOG_KEY).where(
        (F.col("_ingested") == F.col("_w._ingested")) & (F.col("_log") == F.col("_w._log"))
        & (F.col("_batch") == F.col("_w._batch"))
    )
    return rows.select(*changes.columns)


def read_settlements(spark: SparkSession, sink: str) -> DataFrame:
    """Settlements of each player-game's latest delivery, board repeats kept."""
    changes = read_changes(spark, sink)
    if changes is None:
        raise FileNotFoundError(f"no committed batches in {sink}")
    return _winning_settlements(changes).select(*SETTLEMENT_COLUMNS)


# Compaction of each sink: the rows its reader keeps, in change-log form.
def compact_clean_game_logs(spark: SparkSession, sink: str) -> str | None:
    return compact(spark, sink, lambda c: resolve_latest(c, LOG_KEY, [F.col(x) for x in LOG_ORDER], keep_batch=True))


def compact_settlements(spark: SparkSession, sink: str) -> str | None:
    return compact(spark, sink, _winning_settlements)


def compact_latest_batch(spark: SparkSession, sink: str, key: list[str]) -> str | None:
    """For the latest-prices, hourly-moves and next-game sinks (latest batch per key)."""
    return compact(spark, sink, lambda c: resolve_latest_batch(c, key, keep_batch=True))


# ---- scoring ---------------------------------------------------------------

def stream_score_props(spark: SparkSession, fitted: FittedPoisson, feed: str, sink: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Price board lines as they arrive against a model fitted once.

    Scoring is stateless per row, so the exactly-once Parquet file sink is
    enough: a restart neither loses nor repeats rows.
    """
    board = _source(spark, feed, PROP_BOARD_SCHEMA, max_files)
    lines = board.where(F.col("market") == fitted.settings.label)
    scored = price_lines(fitted.project(lines))
    writer = scored.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


# ---- next-game features ----------------------------------------------------

NEXT_GAME_SCHEMA = (
    "player_id bigint, player_name string, team string, opponent_prev string, last_game_date date, "
    "games_played_entering bigint, minutes_prev bigint, points_prev bigint, minutes_player_avg double, "
    "points_player_avg double, points_roll3 double, minutes_roll3 double, points_roll5 double, "
    "minutes_roll5 double, points_roll10 double, minutes_roll10 double"
)
_STATE_SCHEMA = "games long, minutes_sum long, minutes_n long, points_sum long, points_n long, recent string"
WINDOWS = (3, 5, 10)
_NULL_DAY = -(10 ** 9)


def _order_key(row: dict) -> tuple:
    day = row["game_day"]
    return (_NULL_DAY if day is None else day, row["game_id"] or 0, row["log_id"] or 0)


def _value(v):
    return None if v is None or (isinstance(v, float) and v != v) else int(v)


def _player_update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Fold new box scores into a player's bounded state and emit their feature row.

    The state holds running counts and sums plus the ``max(WINDOWS)`` latest
    rows in game order, which is all the next-game features need however late
    a row arrives. Box scores and features travel as one JSON column each, as
    every column costs time for every player.
    """
    if state.exists:
        games, m_sum, m_n, p_sum, p_n, recent_json = state.get
        recent = json.loads(recent_json)
    else:
        games, m_sum, m_n, p_sum, p_n, recent = 0, 0, 0, 0, 0, []
    keep = max(WINDOWS)
    for pdf in batches:
        for rec in map(json.loads, pdf["box_score"]):
            games += 1
            minutes, points = _value(rec["minutes"]), _value(rec["points"])
            if minutes is not None:
                m_sum, m_n = m_sum + minutes, m_n + 1
            if points is not None:
                p_sum, p_n = p_sum + points, p_n + 1
            recent.append({**rec, "minutes": minutes, "points": points})
        recent = sorted(recent, key=_order_key)[-keep:]
    state.update((games, m_sum, m_n, p_sum, p_n, json.dumps(recent)))
    last = recent[-1]

    def trailing(stat: str, w: int):
        vals = [r[stat] for r in recent[-w:] if r[stat] is not None]
        return float(sum(vals)) / len(vals) if vals else None

    out = {
        "player_id": _value(key[0]), "player_name": last["player_name"], "team": last["team"],
        "opponent_prev": last["opponent"],
        "last_game_date": None if last["game_day"] is None else str(date(1970, 1, 1) + timedelta(last["game_day"])),
        "games_played_entering": games, "minutes_prev": last["minutes"], "points_prev": last["points"],
        "minutes_player_avg": m_sum / m_n if m_n else None, "points_player_avg": p_sum / p_n if p_n else None,
    }
    for w in WINDOWS:
        out[f"points_roll{w}"] = trailing("points", w)
        out[f"minutes_roll{w}"] = trailing("minutes", w)
    yield pd.DataFrame({"features": [json.dumps(out)]})


def stream_next_game_features(spark: SparkSession, feed: str, sink: str, checkpoint: str,
                              available_now: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Maintain each player's next-game feature row in keyed state."""
    logs = with_parsed_game_date(_source(spark, feed, GAME_LOG_SCHEMA, max_files))
    box_score = F.struct(
        F.unix_date("game_date").alias("game_day"), "game_id", "log_id",
        "player_name", "team", "opponent", "minutes", "points",
    )
    rows = logs.select("player_id", F.to_json(box_score, {"ignoreNullFields": "false"}).alias("box_score"))
    updated = rows.groupBy("player_id").applyInPandasWithState(
        _player_update, "features string", _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    features = updated.select(F.from_json("features", NEXT_GAME_SCHEMA).alias("of")).select("of.*")
    writer = features.writeStream.outputMode("update").foreachBatch(batch_writer(sink, lambda b, _: b))
    return _run(writer, checkpoint, available_now)


def read_next_game_features(spark: SparkSession, sink: str) -> DataFrame:
    changes = read_changes(spark, sink)
    if changes is None:
        raise FileNotFoundError(f"no committed batches in {sink}")
    return resolve_latest_batch(changes, ["player_id"])


# ---- live re-pricing -------------------------------------------------------

CURRENT_PRICED_COLUMNS = [
    "prop_id", "player_id", "sportsbook", "line", "over_odds", "under_odds", "projected_mean",
    "prob_under", "prob_push", "prob_over", "edge_to_line", "implied_prob_over", "ev_over",
    "implied_prob_under", "ev_under",
]


def stream_reprice_current_board(spark: SparkSession, fitted: FittedPoisson, board: DataFrame, feed: str,
                                 sink: str, checkpoint: str, available_now: bool = True,
                                 max_files: int | None = 1) -> StreamingQuery:
    """Reprice moved lines of the model's market as price moves arrive.

    The latest move per line lives in the state store (by move time, never
    arrival); each micro-batch prices the lines whose latest move changed and
    marks suspended or closed ones, so the resolved sink holds every moved
    line that is open, at its current line and odds.
    """
    from edgeboard.operators.cleaning import distinct_props

    moves = _source(spark, feed, LINE_MOVE_SCHEMA, max_files).dropDuplicates(["move_id"])
    latest = moves.groupBy("prop_id").agg(
        F.max_by(F.struct("line", "over_odds", "under_odds", "status"), F.struct("moved_at", "move_id")).alias("_last"))
    flat = latest.select("prop_id", "_last.line", "_last.over_odds", "_last.under_odds", "_last.status")
    props = distinct_props(board.where(F.col("market") == fitted.settings.label)).select(
        "prop_id", "player_id", "sportsbook", "market")
    # Written once, so that no batch has to read the whole board and drop its repeats again.
    folder = new_work_dir(spark, "streams", "board_props")
    props.write.parquet(folder)
    props = spark.read.schema(props.schema).parquet(folder)

    def changes(batch: DataFrame, _: int) -> DataFrame:
        live = batch.join(props, "prop_id", "inner")
        lines = live.where(F.col("status") == "open").select(
            "prop_id", "player_id", "sportsbook", "market", "line", "over_odds", "under_odds")
        priced = price_lines(fitted.project(lines)).select(*CURRENT_PRICED_COLUMNS).withColumn("_open", F.lit(True))
        shut = live.where(F.col("status") != "open").select("prop_id", F.lit(False).alias("_open"))
        return priced.unionByName(shut, allowMissingColumns=True)

    writer = flat.writeStream.outputMode("update").foreachBatch(batch_writer(sink, changes))
    return _run(writer, checkpoint, available_now)


def read_repriced_board(spark: SparkSession, sink: str) -> DataFrame:
    """Moved, open lines at their current price: the latest batch's row per line."""
    changes = read_changes(spark, sink)
    if changes is None:
        raise FileNotFoundError(f"no committed batches in {sink}")
    latest = resolve_latest_batch(changes, ["prop_id"])
    return latest.where(F.col("_open")).select(*CURRENT_PRICED_COLUMNS)
