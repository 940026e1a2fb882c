"""Replaying each slate with what was known at noon of its day.

Late box scores and corrections change the model only from the first noon after
they arrive. Instead of fitting each slate anew, every delivery counts for the
span of days in which it was the latest of its game, and adds and takes away its
part at the two ends. The model of a slate is then a running total.

A player's warm-up games, which nothing is learned from, can change when an early
game arrives late. Only games that come before one of the first to arrive can be
among them, so those few are followed on their own and subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeboard.functions.dates import with_parsed_game_date
from edgeboard.operators.cleaning import LOG_KEY, clean_game_logs, distinct_props
from edgeboard.operators.prices import current_prices
from edgeboard.operators.pricing import with_outcome_probabilities
from edgeboard.operators.settlement import settlement_columns
from edgeboard.plans.backtest import MIN_HISTORY, SHRINKAGE, league_before, shrunk_means
from edgeboard.session import new_work_dir
from edgeboard.sources.store import write_table
from edgeboard.sources.tables import read_table

_DAY = 86_400_000_000
_NOON = _DAY // 2


def first_slate(arrival: Column) -> Column:
    """The first day whose noon (UTC) is not before an instant."""
    return F.date_from_unix_date(F.floor((F.unix_micros(arrival) + _NOON - 1) / F.lit(_DAY)).cast("int"))


def noon(day: Column) -> Column:
    return F.timestamp_micros(F.unix_date(day).cast("long") * _DAY + _NOON)


def _delivered(game_logs: DataFrame, stat: str) -> DataFrame:
    """Each delivery with the days ``since`` and ``until`` it was the latest of its game."""
    logs = with_parsed_game_date(game_logs)
    row = F.struct(F.struct("game_date", "game_id", "log_id").alias("order"), F.col(stat).cast("long").alias("value"))
    daily = logs.groupBy(*LOG_KEY, first_slate(F.col("ingested_at")).alias("since")).agg(
        F.max_by(row, F.struct("ingested_at", "log_id")).alias("row"))
    until = F.lead("since").over(Window.partitionBy(*LOG_KEY).orderBy("since"))
    return daily.select(*LOG_KEY, "since", until.alias("until"), "row.*")


def _warm_up(delivered: DataFrame, games: int) -> DataFrame:
    """The deliveries that are among their player's first ``games`` games, with the days they are so."""
    per_game = delivered.groupBy(*LOG_KEY).agg(F.min("since").alias("since"), F.max("order").alias("order"))
    arrival = Window.partitionBy("player_id").orderBy("since", "game_id")
    arrived_first = per_game.withColumn("_n", F.row_number().over(arrival)).where(F.col("_n") <= games)
    bounds = arrived_first.groupBy("player_id").agg(F.max("order").alias("_bound"))
    early = delivered.join(bounds, "player_id").where(F.col("order") <= F.col("_bound")).drop("_bound")
    changes = early.select("player_id", F.explode(F.array("since", "until")).alias("day")).where("day is not null").distinct()
    spans = changes.withColumn("next_day", F.lead("day").over(Window.partitionBy("player_id").orderBy("day")))
    known = early.join(spans, "player_id").where("since <= day and (until is null or day < until)")
    place = F.row_number().over(Window.partitionBy("player_id", "day").orderBy("order"))
    return known.withColumn("_n", place).where(F.col("_n") <= games).select(
        "player_id", F.col("day").alias("since"), F.col("next_day").alias("until"), "value")


def _changes(spans: DataFrame, sign: int) -> DataFrame:
    """What each span adds on its first day and takes away after its last."""
    ends = F.array(F.struct(F.col("since").alias("day"), F.lit(sign).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-sign).alias("sign")))
    return spans.select("player_id", "value", F.explode(ends).alias("end")).where("end.day is not null").select(
        "player_id", F.date_sub("end.day", 1).alias("date"), F.col("end.sign").cast("long").alias("games"),
        (F.col("end.sign") * F.col("value")).alias("total"),
        F.when(F.col("value").isNotNull(), F.col("end.sign")).otherwise(0).cast("long").alias("values"))


def training_changes(game_logs: DataFrame, stat: str = "points", warm_up_games: int = MIN_HISTORY) -> DataFrame:
    """Per player and day, the change in training games, stat total and non-null count known by the next noon."""
    delivered = write_table(_delivered(game_logs, stat), new_work_dir(game_logs.sparkSession, "replay"))
    changes = _changes(delivered, 1).unionByName(_changes(_warm_up(delivered, warm_up_games), -1))
    return changes.groupBy("player_id", "date").agg(
        F.sum("games").alias("games"), F.sum("total").alias("total"), F.sum("values").alias("values"))


def replay_point_in_time(game_logs: DataFrame, board: DataFrame, moves: DataFrame, stat: str = "points",
                         market: str = "points", warm_up_games: int = MIN_HISTORY, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Settled lines of ``market``, at the price and with the model of noon on their slate's day.

    Lines that were suspended or closed by then are left out, and so are slates
    that no training game was known for. Odds of 0 pay nothing and cost nothing.
    """
    posted = board.where((F.col("market") == market) & (F.col("posted_at") <= noon(F.col("slate_date"))))
    cut = distinct_props(posted).select("prop_id", noon(F.col("slate_date")).alias("_noon"))
    seen = moves.join(cut, "prop_id").where("moved_at <= _noon and received_at <= _noon").drop("_noon")
    live = current_prices(posted, seen).where("status = 'open' and line is not null and abs(line) < double('infinity')")
    scores = clean_game_logs(game_logs, with_count=False).select(*LOG_KEY, F.col(stat).cast("long").alias("actual"))
    lines = live.join(scores.where("actual is not null"), list(LOG_KEY)).select(
        "prop_id", "slate_date", "player_id", "line", "over_odds", "under_odds", "actual")

    daily = write_table(training_changes(game_logs, stat, warm_up_games), new_work_dir(game_logs.sparkSession, "replay"))
    slates = posted.select(F.col("slate_date").alias("date")).distinct()
    league = league_before(slates, daily).where("_mu is not null")
    known = lines.join(F.broadcast(league.select("slate_date")), "slate_date", "left_semi").select(*lines.columns)
    priced = with_outcome_probabilities(shrunk_means(known, daily, league, shrinkage))
    priced = priced.withColumn("_odds", F.struct("over_odds", "under_odds")).withColumns(
        {side: F.nullif(F.col(side), F.lit(0)) for side in ("over_odds", "under_odds")})
    settled = settlement_columns(F.col("actual"), F.col("line"))
    return priced.select(
        "prop_id", "slate_date", "player_id", "line", "_odds.over_odds", "_odds.under_odds", "projected_mean",
        "prob_under", "prob_push", "prob_over", "actual", *[c.alias(name) for name, c in settled.items()])


def backtest_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past points lines priced and settled as a desk would have seen them at noon of each slate."""
    return replay_point_in_time(*[read_table(spark, tables_dir, name) for name in ("game_logs", "prop_board", "line_moves")])
