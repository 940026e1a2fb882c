"""Replaying history: settlement, walk-forward pricing and model selection.

The walk-forward model for a slate day ``d`` is the Poisson fit on games
dated before ``d``. Because game order starts with the date, those games are
a prefix of each player's history, so one pass computes every day's model:
running totals per player, looked up as of each slate. Lookups go through the
distinct (player, slate) pairs of the board, so a player with a tenth of all
lines still forms only one small group per slate.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeboard.functions.dates import with_parsed_game_date
from edgeboard.functions.poisson import log_factorial
from edgeboard.functions.odds import expected_value
from edgeboard.operators.cleaning import clean_game_logs, distinct_props
from edgeboard.operators.form import training_totals_by
from edgeboard.operators.pricing import price_lines, with_edge, with_outcome_probabilities
from edgeboard.operators.settlement import regraded_lines, settle, settlement_columns
from edgeboard.operators.settlement import unsettled_lines as lines_without_result
from edgeboard.plans.nightly import RUN_DAY
from edgeboard.session import dataset_key, new_work_dir
from edgeboard.sources.store import write_table
from edgeboard.sources.tables import read_table

MIN_HISTORY = 3
SHRINKAGE = 6.0
SHRINKAGE_GRID = (1.0, 2.0, 4.0, 6.0, 8.0, 12.0, 24.0)
HOLDOUT_SEASON = 2025
HOLDOUT_FIT_BEFORE = "2025-05-01"


def settle_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every line whose player-game has a (deduplicated) box score."""
    logs = clean_game_logs(read_table(spark, tables_dir, "game_logs"), with_count=False)
    return settle(read_table(spark, tables_dir, "prop_board"), logs).drop("slate_date")


def regrade_corrected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines to regrade, as their stat was corrected after it was first delivered."""
    return regraded_lines(read_table(spark, tables_dir, "prop_board"), read_table(spark, tables_dir, "game_logs"))


def unsettled_lines(spark: SparkSession, tables_dir: str, run_day: date = RUN_DAY) -> DataFrame:
    """Past lines that can't be settled, with the reason: void the bet or chase the missing data."""
    return lines_without_result(read_table(spark, tables_dir, "prop_board"), read_table(spark, tables_dir, "game_logs"), run_day)


def training_rows_by_date(game_logs: DataFrame, target: str, min_history: int) -> DataFrame:
    """Per (player, game date): training games, target sum and non-null count.

    Rows with null dates are left out and game order is counted over dated
    rows, so the rows before any day are a prefix of each player's history.
    """
    logs = with_parsed_game_date(game_logs).where(F.col("game_date").isNotNull())
    totals = training_totals_by(logs, [target], min_history, by=("game_date",))
    return totals.select("player_id", "game_date", "games",
                         F.col(f"sum_{target}").alias("total"), F.col(f"n_{target}").alias("values"))


def _before(frame: DataFrame, keys: list[str], date: str) -> Window:
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy(F.col(date), F.col("_kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def as_of_totals(lookups: DataFrame, daily: DataFrame, keys: list[str]) -> DataFrame:
    """Running training totals strictly before each lookup date.

    ``lookups`` has ``keys`` and ``date``; ``daily`` has ``keys``, ``date`` and
    ``games, total, values``. A lookup sorts before same-day totals, so a day's
    own games never count.
    """
    look = lookups.select(*keys, "date", F.lit(0).alias("_kind"),
                          F.lit(0).cast("long").alias("games"), F.lit(None).cast("long").alias("total"),
                          F.lit(0).cast("long").alias("values"))
    days = daily.select(*keys, "date", F.lit(1).alias("_kind"), "games",
                        F.col("total").cast("long").alias("total"), "values")
    w = _before(look, keys, "date")
    both = look.unionByName(days).select(
        *keys, "date", "_kind",
        F.sum("games").over(w).alias("cum_games"),
        F.sum("total").over(w).alias("cum_total"),
        F.sum("values").over(w).alias("cum_values"),
    )
    return both.where(F.col("_kind") == 0).drop("_kind")


def league_before(slates: DataFrame, daily: DataFrame) -> DataFrame:
    """``slate_date, _mu, _mu_values``: the league mean of the training rows before each slate."""
    league_daily = daily.groupBy("date").agg(
        F.sum("games").alias("games"), F.sum("total").alias("total"), F.sum("values").alias("values"))
    # One row per calendar day: small at any scale, so a single ordered pass is fine.
    return as_of_totals(slates, league_daily, []).select(
        F.col("date").alias("slate_date"),
        (F.col("cum_total").cast("double") / F.nullif(F.col("cum_values"), F.lit(0))).alias("_mu"),
        F.col("cum_values").alias("_mu_values"),
    )


def shrunk_means(lines: DataFrame, daily: DataFrame, league: DataFrame, shrinkage: float) -> DataFrame:
    """Adds ``projected_mean``: each player's rate over the training rows before the slate."""
    pairs = lines.select("player_id", F.col("slate_date").alias("date")).distinct()
    player_totals = as_of_totals(pairs, daily, ["player_id"])
    k = F.lit(float(shrinkage))
    rows = lines.join(
        player_totals.withColumnRenamed("date", "slate_date"), ["player_id", "slate_date"], "left"
    ).join(F.broadcast(league), "slate_date", "left")
    has = F.coalesce(F.col("cum_games"), F.lit(0)) > 0
    mean = F.when(has, (F.coalesce(F.col("cum_total"), F.lit(0)) + k * F.col("_mu")) / (F.col("cum_games") + k)).otherwise(F.col("_mu"))
    return rows.select(*lines.columns, mean.alias("projected_mean"))


def as_of_means(game_logs: DataFrame, lines: DataFrame, target: str = "points",
                min_history: int = MIN_HISTORY, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Adds ``projected_mean`` to lines from a Poisson fit on games dated before each slate.

    Fails when some slate has no training rows before it.
    """
    daily = training_rows_by_date(game_logs, target, min_history).withColumnRenamed("game_date", "date")
    league = league_before(lines.select(F.col("slate_date").alias("date")).distinct(), daily)
    missing = league.where(F.col("_mu").isNull() | (F.col("_mu_values") == 0))
    if not missing.isEmpty():
        day = missing.orderBy("slate_date").first()["slate_date"]
        raise ValueError(f"no training rows before slate {day}")
    return shrunk_means(lines, daily, league, shrinkage)


def walk_forward(game_logs: DataFrame, board: DataFrame, target: str = "points", market: str = "points",
                 min_history: int = MIN_HISTORY, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Settled lines of ``market`` priced with only games dated before their slate."""
    clean = clean_game_logs(game_logs, with_count=False)
    # Read three times below (rows, their player-slate pairs, their slates).
    settled = settle(board.where(F.col("market") == market), clean).persist(StorageLevel.MEMORY_AND_DISK)
    projected = as_of_means(game_logs, settled, target, min_history, shrinkage)
    priced = with_edge(with_outcome_probabilities(projected))
    return priced.select(
        "prop_id", "slate_date", "player_id", "line", "projected_mean", "prob_under", "prob_push",
        "prob_over", "edge_to_line", "actual", "result", "profit_over",
    )


AS_OF_COLUMNS = [
    "prop_id", "slate_date", "player_id", "sportsbook", "line", "over_odds", "under_odds", "projected_mean",
    "prob_under", "prob_push", "prob_over", "edge_to_line", "implied_prob_over", "ev_over",
    "implied_prob_under", "ev_under",
]


def score_board_as_of_slate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every points line priced with only box scores dated before its slate.

    Re-scoring an old slate this way never sees later games, unlike a fit on
    all logs; the upcoming slate is priced from everything played so far.
    """
    board = read_table(spark, tables_dir, "prop_board")
    lines = board.where(F.col("market") == "points").select(*AS_OF_COLUMNS[:7])
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    projected = as_of_means(read_table(spark, tables_dir, "game_logs"), lines)
    return price_lines(projected).select(*AS_OF_COLUMNS)


def as_of_means_by_market(game_logs: DataFrame, lines: DataFrame, stats: dict,
                          min_history: int = MIN_HISTORY, shrinkage: float = SHRINKAGE) -> DataFrame:
    """:func:`as_of_means` for several markets at once, each with its own stat.

    Warm-up games do not depend on the stat, so one pass gives every stat's
    daily training totals; lookups are keyed by player and market.
    """
    logs = with_parsed_game_date(game_logs).where(F.col("game_date").isNotNull())
    named = logs.select("player_id", "game_date", "game_id", "log_id",
                        *[e.cast("long").alias(f"_v_{i}") for i, e in enumerate(stats.values())])
    totals = training_totals_by(named, [f"_v_{i}" for i in range(len(stats))], min_history, by=("game_date",))
    per_market = F.array(*[
        F.struct(F.lit(m).alias("market"), F.col(f"sum__v_{i}").alias("total"), F.col(f"n__v_{i}").alias("values"))
        for i, m in enumerate(stats)
    ])
    daily = totals.select("player_id", F.col("game_date").alias("date"), "games", F.explode(per_market).alias("_m")).select(
        "player_id", "date", "_m.market", "games", F.col("_m.total").cast("long").alias("total"),
        F.col("_m.values").alias("values"))
    pairs = lines.select("player_id", "market", F.col("slate_date").alias("date")).distinct()
    player_totals = as_of_totals(pairs, daily, ["player_id", "market"])
    slates = lines.select("market", F.col("slate_date").alias("date")).distinct()
    league_daily = daily.groupBy("market", "date").agg(
        F.sum("games").alias("games"), F.sum("total").alias("total"), F.sum("values").alias("values"))
    # One row per market and calendar day: bounded by the calendar at any scale.
    league = as_of_totals(slates, league_daily, ["market"]).select(
        "market", F.col("date").alias("slate_date"),
        (F.col("cum_total").cast("double") / F.col("cum_values")).alias("_mu"),
        F.col("cum_values").alias("_mu_values"),
    )
    missing = league.where(F.col("_mu").isNull() | (F.col("_mu_values") == 0))
    if not missing.isEmpty():
        row = missing.orderBy("slate_date").first()
        raise ValueError(f"no training rows for {row['market']} before slate {row['slate_date']}")
    k = F.lit(float(shrinkage))
    rows = lines.join(player_totals.withColumnRenamed("date", "slate_date"), ["player_id", "market", "slate_date"], "left")
    rows = rows.join(F.broadcast(league), ["market", "slate_date"], "left")
    has = F.coalesce(F.col("cum_games"), F.lit(0)) > 0
    mean = F.when(has, (F.coalesce(F.col("cum_total"), F.lit(0)) + k * F.col("_mu")) / (F.col("cum_games") + k)).otherwise(F.col("_mu"))
    return rows.select(*lines.columns, mean.alias("projected_mean"))


def calibration_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-probability calibration bands of the walk-forward model, per settled market."""
    from edgeboard.operators.settlement import COMBINED_MARKET, STAT_MARKETS

    stats = {m: F.col(m) for m in STAT_MARKETS}
    stats[COMBINED_MARKET] = F.col("points") + F.col("rebounds") + F.col("assists")
    logs = read_table(spark, tables_dir, "game_logs")
    clean = clean_game_logs(logs, with_count=False)
    settled = settle(read_table(spark, tables_dir, "prop_board"), clean).persist(StorageLevel.MEMORY_AND_DISK)
    priced = with_outcome_probabilities(as_of_means_by_market(logs, settled, stats))
    done = priced.where(F.col("result").isNotNull())
    bucket = F.least(F.floor(F.col("prob_over") * 10), F.lit(9)).cast("int")
    return done.withColumn("bucket", bucket).groupBy("market", "bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("prob_over").alias("mean_prob_over"),
        F.avg((F.col("result") == "over").cast("double")).alias("over_rate"),
        F.avg((F.col("result") == "push").cast("double")).alias("push_rate"),
    )


def _walk_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return walk_forward(read_table(spark, tables_dir, "game_logs"), read_table(spark, tables_dir, "prop_board"))


def replay_bankroll(priced: DataFrame) -> DataFrame:
    """``slate_date, bets, profit, bankroll, drawdown`` of one-unit bets on the side with the larger expected value.

    ``priced`` holds settled lines with odds and probabilities, one row each. A
    side without odds can't be bet on, and there is no bet without an expected
    profit. ``drawdown`` is the distance from the highest bankroll so far, the
    starting 0 included.
    """
    over = expected_value(F.col("prob_over"), F.col("prob_under"), F.col("over_odds"))
    under = expected_value(F.col("prob_under"), F.col("prob_over"), F.col("under_odds"))
    sides = settlement_columns(F.col("actual"), F.col("line"))
    pays = F.when(over >= F.coalesce(under, over), sides["profit_over"]).otherwise(sides["profit_under"])
    bets = priced.where(F.greatest(over, under) > 0).select("slate_date", pays.alias("profit"))
    slates = bets.groupBy("slate_date").agg(F.count(F.lit(1)).alias("bets"), F.sum("profit").alias("profit"))
    # One row per calendar day: small at any scale, so a single ordered pass is fine.
    so_far = Window.orderBy("slate_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = slates.withColumn("bankroll", F.sum("profit").over(so_far))
    return running.withColumn("drawdown", F.greatest(F.max("bankroll").over(so_far), F.lit(0.0)) - F.col("bankroll"))


def bankroll_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bankroll and drawdown, slate by slate, of betting where the walk-forward model sees a profit."""
    board = read_table(spark, tables_dir, "prop_board").where(F.col("market") == "points")
    odds = distinct_props(board).select("prop_id", "over_odds", "under_odds")
    tested = _walk_forward(spark, tables_dir).where("result is not null").dropDuplicates(["prop_id"])
    return replay_bankroll(tested.join(odds, "prop_id"))


def backtest_walk_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price each past points line as of its slate, settle it, and write the table."""
    path = new_work_dir(spark, "tables", dataset_key(tables_dir), "backtest")
    return write_table(_walk_forward(spark, tables_dir), path)


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over probability against the observed over rate, in ten bands."""
    bt = _walk_forward(spark, tables_dir).where(F.col("result").isNotNull())
    bucket = F.least(F.floor(F.col("prob_over") * 10), F.lit(9)).cast("int")
    return bt.withColumn("bucket", bucket).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("prob_over").alias("mean_prob_over"),
        F.avg((F.col("result") == "over").cast("double")).alias("over_rate"),
        F.avg((F.col("result") == "push").cast("double")).alias("push_rate"),
    )


def edge_bucket_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of past points lines by whole-point edge, clamped to [-5, 5]."""
    bt = _walk_forward(spark, tables_dir).where(F.col("result").isNotNull())
    bucket = F.greatest(F.least(F.floor("edge_to_line"), F.lit(5)), F.lit(-5)).cast("int")
    return bt.withColumn("edge_bucket", bucket).groupBy("edge_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("result") == "over").cast("double")).alias("over_rate"),
        F.count("profit_over").alias("bets"),
        F.avg("profit_over").alias("mean_profit_over"),
    )


def shrinkage_grid(game_logs: DataFrame, grid: tuple[float, ...] = SHRINKAGE_GRID,
                   fit_before: str = HOLDOUT_FIT_BEFORE, test_season: int = HOLDOUT_SEASON,
                   target: str = "points", min_history: int = MIN_HISTORY) -> DataFrame:
    """Held-out Poisson log-likelihood of each prior weight ``k``.

    The log-likelihood of a player's test games depends on the rate only
    through their count, target sum and sum of ``ln(x!)``, so test games are
    reduced to those per-player statistics before the grid is applied.
    """
    logs = with_parsed_game_date(game_logs)
    fit_rows = logs.where(F.col("game_date") < F.to_date(F.lit(fit_before)))
    fit = training_totals_by(fit_rows, [target], min_history).select(
        "player_id", "games", F.col(f"sum_{target}").alias("total"), F.col(f"n_{target}").alias("values"))
    league = fit.agg(F.sum("total").alias("t"), F.sum("values").alias("v")).first()
    if not league["v"]:
        raise ValueError("no training rows before the holdout")
    mu = float(league["t"]) / league["v"]
    test = logs.where((F.col("season") == test_season) & F.col(target).isNotNull())
    per_player = test.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(target).cast("double")).alias("sx"),
        F.sum(log_factorial(F.col(target))).alias("slf"),
    )
    joined = per_player.join(fit.where(F.col("games") > 0), "player_id", "left")
    grid_col = F.explode(F.array(*[F.lit(float(k)) for k in grid])).alias("k")
    expanded = joined.select("*", grid_col)
    lam = F.when(
        F.col("games").isNotNull(),
        (F.coalesce(F.col("total"), F.lit(0)) + F.col("k") * F.lit(mu)) / (F.col("games") + F.col("k")),
    ).otherwise(F.lit(mu))
    ll = F.col("sx") * F.log(lam) - F.col("n") * lam - F.col("slf")
    return expanded.withColumn("_ll", ll).groupBy("k").agg(
        F.sum("n").alias("rows"), (F.sum("_ll") / F.sum("n")).alias("mean_log_lik")
    )


def shrinkage_grid_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shrinkage_grid(read_table(spark, tables_dir, "game_logs"))
