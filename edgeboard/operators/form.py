"""Player form features: leakage-safe history for training, and next-game rows.

Row-level training features are window functions over each player's games
in order (one shuffle on ``player_id``). Per-player rows avoid such windows:
they are aggregates plus per-task top-k limits, so no task ever holds a whole
player's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from edgeboard.functions.dates import with_parsed_game_date
from edgeboard.operators.order import game_order, game_order_names, reverse_game_order
from edgeboard.session import new_work_dir
from edgeboard.sources.store import write_table
from edgeboard.sources.tables import REQUIRED_LOG_COLUMNS, check_contract

DEFAULT_WINDOWS = (3, 5, 10)


def _stats(target: str) -> list[str]:
    return list(dict.fromkeys(["minutes", target]))


def feature_names(target: str = "points", windows: tuple[int, ...] = DEFAULT_WINDOWS) -> list[str]:
    """The engineered features in their fixed order, each name once."""
    names = ["games_played_entering", "minutes_prev", f"{target}_prev",
             "minutes_player_avg", f"{target}_player_avg"]
    for w in windows:
        names += [f"{target}_roll{w}", f"minutes_roll{w}"]
    return list(dict.fromkeys(names))


def validated_logs(game_logs: DataFrame, target: str) -> DataFrame:
    check_contract(game_logs, REQUIRED_LOG_COLUMNS + (target,), "game_logs")
    return with_parsed_game_date(game_logs)


def training_features(
    game_logs: DataFrame,
    target: str = "points",
    windows: tuple[int, ...] = DEFAULT_WINDOWS,
    tie_break: tuple[str, ...] | None = None,
    partitions: int | None = None,
    carried: tuple[str, ...] | None = None,
) -> DataFrame:
    """Every log row with ``seq`` and pre-game features built only from earlier rows.

    ``carried`` names the log columns wanted beside the features; by default
    all of them travel. The columns of game order and the stats always do.

    ``x_prev`` is the previous game's value, ``x_player_avg`` the mean over all
    earlier games (null right after a game whose value is null), ``x_roll{w}``
    the mean of the non-null values among the previous ``w`` games.

    Histories are cut into ordered segments by range partitioning on
    (player, game order), so a player with a huge history spans many tasks.
    Each segment gets its player's running totals from earlier segments (a
    small per-segment table) and the ``max(windows)`` rows just before it as
    context, which is all that lags and rolling means need. The segmented rows
    are written once under the checkpoint folder so every pass sees the same
    segments.
    """
    logs = validated_logs(game_logs, target)
    spark = logs.sparkSession
    stats = _stats(target)
    names = feature_names(target, windows)
    order_cols = game_order_names(logs, tie_break)
    if carried is not None:
        needed = {"player_id", *order_cols, *stats, *carried}
        logs = logs.select(*[c for c in logs.columns if c in needed])
    k = max([*windows, 1])
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col("player_id").asc_nulls_first(), *game_order(logs, tie_break)]
    staged = logs.repartitionByRange(n, *ordered).select("*", F.spark_partition_id().alias("_seg"))
    segmented = write_table(staged, new_work_dir(spark, "segments"))

    per_seg = segmented.groupBy("_seg", "player_id").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(x).alias(f"_sum_{x}") for x in stats],
        *[F.count(x).alias(f"_n_{x}") for x in stats],
    )
    by_player = Window.partitionBy("player_id").orderBy("_seg")
    earlier = by_player.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_seg.select(
        "_seg", "player_id",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_c_cnt"),
        *[F.coalesce(F.sum(f"_sum_{x}").over(earlier), F.lit(0)).alias(f"_c_sum_{x}") for x in stats],
        *[F.coalesce(F.sum(f"_n_{x}").over(earlier), F.lit(0)).alias(f"_c_n_{x}") for x in stats],
        F.array(*[F.lead("_seg", i).over(by_player) for i in range(1, k + 1)]).alias("_next"),
    )

    # The last k rows of each segment are context for the player's next k
    # segments; every segment holds at least one of the player's rows, so the
    # k rows before a segment always lie within the k segments before it.
    tail = Window.partitionBy("_seg", "player_id").orderBy(*reverse_game_order(logs, tie_break))
    tails = segmented.select("_seg", "player_id", *order_cols, *stats, F.row_number().over(tail).alias("_t"))
    tails = tails.where(F.col("_t") <= k).join(carry.select("_seg", "player_id", "_next"), ["_seg", "player_id"])
    context = tails.select(
        F.explode(F.filter("_next", lambda s: s.isNotNull())).alias("_target"), F.col("_seg").alias("_src"),
        "player_id", *order_cols, *stats,
    )
    latest_first = Window.partitionBy("_target", "player_id").orderBy(
        F.col("_src").desc(), *reverse_game_order(logs, tie_break))
    context = context.select("*", F.row_number().over(latest_first).alias("_c")).where(F.col("_c") <= k)
    context = context.select(F.col("_target").alias("_seg"), "player_id", *order_cols, *stats)

    rows = segmented.withColumn("_real", F.lit(True)).unionByName(
        context.withColumn("_real", F.lit(False)), allowMissingColumns=True)
    rows = rows.join(carry.drop("_next"), ["_seg", "player_id"], "left")
    w = Window.partitionBy("_seg", "player_id").orderBy(*game_order(logs, tie_break))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    real = F.col("_real")
    position = F.sum(F.when(real, F.lit(1)).otherwise(F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    seq = (F.col("_c_cnt") + position).cast("long")
    features = {"seq": seq, "games_played_entering": (seq - 1).cast("long")}
    for x in stats:
        features[f"{x}_prev"] = F.lag(x).over(w)
    for x in stats:
        run_sum = F.coalesce(F.sum(F.when(real, F.col(x))).over(before), F.lit(0))
        run_n = F.count(F.when(real, F.col(x))).over(before)
        mean = F.try_divide((F.col(f"_c_sum_{x}") + run_sum).cast("double"), F.col(f"_c_n_{x}") + run_n)
        features[f"{x}_player_avg"] = F.when(F.lag(x).over(w).isNotNull(), mean)
    for win in windows:
        for x in (target, "minutes"):
            features.setdefault(f"{x}_roll{win}", F.avg(x).over(w.rowsBetween(-win, -1)))
    log_cols = [c for c in logs.columns if c != "player_id" and c not in names and c != "seq"]
    computed = rows.select(
        "_real", "player_id", *log_cols, *[features[c].alias(c) for c in ["seq", *names]]
    )
    return computed.where(F.col("_real")).select("player_id", "seq", *log_cols, *names)


def first_games(logs: DataFrame, k: int, cols: list[str], tie_break: tuple[str, ...] | None = None,
                latest: bool = False) -> DataFrame:
    """Each player's first (or latest) ``k`` rows in game order, numbered from 1.

    ``row_number() <= k`` lets Spark keep ``k`` rows per player in every task
    before the shuffle, so a player with a huge history still moves only a
    handful of rows.
    """
    order = reverse_game_order(logs, tie_break) if latest else game_order(logs, tie_break)
    w = Window.partitionBy("player_id").orderBy(*order)
    ranked = logs.select("player_id", *cols, F.row_number().over(w).alias("_pos"))
    return ranked.where(F.col("_pos") <= k)


def player_form(
    game_logs: DataFrame,
    target: str = "points",
    windows: tuple[int, ...] = DEFAULT_WINDOWS,
    min_history_games: int | None = None,
    tie_break: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per player: next-game features, plus training totals if asked.

    The next-game features include the latest game: the last row's name, team,
    opponent, date, minutes and target, the game count, career means and the
    means of the last ``w`` games (a null takes a slot but is not averaged).

    With ``min_history_games = m`` three more columns describe the player's
    training rows (games after the first ``m``): ``train_games``,
    ``train_sum`` (sum of non-null target values) and ``train_values``.

    Nothing here needs a player's whole history in one task: career totals
    and the latest game are aggregates combined map-side, and the last
    ``max(windows)`` and first ``m`` games come from per-task top-k limits.
    """
    logs = validated_logs(game_logs, target)
    stats = _stats(target)
    keys = game_order_names(logs, tie_break)
    latest = F.max_by(
        F.struct(
            F.col("player_name").alias("player_name"),
            F.col("team").alias("team"),
            F.col("opponent").alias("opponent_prev"),
            F.col("game_date").alias("last_game_date"),
            *[F.col(x).alias(f"{x}_prev") for x in stats],
        ),
        F.struct(*[F.col(k) for k in keys]),
    ).alias("_latest")
    totals = logs.groupBy("player_id").agg(
        latest,
        F.count(F.lit(1)).alias("games_played_entering"),
        *[F.sum(x).alias(f"_sum_{x}") for x in stats],
        *[F.count(x).alias(f"_n_{x}") for x in stats],
    )
    totals = totals.select(
        "player_id", "_latest", "games_played_entering", *[f"_sum_{x}" for x in stats], *[f"_n_{x}" for x in stats],
        *[(F.col(f"_sum_{x}") / F.col(f"_n_{x}")).alias(f"{x}_player_avg") for x in stats],
    )
    rolled = {}
    for win in windows:
        for x in (target, "minutes"):
            rolled.setdefault(f"{x}_roll{win}", F.avg(F.when(F.col("_pos") <= win, F.col(x))))
    recent = first_games(logs, max(windows), stats, tie_break, latest=True).groupBy("player_id").agg(
        *[expr.alias(name) for name, expr in rolled.items()]
    ) if windows else None
    form = totals if recent is None else totals.join(recent, "player_id", "left")
    extra = []
    if min_history_games is not None:
        m = int(min_history_games)
        warm = first_games(logs, m, [target], tie_break).groupBy("player_id").agg(
            F.count(F.lit(1)).alias("_warm_games"),
            F.sum(target).alias("_warm_sum"),
            F.count(target).alias("_warm_values"),
        )
        form = form.join(warm, "player_id", "left")
        values = F.col(f"_n_{target}") - F.coalesce(F.col("_warm_values"), F.lit(0))
        form = form.select(
            "*",
            (F.col("games_played_entering") - F.coalesce(F.col("_warm_games"), F.lit(0))).alias("train_games"),
            F.when(values > 0, F.col(f"_sum_{target}") - F.coalesce(F.col("_warm_sum"), F.lit(0))).alias("train_sum"),
            values.alias("train_values"),
        )
        extra = ["train_games", "train_sum", "train_values"]
    names = feature_names(target, windows)
    out = ["player_id"] + [f"_latest.{c}" for c in ("player_name", "team", "opponent_prev", "last_game_date")]
    cols = [F.col(f"_latest.{n}").alias(n) if n.endswith("_prev") else F.col(n) for n in names]
    return form.select(*out, *cols, *extra)


def next_game_features(
    game_logs: DataFrame,
    target: str = "points",
    windows: tuple[int, ...] = DEFAULT_WINDOWS,
    tie_break: tuple[str, ...] | None = None,
) -> DataFrame:
    """One scoring row per player for the next, unplayed game."""
    return player_form(game_logs, target, windows, None, tie_break)


def training_totals_by(
    logs: DataFrame,
    values: list[str],
    min_history_games: int,
    by: tuple[str, ...] = (),
    tie_break: tuple[str, ...] | None = None,
) -> DataFrame:
    """Totals over each player's training rows (games after the first ``m``).

    One row per ``player_id`` and ``by`` columns: ``games`` and, per value
    column ``v``, ``sum_v`` (null when no training row has a value) and
    ``n_v``. Computed as all rows minus the warm-up rows, so both parts are
    map-side combined aggregates and no player's history is sorted in one task.
    """
    keys = ["player_id", *by]

    def totals(frame: DataFrame, prefix: str) -> DataFrame:
        return frame.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{prefix}games"),
            *[F.sum(v).alias(f"{prefix}sum_{v}") for v in values],
            *[F.count(v).alias(f"{prefix}n_{v}") for v in values],
        )

    every = totals(logs, "")
    warm = totals(first_games(logs, min_history_games, [*by, *values], tie_break), "_w_")
    joined = every.join(warm, keys, "left")
    out = [(F.col("games") - F.coalesce(F.col("_w_games"), F.lit(0))).alias("games")]
    for v in values:
        n = F.col(f"n_{v}") - F.coalesce(F.col(f"_w_n_{v}"), F.lit(0))
        out.append(F.when(n > 0, F.col(f"sum_{v}") - F.coalesce(F.col(f"_w_sum_{v}"), F.lit(0))).alias(f"sum_{v}"))
        out.append(n.alias(f"n_{v}"))
    return joined.select(*keys, *out)


def numeric_feature_columns(frame: DataFrame, target: str, exclude: tuple[str, ...] = ("line", "player_id")) -> list[str]:
    """Integer and floating columns in schema order, except the target and ``exclude``.

    Booleans, text, dates, timestamps and decimals are left out. Inferring
    features this way from training rows picks up same-game box-score counts,
    so the tree model uses the engineered features unless told otherwise.
    """
    skip = {target, *exclude}
    return [
        f.name for f in frame.schema.fields
        if isinstance(f.dataType, (IntegralType, FloatType, DoubleType)) and f.name not in skip
    ]
