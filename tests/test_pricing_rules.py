"""Feature, model and pricing rules on small tables built in the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from edgeboard.functions.odds import expected_value, implied_probability, odds_profit
from edgeboard.operators.form import next_game_features, training_features
from edgeboard.operators.pricing import with_outcome_probabilities
from edgeboard.plans import files
from edgeboard.plans.markets import score_markets
from edgeboard.plans.scoring import PropScorer
from edgeboard.settings import PropModel
from edgeboard.sources.tables import read_table
from tests.conftest import tables

LOG_SCHEMA = ("game_date string, player_id bigint, player_name string, team string, opponent string, "
              "minutes bigint, points bigint")
# Made-up players: one with three quiet games, one with four strong ones.
LOGS = [
    ("2024-06-02", 31, "Rhea", "OAK", "PDX", 18, 4),
    ("2024-06-04", 32, "Ines", "PDX", "OAK", 35, 24),
    ("2024-06-09", 31, "Rhea", "OAK", "ELP", 22, 9),
    ("2024-06-11", 32, "Ines", "PDX", "TUL", 33, 19),
    ("2024-06-16", 31, "Rhea", "OAK", "TUL", 25, 7),
    ("2024-06-18", 32, "Ines", "PDX", "ELP", 36, 26),
    ("2024-06-25", 32, "Ines", "PDX", "OAK", 34, 23),
]
BOARD_SCHEMA = "prop_id bigint, player_id bigint, player_name string, market string, line double, over_odds bigint, under_odds bigint"
BOARD = [(1, 32, "Ines", "points", 21.5, 120, -145), (2, 31, "Rhea", "points", 8.5, -105, -115)]


@pytest.fixture()
def logs(spark):
    return spark.createDataFrame(LOGS, LOG_SCHEMA)


@pytest.fixture()
def board(spark):
    return spark.createDataFrame(BOARD, BOARD_SCHEMA)


def close(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= tol)


def test_training_features_use_only_earlier_games(logs):
    rows = training_features(logs, "points", (3, 2)).orderBy("player_id", "seq").collect()
    ines = [r for r in rows if r.player_id == 32]
    assert [r.games_played_entering for r in ines] == [0, 1, 2, 3]
    assert [r.points_prev for r in ines] == [None, 24, 19, 26]
    assert [r.points_roll3 for r in ines] == [None, 24.0, 21.5, 23.0]
    assert close(ines[3].minutes_player_avg, 104 / 3)
    assert [r.points_roll2 for r in rows if r.player_id == 31] == [None, 4.0, 6.5]


def test_next_game_row_includes_latest_game(logs):
    rows = {r.player_id: r for r in next_game_features(logs, "points", (3,)).collect()}
    ines = rows[32]
    assert (ines.games_played_entering, ines.points_prev) == (4, 23) and close(ines.points_roll3, 68 / 3)
    assert (ines.opponent_prev, str(ines.last_game_date)) == ("OAK", "2024-06-25")
    assert close(ines.minutes_roll3, 103 / 3) and close(ines.minutes_player_avg, 34.5)


# With one warm-up game the league mean is 84 / 5, with two it is 56 / 3.
@pytest.mark.parametrize("m, means", [(1, {31: 14.6, 32: 168.8 / 9}), (2, {31: 17.0, 32: 20.125})])
def test_scored_board(logs, board, m, means):
    fitted = PropScorer(PropModel(warm_up_games=m)).fit(logs)
    rows = fitted.score_ranked(board).orderBy("edge_rank").collect()
    assert [r.player_id for r in rows] == [31, 32]
    assert "player_name_hist" in rows[0].asDict()
    for r in rows:
        mean = means[r.player_id]
        under = sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(math.floor(r.line) + 1))
        profit = {120: 1.2, -145: 100 / 145, -105: 100 / 105, -115: 100 / 115}
        assert close(r.projected_mean, mean) and close(r.prob_under, under) and close(r.prob_over, 1 - under)
        assert close(r.ev_over, (1 - under) * profit[r.over_odds] - under) and r.prob_push == 0.0
        assert close(r.ev_under, under * profit[r.under_odds] - (1 - under))


def test_market_filter_keeps_only_the_market_and_drops_missing_odds_columns(spark, logs):
    board = spark.createDataFrame([(31, "Rhea", "points", 6.5), (31, "Rhea", "rebounds", 4.5)],
                                  "player_id bigint, player_name string, market string, line double")
    out = PropScorer().fit(logs).score(board)
    assert [r.market for r in out.collect()] == ["points"]
    assert "ev_over" not in out.columns and "implied_prob_under" not in out.columns


def test_market_without_lines_fails(spark, logs, board):
    with pytest.raises(ValueError, match="rebounds"):
        PropScorer(PropModel(label="rebounds")).fit(logs).score(board)


def test_missing_board_columns_are_listed_sorted(spark, logs):
    board = spark.createDataFrame([(1,)], "player_id bigint")
    with pytest.raises(ValueError, match="no line, no market"):
        PropScorer().fit(logs).score(board)


def test_missing_log_columns_are_listed_sorted(spark, logs):
    with pytest.raises(ValueError, match="no minutes, no opponent"):
        PropScorer().fit(logs.drop("opponent", "minutes"))


def test_no_training_rows_fails(logs):
    with pytest.raises(ValueError, match="no training rows"):
        PropScorer(PropModel(warm_up_games=4)).fit(logs)


def test_unknown_player_gets_league_mean_and_null_features(spark, logs):
    board = spark.createDataFrame([(9, 99, "Z", "points", 10.5, None, None)], BOARD_SCHEMA)
    row = PropScorer(PropModel(warm_up_games=1)).fit(logs).score(board).first()
    assert close(row.projected_mean, 16.8) and row.games_played_entering is None
    assert row.ev_over is None and row.implied_prob_over is None


def test_null_stat_rules(spark):
    # Made-up player with points 10, null, 20, 30 over four dates.
    rows = [("2025-05-0%d" % (i + 1), 7, "C", "SEA", "OAK", 30, p) for i, p in enumerate([10, None, 20, 30])]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    feats = training_features(logs, "points", (2,)).orderBy("seq").collect()
    assert [r.points_player_avg for r in feats] == [None, 10.0, None, 15.0]
    assert [r.points_roll2 for r in feats] == [None, 10.0, 10.0, 20.0]
    fitted = PropScorer(PropModel(warm_up_games=1)).fit(logs)
    assert close(fitted.league_mean, 25.0)
    rate = fitted.rates().first()
    assert close(rate.poisson_mean, 200.0 / 9.0)


def test_bad_date_becomes_null_and_sorts_first(spark):
    rows = [("2024-06-02", 8, "Uma", "X", "Y", 30, 10), ("junk", 8, "Uma", "X", "Y", 30, 20)]
    feats = training_features(spark.createDataFrame(rows, LOG_SCHEMA)).orderBy("seq").collect()
    assert feats[0].game_date is None and feats[0].points == 20
    assert feats[1].points_prev == 20


def test_same_day_games_follow_tie_break_for_any_input_order(spark):
    rows = [("2025-05-01", 1, "A", "X", "Y", 30, 10, 2), ("2025-05-01", 1, "A", "X", "Y", 30, 20, 1)]
    schema = LOG_SCHEMA + ", game_id bigint"
    for order in (rows, rows[::-1]):
        feats = training_features(spark.createDataFrame(order, schema)).orderBy("seq").collect()
        assert [r.game_id for r in feats] == [1, 2] and feats[1].points_prev == 20


@pytest.mark.parametrize("line", [None, float("nan"), float("inf")])
def test_non_finite_line_fails_the_job(spark, line):
    frame = spark.createDataFrame([(10.0, line)], "projected_mean double, line double")
    with pytest.raises(Exception, match="finite"):
        with_outcome_probabilities(frame).collect()


def test_zero_odds_fail_and_null_odds_give_null(spark):
    frame = spark.createDataFrame([(0,), (None,), (-110,)], "o bigint")
    with pytest.raises(Exception, match="odds of 0"):
        frame.select(implied_probability(F.col("o"))).collect()
    rows = frame.where("o is null or o != 0").select(
        implied_probability(F.col("o")).alias("p"), odds_profit(F.col("o")).alias("w"),
        expected_value(F.lit(0.55), F.lit(0.45), F.col("o")).alias("ev")).collect()
    assert rows[0].p is None
    assert round(rows[1].p, 5) == 0.52381 and close(rows[1].w, 0.909091) and close(rows[1].ev, 0.05)


def test_name_clash_gets_hist_suffix(spark, logs):
    board = spark.createDataFrame([(31, "OAK", "points", 6.5)], "player_id bigint, team string, market string, line double")
    out = PropScorer().fit(logs).score(board)
    assert "team_hist" in out.columns and out.first().team == "OAK"


def test_target_minutes_emits_each_name_once(logs):
    cols = training_features(logs, "minutes", (3, 3)).columns
    assert len(cols) == len(set(cols))


@pytest.mark.parametrize("mean, line, expected", [
    (10, 10, (0.457930, 0.125110, 0.416960)), (10, 10.25, (0.583040, 0.0, 0.416960)),
    (13.5, 13, (0.409333, 0.108914, 0.481753)), (2.5, 0, (0.0, 0.082085, 0.917915)),
    (2.5, -0.5, (0.0, 0.0, 1.0)), (0, 0, (0.0, 1.0, 0.0)), (0, 0.5, (1.0, 0.0, 0.0)),
    (800, 800.5, (0.509402, 0.0, 0.490598)),
])
def test_outcome_probabilities(spark, mean, line, expected):
    frame = spark.createDataFrame([(float(mean), float(line))], "projected_mean double, line double")
    r = with_outcome_probabilities(frame).first()
    got = (r.prob_under, r.prob_push, r.prob_over)
    assert all(close(g, e) for g, e in zip(got, expected)), got
    assert math.isclose(sum(got), 1.0, abs_tol=1e-12)


def test_rates_lie_between_player_mean_and_league_mean(spark):
    import random

    rnd = random.Random(3)
    rows = [(f"2025-05-{d:02d}", p, "P", "T", "O", 30, rnd.randint(0, 40)) for p in range(1, 9) for d in range(1, 15)]
    fitted = PropScorer().fit(spark.createDataFrame(rows, LOG_SCHEMA))
    for r in fitted.rates().collect():
        own = r.points_sum / r.games
        lo, hi = sorted([own, fitted.league_mean])
        assert lo - 1e-9 <= r.poisson_mean <= hi + 1e-9


def test_input_order_does_not_change_the_fit(spark, logs, board):
    a = PropScorer().fit(logs).score_ranked(board).orderBy("edge_rank").collect()
    shuffled = spark.createDataFrame(list(reversed(LOGS)), LOG_SCHEMA).repartition(3)
    b = PropScorer().fit(shuffled).score_ranked(board).orderBy("edge_rank").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


@pytest.mark.parametrize("partitions", [2, 5, 13])
def test_segmented_features_equal_one_segment(spark, partitions):
    import random

    rnd = random.Random(partitions)
    # Made-up logs: one player holds most rows, with nulls, repeats and same-day games.
    rows = []
    for i in range(120):
        pid = 1 if i % 4 else 2 + i % 3
        day = f"2024-{5 + i % 4}-{1 + (i * 7) % 28}" if i % 17 else None
        pts = None if i % 11 == 0 else rnd.randint(0, 30)
        rows.append((day, pid, "P", "T", "O", rnd.randint(10, 40), pts, i % 9, 1000 + i))
    rows += rows[:5]
    schema = LOG_SCHEMA + ", game_id bigint, log_id bigint"
    logs = spark.createDataFrame(rows, schema)
    whole = training_features(logs, "points", (3, 5, 10), partitions=1)
    split = training_features(logs, "points", (3, 5, 10), partitions=partitions)
    key = lambda r: (r.player_id, r.seq)
    a, b = sorted(whole.collect(), key=key), sorted(split.collect(), key=key)
    assert len(a) == len(b) == len(rows)
    for x, y in zip(a, b):
        for f in whole.columns:
            u, v = x[f], y[f]
            assert (u is None and v is None) or u == v or (isinstance(u, float) and abs(u - v) < 1e-9), (f, x, y)


def test_shuffle_join_path_prices_the_same(spark, monkeypatch):
    from edgeboard.operators import board as board_ops
    from edgeboard.plans import scoring_jobs
    from tests.conftest import tables

    folder = tables("sf0.001")
    expected = sorted(tuple(r) for r in scoring_jobs.score_props_poisson(spark, folder).collect())
    monkeypatch.setattr(board_ops, "BROADCAST_MAX_ROWS", 0)
    settings = {k: spark.conf.get(k) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted(tuple(r) for r in scoring_jobs.score_props_poisson(spark, folder).collect())
    finally:
        for k, v in settings.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected


def test_changing_a_game_never_changes_its_own_or_earlier_features(spark):
    import random

    rnd = random.Random(5)
    # Made-up history of three players over thirty dates.
    rows = [(f"2024-06-{d:02d}", p, "P", "T", "O", rnd.randint(10, 40), rnd.randint(0, 35))
            for p in (1, 2, 3) for d in range(1, 31)]
    changed = list(rows)
    i = 12
    changed[i] = rows[i][:5] + (99, 77)
    before = {(r.player_id, r.seq): r for r in training_features(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    after = {(r.player_id, r.seq): r for r in training_features(spark.createDataFrame(changed, LOG_SCHEMA)).collect()}
    feats = [c for c in training_features(spark.createDataFrame(rows[:1], LOG_SCHEMA)).columns
             if c.endswith(("_prev", "_avg")) or "_roll" in c]
    for (pid, seq), r in before.items():
        if pid == 1 and seq <= i + 1:
            assert all(r[f] == after[(pid, seq)][f] for f in feats), (pid, seq)
    assert before[(1, i + 2)].points_prev != after[(1, i + 2)].points_prev


def test_probabilities_sum_to_one_for_random_lines(spark):
    import random

    rnd = random.Random(9)
    pairs = [(rnd.uniform(0, 60), rnd.choice([rnd.randint(0, 70) + 0.5, float(rnd.randint(0, 70)), rnd.uniform(0, 70)]))
             for _ in range(3000)]
    out = with_outcome_probabilities(spark.createDataFrame(pairs, "projected_mean double, line double")).collect()
    for r in out:
        assert min(r.prob_under, r.prob_push, r.prob_over) >= 0.0
        assert math.isclose(r.prob_under + r.prob_push + r.prob_over, 1.0, abs_tol=1e-12)
        if r.line != math.floor(r.line):
            assert r.prob_push == 0.0


def test_csv_columns_are_read_by_name(spark, tmp_path):
    (tmp_path / "logs.csv").write_text("points,minutes,opponent,team,player_name,player_id,game_date\n" + "".join(f"{p},{m},{o},{t},{n},{i},{d}\n" for d, i, n, t, o, m, p in LOGS))
    (tmp_path / "board.csv").write_text("under_odds,line,market,over_odds,player_id,note\n-145,21.5,points,120,32,007\n-115,8.5,points,-105,31,\"\"\n,9.5,points,-105,31,\n")
    out = files.score_files(spark, f"{tmp_path}/logs.csv", f"{tmp_path}/board.csv", f"{tmp_path}/scored").collect()
    assert {(r.player_id, r.over_odds, r.under_odds, r.note) for r in out} == {(32, 120, -145, "007"), (31, -105, -115, ""), (31, -105, None, None)}
    (tmp_path / "bad.csv").write_text("player_id,line\n31,8.5\n")
    with pytest.raises(ValueError, match="no market"):
        files.score_files(spark, f"{tmp_path}/logs.csv", f"{tmp_path}/bad.csv", f"{tmp_path}/none")


def test_board_without_known_markets_gives_no_rows(spark):
    logs = read_table(spark, tables("sf0.001"), "game_logs")
    board = read_table(spark, tables("sf0.001"), "prop_board").where("false")
    assert score_markets(logs, board, {"points": F.col("points")}).count() == 0
