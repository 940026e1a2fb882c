"""Name linkage, sure profits, nightly sheets, bankroll replay and trees with board features."""

from __future__ import annotations

import dataclasses
from datetime import date

import pytest
from pyspark.sql import functions as F

from edgeboard.functions.text import name_key_text
from edgeboard.operators.arbitrage import sure_profits
from edgeboard.operators.linkage import link_names, with_linked_players
from edgeboard.plans import feed_jobs, nightly, tree_jobs
from edgeboard.plans.backtest import replay_bankroll
from edgeboard.plans.oracle_sql import SURE_PROFITS_SQL
from edgeboard.plans.scoring import PropScorer
from edgeboard.settings import BoostedTrees, PropModel
from edgeboard.sources.tables import check_contract
from tests.conftest import assert_same_rows, tables
from tests.test_against_sql import FOLDERS, duck_rows

LOGS = "game_date string, game_id bigint, log_id bigint, player_id bigint, player_name string, team string, opponent string, minutes bigint, points bigint"


def test_names_link_across_spellings(spark):
    # Made-up names for the test.
    players = [(1, "Zoë Núñez"), (1, "NUNEZ, ZOE"), (2, "Ana Lee"), (3, "Amy Lee"), (4, "Kim"), (5, "Bo-Ra de la Cruz"), (6, "Max Orr"), (7, "Max Orr"), (8, None), (9, "李")]
    board = {
        "Núñez, Zoë": (1, 1), "Z. Nunez": (1, 1), " ZOE NUNEZ ": (1, 1), "A. Lee": (2, None), "Lee, A": (2, None), "Ana LEE": (1, 2),
        "K": (0, None), "B. Cruz": (0, None), "B. Ra De La Cruz": (1, 5), "Bo Ra de la Cruz": (1, 5),
        "Max Orr": (2, None), "": (0, None), "李": (0, None), "Nobody, At, All": (0, None), None: (0, None),
    }
    lines = [(100 + i // 2, name) for i, name in enumerate(n for n in board for _ in range(2))] + [(999, "A. Lee")]
    logs = spark.createDataFrame(players, "player_id long, player_name string")
    props = spark.createDataFrame(lines, "prop_id long, player_name string")
    out = {r["board_name"]: r for r in link_names(props, logs).collect()}
    assert {n: (r["candidates"], r["player_id"]) for n, r in out.items()} == board
    assert out["A. Lee"]["lines"] == 2 and out[""]["lines"] == 1
    assert {r["player_name"]: r["player_id"] for r in with_linked_players(props.withColumn("player_id", F.lit(77)), logs).collect()} == {n: p for n, (_, p) in board.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_links_equal_a_plain_search(spark, folder):
    _, players = duck_rows(folder, "SELECT DISTINCT player_id, player_name FROM game_logs")
    _, names = duck_rows(folder, "SELECT player_name, count(DISTINCT prop_id) FROM prop_board GROUP BY 1")
    keys = [(p, (name_key_text(n) or "").split()) for p, n in players]
    expected = []
    for name, lines in names:
        words = name_key_text(name).split()
        found = {p for p, k in keys if k and k == words}
        if not found and len(words) > 1 and len(words[0]) == 1:
            found = {p for p, k in keys if k and k[0][0] == words[0] and k[1:] == words[1:]}
        expected.append((name, lines, len(found), min(found) if len(found) == 1 else None))
    assert_same_rows([tuple(r) for r in feed_jobs.link_board_players(spark, tables(folder)).collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sure_profits_equal_all_pairs(spark, folder):
    columns, expected = duck_rows(folder, SURE_PROFITS_SQL)
    found = feed_jobs.cross_book_arbitrage(spark, tables(folder))
    assert_same_rows([tuple(r) for r in found.select(*columns).collect()], expected)


def test_sure_profit_pairs_and_fair_prices(spark):
    rows = [
        (1, "a", 10.5, 110, -110), (2, "a", 10.5, None, -110),  # costs exactly 1
        (3, "b", 8.5, 120, 0), (4, "b", 9.5, -150, 105), (5, "b", 7.5, 300, 300),
        (6, "c", 9.5, 150, None), (7, "c", 8.5, None, 150),  # the under is lower than the over
        (8, "d", None, 200, 200), (9, "d", float("nan"), 200, 200),
    ]
    lines = spark.createDataFrame([(1, 1, *r) for r in rows], "game_id long, player_id long, prop_id long, market string, line double, over_odds long, under_odds long")
    found = {r["market"]: r for r in sure_profits(lines).collect()}
    assert set(found) == {"b"} and (found["b"]["over_prop_id"], found["b"]["under_prop_id"]) == (5, 5)
    assert found["b"]["sure_profit"] == pytest.approx(1.0)


def test_a_rerun_replaces_the_sheets(spark, tmp_path):
    day = date(2025, 9, 16)
    logs = [(f"2025-06-{d:02d}", d, 100 * p + d, p, f"P{p}", "T", "O", 30, 10 + p) for p in (1, 2) for d in range(1, 8)]
    stats = {c: F.col("points") for c in ("rebounds", "assists", "threes_made", "steals")}
    spark.createDataFrame(logs, LOGS).withColumns(stats).withColumn("ingested_at", F.current_timestamp()).write.parquet(f"{tmp_path}/game_logs.parquet")
    board = [(1, day, 1, "points", 10.5, 110, -120), (2, date(2025, 9, 17), 2, "pts_reb_ast", 9.5, None, -120), (3, day, 9, "points", 11.5, 110, None),
             (4, day, 1, "points", float("nan"), 110, -120), (5, day, 1, "points", 9.5, 0, -120), (6, date(2025, 9, 1), 1, "points", 9.5, 110, -120), (7, day, 1, "Points", 9.5, 110, -120)]
    props = spark.createDataFrame(board, "prop_id long, slate_date date, player_id long, market string, line double, over_odds long, under_odds long").withColumn("sportsbook", F.lit("b"))
    props.write.parquet(f"{tmp_path}/prop_board.parquet")
    move = "move_id long, prop_id long, moved_at timestamp, status string, line double, over_odds long, under_odds long"
    spark.createDataFrame([], move).write.parquet(f"{tmp_path}/line_moves.parquet")
    first = [tuple(r) for r in nightly.write_slate_sheets(spark, str(tmp_path), f"{tmp_path}/out", day).collect()]
    assert sorted(r[3] for r in first) == [1, 2, 3]
    assert {r["prop_id"]: r["reason"] for r in nightly.read_set_aside(spark, f"{tmp_path}/out", day).collect()} == {4: "line_not_finite", 5: "zero_odds"}
    again = nightly.write_slate_sheets(spark, str(tmp_path), f"{tmp_path}/out", day)
    assert_same_rows([tuple(r) for r in again.collect()], first)
    assert nightly.write_slate_sheets(spark, str(tmp_path), f"{tmp_path}/out", date(2026, 1, 1)).count() == 0
    assert nightly.read_sheets(spark, f"{tmp_path}/out", day).count() == 3


def test_bankroll_equals_a_loop_and_later_slates_change_nothing(spark):
    rows = []
    for i in range(60):
        rows.append((i, date(2025, 5, 1 + i // 6), 10.0 + i % 2 / 2, 0.3 + i % 5 / 10, 0.6 - i % 5 / 10, [110, None, -150][i % 3], [None, 120, -105, 100][i % 4], 10 + (i * 7) % 3 - 1))
    schema = "prop_id long, slate_date date, line double, prob_over double, prob_under double, over_odds long, under_odds long, actual long"
    gain = lambda o: o / 100 if o > 0 else 100 / -o
    days, bank, top = {}, 0.0, 0.0
    for _, day, line, over, under, o, u, actual in rows:
        ev = [(p * gain(x) - q, side, x) for p, q, side, x in ((over, under, 1, o), (under, over, 0, u)) if x is not None]
        if ev and max(ev)[0] > 0:
            _, side, odds = max(ev)
            won = 0.0 if actual == line else gain(odds) if (actual > line) == bool(side) else -1.0
            bets, profit = days.get(day, (0, 0.0))
            days[day] = bets + 1, profit + won
    expected = []
    for day, (bets, profit) in sorted(days.items()):
        bank += profit
        top = max(top, bank)
        expected.append((day, bets, profit, bank, top - bank))
    assert_same_rows([tuple(r) for r in replay_bankroll(spark.createDataFrame(rows, schema)).collect()], expected)
    assert_same_rows([tuple(r) for r in replay_bankroll(spark.createDataFrame(rows[:36], schema)).collect()], expected[: sum(d[0] <= date(2025, 5, 6) for d in expected)])


def _made_up_logs(spark):
    """Players who score half a point a minute, whatever they did before."""
    rows = [
        (f"2025-06-{d:02d}", d, 100 * p + d, p, f"P{p}", "T", "O", minutes, minutes // 2)
        for p in range(1, 31) for d in range(1, 25) for minutes in [(p * 13 + d * 17) % 40]
    ]
    return spark.createDataFrame(rows, LOGS)


def test_the_board_can_supply_a_tree_feature(spark):
    logs = _made_up_logs(spark)
    lines = [(1, 1, "points", 9.5, 4.0), (2, 1, "points", 9.5, 38.0), (3, 2, "points", 9.5, None), (4, 99, "points", 9.5, 38.0), (4, 99, "points", 9.5, 38.0)]
    board = spark.createDataFrame(lines, "prop_id long, player_id long, market string, line double, minutes double")
    settings = PropModel("points", fit=BoostedTrees(trees=60, learning_rate=0.1, row_share=1.0, feature_share=1.0, features=("points_roll10", "minutes")))
    fitted = PropScorer(settings).fit(logs)
    out = {r["prop_id"]: r for r in fitted.score_ranked(board).collect()}
    assert fitted.score_ranked(board).count() == 5
    assert out[1]["projected_mean"] < 5 and out[2]["projected_mean"] > 15 and out[4]["projected_mean"] > 15
    assert out[3]["minutes"] is None and out[3]["projected_mean"] < 5 and out[4]["points_roll10"] is None
    with pytest.raises(ValueError, match="minutes"):
        fitted.score_ranked(board.drop("minutes"))
    absent = dataclasses.replace(settings, fit=dataclasses.replace(settings.fit, features=("points_roll10", "altitude")))
    with pytest.raises(ValueError, match="altitude"):
        PropScorer(absent).fit(logs)
    with pytest.raises(ValueError, match="no complete"):
        PropScorer(settings).fit(logs.where("points is null"))


def test_tree_projection_and_holdout(spark):
    few = dataclasses.replace(tree_jobs.TREES, fit=BoostedTrees(trees=20, learning_rate=0.2))
    folder = tables("sf0.001")
    projected = tree_jobs.boosted_projection(spark, folder, few).collect()
    _, players = duck_rows("sf0.001", "SELECT DISTINCT player_id FROM game_logs")
    assert sorted(r["player_id"] for r in projected) == sorted(p for p, in players)
    assert all(r["projected_points"] >= 0 for r in projected) and len({r["projected_points"] for r in projected}) > 3
    errors = {r["model"]: r for r in tree_jobs.boosted_holdout_evaluation(spark, folder, few).collect()}
    assert errors["boosted"]["rows"] == errors["poisson"]["rows"] > 0
    assert 0 < errors["boosted"]["mae"] <= errors["boosted"]["rmse"] < 1.5 * errors["poisson"]["rmse"]


def test_number_columns_must_be_numbers(spark):
    rows = spark.createDataFrame([("1", "2", "3")], "player_id string, minutes string, points string")
    with pytest.raises(ValueError, match="minutes is not a number, points is not a number"):
        check_contract(rows, ["player_id", "minutes", "points"], "game_logs")
