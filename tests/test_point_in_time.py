"""Noon models when box scores arrive in any order and corrections move games to other days."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import duckdb

from edgeboard.plans.oracle_sql import POINT_IN_TIME_SQL
from edgeboard.plans.point_in_time import backtest_point_in_time
from edgeboard.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows


def test_any_order_of_arrival_equals_a_fit_per_slate(spark, tmp_path):
    draw, first = random.Random(5), datetime(2025, 6, 1, 12, tzinfo=timezone.utc)
    logs = []
    for player in range(6):
        for game in range(14):
            for _ in range(draw.choice([1, 1, 2, 3])):
                day = draw.choice([None, f"2025-06-{1 + game:02d}", f"2025-06-{1 + game:02d}", f"2025-05-{draw.randint(1, 30):02d}"])
                arrived = first + timedelta(hours=12 * draw.randint(0, 40))  # often at noon itself
                logs.append((len(logs), game, day, player, draw.choice([None, 0, 7, 12, 20]), arrived))
    board = [
        (i, first - timedelta(days=9), 1 + i % 13, date(2025, 5, 31) + timedelta(days=draw.randint(0, 22)), draw.randint(0, 6), "points", 8.5 + i % 4 / 2, draw.choice([None, 0, 110]), -120)
        for i in range(120)
    ]
    moves = [
        (i, draw.randint(0, 119), first + timedelta(hours=12 * draw.randint(0, 30)), first + timedelta(hours=12 * draw.randint(0, 30)), draw.choice(["open", "open", "suspended"]), draw.choice([None, 9.5, 10.0]), 105, 0)
        for i in range(80)
    ]
    given = {
        "game_logs": (logs, "log_id game_id game_date player_id points ingested_at"),
        "prop_board": (board, "prop_id posted_at game_id slate_date player_id market line over_odds under_odds"),
        "line_moves": (moves, "move_id prop_id moved_at received_at status line over_odds under_odds"),
    }
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, (rows, columns) in given.items():
        types = dict(c.split() for c in SCHEMAS[name].split(", "))
        spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns.split())).write.parquet(f"{tmp_path}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    expected = con.execute(POINT_IN_TIME_SQL).fetchall()
    assert len(expected) > 30
    assert_same_rows([tuple(r) for r in backtest_point_in_time(spark, str(tmp_path)).collect()], expected)
