"""Jobs whose output is approximate or learned, checked against exact or brute-force results."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import duckdb
import pytest

from edgeboard.plans import form_jobs, report_jobs, scoring_jobs, tree_jobs
from tests.conftest import tables


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("game_logs", "prop_board", "line_moves"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables(folder)}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_distinct_player_estimates_within_bounds(spark, folder):
    exact = {(b, d): (r, p) for b, d, r, p in duck(
        folder, "SELECT sportsbook, slate_date, count(*), count(DISTINCT player_id) FROM prop_board GROUP BY ALL")}
    got = report_jobs.approx_distinct_players(spark, tables(folder)).collect()
    assert len(got) == len(exact)
    for row in got:
        rows, players = exact[(row.sportsbook, row.slate_date)]
        assert row.rows == rows
        assert abs(row.players - players) <= 0.05 * players


def test_edge_quantiles_within_bounds(spark):
    folder = tables("sf0.01")
    edges = defaultdict(list)
    for r in scoring_jobs.edge_to_line(spark, folder).join(
            scoring_jobs.market_filter(spark, folder).select("prop_id", "sportsbook").dropDuplicates(["prop_id"]),
            "prop_id").collect():
        edges[r.sportsbook].append(r.edge_to_line)
    for row in report_jobs.approx_edge_quantiles(spark, folder).collect():
        values = sorted(edges[row.sportsbook])
        assert row.lines == len(values)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert any(math.isclose(v, x, rel_tol=1e-12, abs_tol=1e-12) for x in values)
            if len(values) < 100:
                assert math.isclose(v, values[math.ceil(q * len(values)) - 1], abs_tol=1e-12)
            else:
                share = sum(1 for x in values if x <= v + 1e-12) / len(values)
                assert abs(share - q) <= 0.01


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_name_conflicts_match_brute_force(spark, folder):
    names = defaultdict(set)
    counts = defaultdict(lambda: [0, 0])
    for table, slot in (("game_logs", 0), ("prop_board", 1)):
        for pid, name in duck(folder, f"SELECT player_id, player_name FROM {table}"):
            names[pid].add(name)
            counts[pid][slot] += 1

    def normal(text):
        return " ".join(unicodedata.normalize("NFC", text).split()).casefold()

    got = {r.player_id: r for r in report_jobs.player_name_conflicts(spark, tables(folder)).collect()}
    assert set(got) == set(names)
    for pid, spellings in names.items():
        row = got[pid]
        assert row.raw_names == len(spellings)
        assert row.normal_names == len({normal(s) for s in spellings})
        assert (row.log_rows, row.board_rows) == tuple(counts[pid])


def test_numeric_features_list_the_leak(spark):
    got = [r.column_name for r in form_jobs.numeric_features(spark, tables("sf0.001")).orderBy("position").collect()]
    assert got[:3] == ["log_id", "game_id", "season"]
    assert "minutes" in got and "points" not in got and "player_id" not in got
    assert got[-11:] == form_jobs.FEATURES


def test_boosted_board_is_priced_like_the_poisson_board(spark):
    folder = tables("sf0.001")
    boosted = tree_jobs.score_props_boosted(spark, folder)
    poisson = scoring_jobs.score_props_poisson(spark, folder)
    assert boosted.columns == poisson.columns
    rows = boosted.collect()
    assert len(rows) == poisson.count()
    assert all(r.projected_mean is not None and r.projected_mean >= 0 for r in rows)
    assert sorted(r.edge_rank for r in rows) == list(range(1, len(rows) + 1))
    unknown = {r.projected_mean for r in rows if r.games_played_entering is None}
    assert len(unknown) <= 1


def test_trees_beat_a_constant_on_a_planted_signal(spark):
    import dataclasses
    import random

    from pyspark.sql import functions as F

    from edgeboard.plans.trees import fit_tree_model, predict_floor0, training_rows

    rnd = random.Random(11)
    # Made-up players whose scoring level differs, so past form predicts points.
    rows = []
    for pid in range(1, 41):
        level = 5 + pid
        for day in range(1, 29):
            rows.append((f"2025-06-{day:02d}", pid, f"P{pid}", "T", "O", 20 + pid % 7, max(0, level + rnd.randint(-3, 3))))
    logs = spark.createDataFrame(rows, "game_date string, player_id bigint, player_name string, team string, "
                                       "opponent string, minutes bigint, points bigint")
    settings = dataclasses.replace(tree_jobs.TREES, fit=dataclasses.replace(tree_jobs.TREES.fit, trees=40))
    train = training_rows(logs, settings)
    model = fit_tree_model(train, settings)
    scored = predict_floor0(model, train)
    mean = train.agg(F.avg("points")).first()[0]
    err = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("points")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("points")) ** 2)).alias("constant"),
    ).first()
    assert err.model < 0.5 * err.constant
    assert scored.where(F.col("prediction") < 0).count() == 0


def test_trees_do_not_depend_on_how_rows_are_dealt(spark):
    import dataclasses

    from pyspark.sql import functions as F

    from edgeboard.plans.trees import fit_tree_model, predict_floor0
    from edgeboard.settings import BoostedTrees, PropModel

    rows = spark.range(3000).select(
        (F.col("id") % 37).cast("double").alias("a"), (F.col("id") % 11).cast("double").alias("b"),
        (F.col("id") % 5).cast("double").alias("c")).withColumn("points", F.when(F.col("a") > 20, 9.0).otherwise(2.0) + F.col("b") % 3)
    found = []
    for parts in (1, 5):
        fit = BoostedTrees(trees=52, learning_rate=0.2, features=("a", "b", "c"), partitions=parts)
        model = fit_tree_model(rows, PropModel("points", fit=fit))
        found.append([r.prediction for r in predict_floor0(model, rows.orderBy("a", "b", "c", "points")).collect()])
    assert found[0] == pytest.approx(found[1], abs=1e-6)
    stump = fit_tree_model(rows, PropModel("points", fit=dataclasses.replace(fit, trees=1, depth=1, row_share=1.0, feature_share=1.0)))
    assert (stump.split_feature.tolist(), stump.split_at.tolist()) == ([[0]], [[20.0]])


def test_rows_are_not_cached_anew_for_every_tree(spark, monkeypatch):
    from pyspark import RDD
    from pyspark.sql import functions as F

    from edgeboard.operators.boosting import fit_boosted_trees
    from edgeboard.settings import BoostedTrees

    kept, persist = [], RDD.persist
    monkeypatch.setattr(RDD, "persist", lambda rdd, *level: kept.append(rdd) or persist(rdd, *level))
    rows = spark.range(200).select((F.col("id") % 7).cast("double").alias("a"), F.col("id").cast("double").alias("points"))
    model = fit_boosted_trees(rows, "points", ["a"], BoostedTrees(trees=13, depth=1))
    assert len(model.leaf) == 13
    assert len(kept) == 3
    assert not any(rdd.is_cached for rdd in kept)
