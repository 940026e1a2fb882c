"""What jobs read and store: pruned scans, filters that reach them, and models kept for later sessions."""

from __future__ import annotations

import dataclasses
import re

import pytest
from pyspark.sql import functions as F

from edgeboard.operators.order import chronological_order
from edgeboard.plans import feed_jobs, scoring_jobs, tree_jobs
from tests.conftest import tables

FEW_TREES = dataclasses.replace(tree_jobs.TREES, fit=dataclasses.replace(tree_jobs.TREES.fit, trees=3))


def _board_scan(frame) -> str:
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return next(line for line in plan.splitlines() if "FileScan" in line and "prop_board" in line)


def test_market_filter_and_columns_reach_the_board_scan(spark):
    scan = _board_scan(feed_jobs.closing_line_value(spark, tables("sf0.001")))
    assert "EqualTo(market,points)" in scan
    read = re.search(r"ReadSchema: struct<(.*)>", scan)[1]
    assert "player_name" not in read and "sportsbook" not in read


def test_missing_models_fail_instead_of_training(spark, tmp_path):
    nowhere = str(tmp_path / "none")
    with pytest.raises(FileNotFoundError):
        scoring_jobs.score_board_from_store(spark, tables("sf0.001"), nowhere)
    with pytest.raises(FileNotFoundError):
        tree_jobs.score_board_from_trees(spark, tables("sf0.001"), nowhere)


def test_stored_trees_price_the_board(spark, tmp_path):
    store, folder = str(tmp_path / "trees"), tables("sf0.001")
    features = tree_jobs.fit_boosted_model_to(spark, folder, store, FEW_TREES).collect()
    assert [r["position"] for r in features] == list(range(1, len(features) + 1))
    scored = tree_jobs.score_board_from_trees(spark, folder, store, FEW_TREES)
    points = spark.read.parquet(f"{folder}/prop_board.parquet").where("market = 'points'")
    assert scored.count() == points.count()
    assert scored.where("projected_mean < 0 or projected_mean is null").isEmpty()


def test_a_dominant_player_is_numbered_without_gaps(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(F.lit(-1)).alias("player_id"),
        F.col("id").alias("log_id"),
        (F.col("id") % 700).alias("game_id"),
        F.date_format(F.date_add(F.lit("2024-01-01"), (F.col("id") % 90).cast("int")), "yyyy-MM-dd").alias("game_date"),
    )
    found = [r for r in chronological_order(rows).collect() if r["player_id"] == -1]
    found.sort(key=lambda r: r["seq"])
    assert [r["seq"] for r in found] == list(range(1, 3001))
    order = [(r["game_date"], r["game_id"], r["log_id"]) for r in found]
    assert order == sorted(order)
