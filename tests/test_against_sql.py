"""Every job with an SQL statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from edgeboard.plans import backtest, feed_jobs, form_jobs, nightly, point_in_time, report_jobs, scoring_jobs
from edgeboard.plans.oracle_sql import ORACLE_SQL
from tests.conftest import assert_same_rows, tables

def fit_then_score_from_store(spark, folder):
    scoring_jobs.fit_poisson_model(spark, folder)
    return scoring_jobs.score_board_from_saved_model(spark, folder)


JOBS = {
    "score_props_poisson": scoring_jobs.score_props_poisson,
    "score_player_points_label": scoring_jobs.score_player_points_label,
    "parse_game_date": form_jobs.parse_game_date,
    "chronological_order": form_jobs.chronological_order,
    "games_played_entering": form_jobs.games_played_entering,
    "previous_game": form_jobs.previous_game,
    "expanding_mean": form_jobs.expanding_mean,
    "rolling_mean": form_jobs.rolling_mean,
    "min_history_filter": form_jobs.min_history_filter,
    "training_features": form_jobs.training_features,
    "latest_game": form_jobs.latest_game,
    "career_summary": form_jobs.career_summary,
    "trailing_mean": form_jobs.trailing_mean,
    "next_game_features": form_jobs.next_game_features,
    "zero_impute": form_jobs.zero_impute,
    "complete_cases": form_jobs.complete_cases,
    "poisson_cdf": form_jobs.poisson_cdf,
    "fit_poisson_model": scoring_jobs.fit_poisson_model,
    "league_mean": scoring_jobs.league_mean,
    "market_filter": scoring_jobs.market_filter,
    "attach_features": scoring_jobs.attach_features,
    "poisson_projection": scoring_jobs.poisson_projection,
    "outcome_probabilities": scoring_jobs.outcome_probabilities,
    "edge_to_line": scoring_jobs.edge_to_line,
    "expected_value": scoring_jobs.expected_value,
    "rank_by_edge": scoring_jobs.rank_by_edge_job,
    "score_board_from_saved_model": fit_then_score_from_store,
    "top_edges_per_slate": report_jobs.top_edges_per_slate,
    "best_ev_per_player": report_jobs.best_ev_per_player,
    "clean_game_logs": feed_jobs.clean_game_logs,
    "upsert_game_logs": feed_jobs.upsert_game_logs,
    "clean_prop_board": feed_jobs.clean_prop_board,
    "validate_prop_board": feed_jobs.validate_prop_board,
    "current_board_prices": feed_jobs.current_board_prices,
    "line_movement_summary": feed_jobs.line_movement_summary,
    "closing_line_value": feed_jobs.closing_line_value,
    "odds_profit": feed_jobs.odds_profit,
    "implied_probability": feed_jobs.implied_probability,
    "book_margin_by_sportsbook": feed_jobs.book_margin_by_sportsbook,
    "best_price_per_line": feed_jobs.best_price_per_line,
    "board_history_coverage": report_jobs.board_history_coverage,
    "board_team_mismatch": report_jobs.board_team_mismatch,
    "feed_lateness_report": report_jobs.feed_lateness_report,
    "settle_props": backtest.settle_props,
    "score_props_clean_poisson": scoring_jobs.score_props_clean_poisson,
    "score_all_markets": scoring_jobs.score_all_markets,
    "score_combined_stat": scoring_jobs.score_combined_stat,
    "backtest_walk_forward": backtest.backtest_walk_forward,
    "bankroll_replay": backtest.bankroll_replay,
    "nightly_slate_run": nightly.nightly_slate_run,
    "calibration_by_decile": backtest.calibration_by_decile,
    "edge_bucket_results": backtest.edge_bucket_results,
    "shrinkage_grid_holdout": backtest.shrinkage_grid_holdout,
    "score_current_board": feed_jobs.score_current_board,
    "score_board_as_of_slate": backtest.score_board_as_of_slate,
    "calibration_by_market": backtest.calibration_by_market,
    "closing_line_value_of_picks": feed_jobs.closing_line_value_of_picks,
    "price_history": feed_jobs.price_history,
    "consensus_value": feed_jobs.consensus_value,
    "regrade_corrected_lines": backtest.regrade_corrected_lines,
    "unsettled_lines": backtest.unsettled_lines,
    "score_props_matchup": scoring_jobs.score_props_matchup,
    "backtest_point_in_time": point_in_time.backtest_point_in_time,
}

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(tables(f))]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("game_logs", "prop_board", "line_moves"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables(folder)}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def test_every_oracle_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, name):
    cols, expected = duck_rows(folder, ORACLE_SQL[name])
    if "prob_over" in cols and "line" in cols and any(r[cols.index("line")] is None for r in expected):
        # A line without a finite threshold must stop a pricing job.
        with pytest.raises(Exception, match="finite"):
            JOBS[name](spark, tables(folder)).collect()
        return
    frame = JOBS[name](spark, tables(folder))
    assert frame.columns == cols, f"columns {frame.columns} != {cols}"
    actual = [tuple(r) for r in frame.collect()]
    assert_same_rows(actual, expected)
