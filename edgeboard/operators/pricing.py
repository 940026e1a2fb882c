"""Pricing of projected means against lines and odds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeboard.functions.odds import expected_value, implied_probability, odds_profit
from edgeboard.functions.poisson import (
    band,
    cdf_from_fold,
    checked_line,
    fold_terms,
    probabilities_from_pair,
)


def _with_cdf_pair(frame: DataFrame, n: Column, lam: Column, keep: list[str]) -> DataFrame:
    """Adds ``_n``, ``_lam`` and ``_pair = (cdf, cdf_prev)`` in three small projections.

    The band bounds are plain columns, the fold is its own projection and the
    guards read its result, so every expression stays small for the optimiser
    and the fold runs once per row.
    """
    base = frame.select(*keep, n.cast("long").alias("_n"), lam.cast("double").alias("_lam"))
    start, upper = band(F.col("_lam"))
    bounded = base.select(
        "*", start.alias("_start"), upper.alias("_upper"), F.log(F.col("_lam")).alias("_log_lam"),
    )
    last = F.greatest(F.least(F.col("_n"), F.col("_upper")), F.col("_start"))
    folded = bounded.select(
        *keep, "_n", "_lam",
        fold_terms(F.col("_start"), last, F.col("_lam"), F.col("_log_lam")).alias("_total"),
    )
    return folded.select(*keep, "_n", "_lam", cdf_from_fold(F.col("_n"), F.col("_lam"), F.col("_total")).alias("_pair"))


def with_outcome_probabilities(frame: DataFrame, mean: str = "projected_mean", line: str = "line") -> DataFrame:
    """Adds ``prob_under, prob_push, prob_over`` from one CDF fold per row.

    A null, NaN or infinite line fails the job.
    """
    cols = list(frame.columns)
    checked = frame.select("*", checked_line(F.col(line)).alias("_line"))
    paired = _with_cdf_pair(checked, F.floor(F.col("_line")), F.col(mean), cols + ["_line"])
    probs = probabilities_from_pair(F.col("_line"), F.col("_n"), F.col("_pair"))
    return paired.select(*cols, probs.alias("_probs")).select(
        *cols,
        F.col("_probs.prob_under").alias("prob_under"),
        F.col("_probs.prob_push").alias("prob_push"),
        F.col("_probs.prob_over").alias("prob_over"),
    )


def with_edge(frame: DataFrame, mean: str = "projected_mean", line: str = "line") -> DataFrame:
    """Signed distance of the mean from the line; positive favours the over."""
    return frame.withColumn("edge_to_line", F.col(mean) - F.col(line).cast("double"))


def with_odds_columns(frame: DataFrame) -> DataFrame:
    """Break-even probability and one-unit EV of each side whose odds column exists."""
    cols = {}
    if "over_odds" in frame.columns:
        cols["implied_prob_over"] = implied_probability(F.col("over_odds"))
        cols["ev_over"] = expected_value(F.col("prob_over"), F.col("prob_under"), F.col("over_odds"))
    if "under_odds" in frame.columns:
        cols["implied_prob_under"] = implied_probability(F.col("under_odds"))
        cols["ev_under"] = expected_value(F.col("prob_under"), F.col("prob_over"), F.col("under_odds"))
    return frame.withColumns(cols) if cols else frame


def price_lines(frame: DataFrame, mean: str = "projected_mean") -> DataFrame:
    """Probabilities, edge and (where odds exist) break-even and EV columns."""
    return with_odds_columns(with_edge(with_outcome_probabilities(frame, mean), mean))


def with_profits(frame: DataFrame) -> DataFrame:
    """Profit per unit stake of each side at its American odds."""
    return frame.withColumns({
        "over_profit": odds_profit(F.col("over_odds")),
        "under_profit": odds_profit(F.col("under_odds")),
    })


def with_poisson_cdf(frame: DataFrame, n: str, lam: str, out: str = "cdf") -> DataFrame:
    """Adds ``out = P(X <= n)`` for ``X ~ Poisson(lam)``, one fold per row."""
    cols = list(frame.columns)
    paired = _with_cdf_pair(frame, F.col(n), F.col(lam), cols)
    return paired.select(*cols, F.col("_pair.cdf").alias(out))
