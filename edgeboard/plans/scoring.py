"""Fit a projection model on box scores and price a prop board with it.

``PropScorer(settings).fit(game_logs)`` returns an immutable fitted model whose
per-player tables are persisted; ``score(board)`` prices the configured market
and ``score_ranked(board)`` adds the edge rank. Scoring needs one join of the
board to a one-row-per-player table and a projection; ranking a range sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.operators.board import attach_features, market_filter
from edgeboard.operators.form import player_form
from edgeboard.operators.poisson_model import training_totals
from edgeboard.operators.pricing import price_lines, with_edge, with_odds_columns, with_outcome_probabilities
from edgeboard.operators.ranking import rank_rows
from edgeboard.settings import BoostedTrees, PropModel

TRAINING_COLUMNS = ["train_games", "train_sum", "train_values"]
PRICED_COLUMNS = [
    "projected_mean", "prob_under", "prob_push", "prob_over", "edge_to_line",
    "implied_prob_over", "ev_over", "implied_prob_under", "ev_under",
]


def scored_order(columns: list[str]) -> list[str]:
    """Board and feature columns first, then the priced columns in fixed order."""
    head = [c for c in columns if c not in PRICED_COLUMNS and c != "edge_rank"]
    return head + [c for c in PRICED_COLUMNS if c in columns]


def edge_order(frame: DataFrame) -> list:
    """Signed edge, largest first; ``prop_id`` breaks ties when present."""
    order = [F.col("edge_to_line").desc_nulls_last()]
    if "prop_id" in frame.columns:
        order.append(F.col("prop_id").asc_nulls_last())
    return order


def rank_by_edge(scored: DataFrame, name: str = "edge_rank", within: tuple[str, ...] = ()) -> DataFrame:
    """Number priced lines 1, 2, ... by edge, largest first, with no limit."""
    return rank_rows(scored, edge_order(scored), name, within)


@dataclass
class FittedPoisson:
    """Poisson rates plus next-game features, one persisted row per player."""

    settings: PropModel
    card: DataFrame
    players: int
    league_mean: float
    training_rows: int
    value_rows: int = -1
    cached: DataFrame | None = None

    def rates(self) -> DataFrame:
        """``player_id, games, {target}_sum, poisson_mean, league_mean``."""
        return self.card.where(F.col("_rate").isNotNull()).select(
            "player_id",
            F.col("_games").alias("games"),
            F.col("_sum").alias(f"{self.settings.stat}_sum"),
            F.col("_rate").alias("poisson_mean"),
            F.lit(self.league_mean).alias("league_mean"),
        )

    def features(self) -> DataFrame:
        return self.card.drop("_rate", "_games", "_sum")

    def project(self, lines: DataFrame) -> DataFrame:
        """Board lines with next-game features and ``projected_mean``."""
        cols = ["player_id", *[c for c in self.card.columns if c not in ("player_id", "_games", "_sum")]]
        attached = attach_features(lines, self.card.select(*cols), self.players, extra=["_rate"])
        mean = F.coalesce(F.col("_rate"), F.lit(self.league_mean))
        return attached.withColumn("projected_mean", mean).drop("_rate")

    def score(self, board: DataFrame, check_market: bool = True) -> DataFrame:
        market = self.settings.label
        lines = market_filter(board, market) if check_market else board.where(F.col("market") == market)
        return price_lines(self.project(lines))

    def score_ranked(self, board: DataFrame) -> DataFrame:
        """Priced lines with ``edge_rank``; ranks on the edge before the costlier pricing."""
        market = self.settings.label
        projected = with_edge(self.project(market_filter(board, market)))
        ranked = rank_by_edge(projected)
        priced = with_odds_columns(with_outcome_probabilities(ranked))
        return priced.select(*scored_order(priced.columns), "edge_rank")

    def unpersist(self) -> None:
        """Release the cached per-player table."""
        (self.cached if self.cached is not None else self.card).unpersist()


def card_from_form(form: DataFrame, settings: PropModel, league_mean: float) -> DataFrame:
    """Features plus the private rate columns, from a :func:`player_form` table."""
    k = float(settings.fit.prior_games)
    total = F.coalesce(F.col("train_sum"), F.lit(0).cast(form.schema["train_sum"].dataType))
    rate = F.when(
        F.col("train_games") > 0,
        (total + F.lit(k) * F.lit(league_mean)) / (F.col("train_games") + F.lit(k)),
    )
    return form.select(
        *[c for c in form.columns if c not in TRAINING_COLUMNS],
        rate.alias("_rate"),
        F.when(F.col("train_games") > 0, F.col("train_games")).alias("_games"),
        F.when(F.col("train_games") > 0, total).alias("_sum"),
    )


class PropScorer:
    """Fits the configured backend on game logs; see :class:`PropModel`."""

    def __init__(self, settings: PropModel | None = None) -> None:
        self.settings = settings or PropModel()

    def fit(self, game_logs: DataFrame):
        s = self.settings
        if isinstance(s.fit, BoostedTrees):
            from edgeboard.plans.trees import fit_trees

            return fit_trees(game_logs, s)
        form = player_form(game_logs, s.stat, s.form.windows, s.warm_up_games, s.form.tie_break)
        form = form.persist(StorageLevel.MEMORY_AND_DISK)
        totals = training_totals(form)
        card = card_from_form(form, s, totals.league_mean)
        return FittedPoisson(s, card, totals.players, totals.league_mean, totals.training_rows,
                             totals.value_rows, cached=form)


def poisson_fit_table(fitted: FittedPoisson) -> DataFrame:
    """The rate table with the league mean on every row."""
    return fitted.rates()


def fitted_from_rates(
    game_logs: DataFrame, rates: DataFrame, settings: PropModel
) -> FittedPoisson:
    """A fitted Poisson model rebuilt from a stored rate table, without refitting."""
    first = rates.select("league_mean").limit(1).collect()
    if not first:
        raise ValueError("stored rate table is empty")
    mu = float(first[0]["league_mean"])
    s = settings
    feats = player_form(game_logs, s.stat, s.form.windows, None, s.form.tie_break)
    stored = rates.select(
        "player_id",
        F.col("poisson_mean").alias("_rate"),
        F.col("games").alias("_games"),
        F.col(f"{s.stat}_sum").alias("_sum"),
    )
    card = feats.join(stored, "player_id", "left").persist(StorageLevel.MEMORY_AND_DISK)
    players = card.count()
    return FittedPoisson(s, card, players, mu, -1)


__all__ = ["PropScorer", "FittedPoisson", "rank_by_edge"]
