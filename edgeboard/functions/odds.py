"""American-odds arithmetic as Spark columns.

Odds of ``+150`` win 1.5 per unit staked and ``-110`` win 100/110. Odds of 0
are not a price and fail the job; odds strictly between -100 and 100 are
computed by the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _checked(odds: Column) -> Column:
    o = odds.cast("double")
    return F.when(o == 0, F.raise_error(F.lit("American odds of 0 are not a valid price"))).otherwise(o)


def odds_profit(odds: Column) -> Column:
    """Profit per unit staked on a win: ``o/100`` if ``o > 0``, else ``100/|o|``."""
    o = _checked(odds)
    return F.when(o > 0, o / 100.0).otherwise(100.0 / F.abs(o))


def implied_probability(odds: Column) -> Column:
    """Break-even win probability, bookmaker margin left in."""
    o = _checked(odds)
    return F.when(o > 0, 100.0 / (o + 100.0)).otherwise(F.abs(o) / (F.abs(o) + 100.0))


def expected_value(win_probability: Column, loss_probability: Column, odds: Column) -> Column:
    """Expected profit of a one-unit stake; a push refunds the stake and adds 0."""
    return win_probability * odds_profit(odds) - loss_probability
