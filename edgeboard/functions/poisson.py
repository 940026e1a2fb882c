"""Poisson probabilities as native Spark columns.

Spark has no gamma function, so the CDF is a fold that adds the probability
mass of each term, each computed from its logarithm
``ln p(i) = -lam + i ln(lam) - ln(i!)``. Working in logs keeps large means
exact (``exp(-800)`` underflows, its log does not). Terms further than 40 standard deviations from the mean are below 1e-300
of the total, so the fold covers only ``[start, upper]`` around the mean; the
mass it skips cannot change a double.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the summed band around the mean, in standard deviations, and the
# mean above which the band's lower end leaves zero.
_TAIL_SDS = 40.0
_LOWER_BAND_FROM = 2500.0


def _stirling_log_factorial(x: Column) -> Column:
    """``ln(x!)`` by Stirling's series; accurate to ~1e-17 for ``x >= 500``."""
    x = x.cast("double")
    return (
        x * F.log(x) - x + 0.5 * F.log(2.0 * F.pi() * x)
        + 1.0 / (12.0 * x) - 1.0 / (360.0 * F.pow(x, 3))
    )


def log_factorial(n: Column) -> Column:
    """``ln(n!)`` for a non-negative integer column (null stays null)."""
    exact = F.aggregate(
        F.sequence(F.lit(2).cast("long"), n.cast("long")),
        F.lit(0.0),
        lambda acc, i: acc + F.log(i.cast("double")),
    )
    return (
        F.when(n.isNull(), F.lit(None).cast("double"))
        .when(n < 2, F.lit(0.0))
        .when(n <= 1000, exact)
        .otherwise(_stirling_log_factorial(n))
    )


def poisson_log_pmf(n: Column, lam: Column) -> Column:
    """``ln P(X = n)`` for ``X ~ Poisson(lam)``, ``lam > 0``."""
    return n.cast("double") * F.log(lam) - lam - log_factorial(n)


def _clamp01(x: Column) -> Column:
    return F.when(x < 0.0, 0.0).when(x > 1.0, 1.0).otherwise(x)


# ln(i!) for i = 0..29, computed from the gamma function; beyond the table
# Stirling's series with four corrections is exact to ~1e-17.
_LN_FACTORIAL_TABLE = [math.lgamma(i + 1) for i in range(30)]


def ln_factorial_at(i: Column) -> Column:
    """``ln(i!)`` for a non-negative integer column, from the table or Stirling's series."""
    x = i.cast("double")
    series = (
        x * F.log(x) - x + 0.5 * F.log(2.0 * F.pi() * x)
        + 1.0 / (12.0 * x) - 1.0 / (360.0 * F.pow(x, 3)) + 1.0 / (1260.0 * F.pow(x, 5))
        - 1.0 / (1680.0 * F.pow(x, 7))
    )
    table = F.array(*[F.lit(v) for v in _LN_FACTORIAL_TABLE])
    small = F.element_at(table, (F.least(i, F.lit(len(_LN_FACTORIAL_TABLE) - 1)) + 1).cast("int"))
    return F.when(i < len(_LN_FACTORIAL_TABLE), small).otherwise(series)


def log_pmf_term(i: Column, lam: Column, log_lam: Column) -> Column:
    """``ln P(X = i)`` for ``X ~ Poisson(lam)``, given ``ln(lam)``."""
    return -lam + i.cast("double") * log_lam - ln_factorial_at(i)


def fold_terms(start: Column, last: Column, lam: Column, log_lam: Column) -> Column:
    """Sum of ``P(X = i)`` for ``i`` in ``[start, last]``; each term from its own logarithm."""
    return F.aggregate(
        F.sequence(start, last),
        F.lit(0.0),
        lambda acc, i: acc + F.exp(log_pmf_term(i, lam, log_lam)),
    )


def poisson_cdf_fold(n: Column, lam: Column) -> Column:
    """Raw sum of ``P(X = i)`` over the band up to ``n``; see :func:`cdf_from_fold` for guards."""
    n = n.cast("long")
    lam = lam.cast("double")
    start, upper = band(lam)
    return fold_terms(start, F.greatest(F.least(n, upper), start), lam, F.log(lam))


def band(lam: Column) -> tuple[Column, Column]:
    """First and last term of the summed band around the mean."""
    sd = F.sqrt(lam)
    start = F.when(lam > _LOWER_BAND_FROM, F.floor(lam - _TAIL_SDS * sd)).otherwise(F.lit(0)).cast("long")
    upper = F.ceil(lam + _TAIL_SDS * sd + 50.0).cast("long")
    return start, upper


def cdf_from_fold(n: Column, lam: Column, total: Column) -> Column:
    """Struct ``(cdf, cdf_prev)`` = ``(P(X <= n), P(X <= n - 1))`` from a folded sum.

    Checked in order: ``n < 0`` gives 0, then ``lam <= 0`` gives 1. Past the
    summed band the remaining mass is below double precision, so both values
    equal the folded total there; otherwise ``cdf_prev`` is the total less the
    last term. Both are clamped to [0, 1].
    """
    n = n.cast("long")
    lam = lam.cast("double")
    start, upper = band(lam)
    missing = n.isNull() | lam.isNull()
    cdf = (
        F.when(missing, F.lit(None).cast("double"))
        .when(n < 0, 0.0)
        .when(lam <= 0, 1.0)
        .when(n < start, 0.0)
        .otherwise(total)
    )
    prev = (
        F.when(missing, F.lit(None).cast("double"))
        .when(n - 1 < 0, 0.0)
        .when(lam <= 0, 1.0)
        .when(n - 1 < start, 0.0)
        .when(n > upper, total)
        .otherwise(total - F.exp(log_pmf_term(n, lam, F.log(lam))))
    )
    return F.struct(_clamp01(cdf).alias("cdf"), _clamp01(prev).alias("cdf_prev"))


def poisson_cdf_pair(n: Column, lam: Column) -> Column:
    """``(cdf, cdf_prev)`` as one column expression (the fold may be repeated).

    Prefer :func:`with_poisson_cdf` on DataFrames, which computes the fold once.
    """
    return cdf_from_fold(n, lam, poisson_cdf_fold(n, lam))


def poisson_cdf(n: Column, lam: Column) -> Column:
    """``P(X <= n)`` for ``X ~ Poisson(lam)``."""
    return poisson_cdf_pair(n, lam)["cdf"]


def checked_line(line: Column) -> Column:
    """The line as a double; a null, NaN or infinite line fails the job."""
    x = line.cast("double")
    bad = x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
    return F.when(bad, F.raise_error(F.lit("prop line must be a finite number"))).otherwise(x)


def probabilities_from_pair(line: Column, floor_line: Column, pair: Column) -> Column:
    """Struct ``(prob_under, prob_push, prob_over)`` from ``F(f)`` and ``F(f-1)``.

    A whole line has under ``F(f-1)`` and push ``F(f) - F(f-1)``; any other
    line (10.25 included) has under ``F(f)`` and no push. Over is ``1 - F(f)``.
    Each is floored at 0.
    """
    whole = line == floor_line.cast("double")

    def floor0(c: Column) -> Column:
        return F.when(c < 0.0, 0.0).otherwise(c)

    under = F.when(whole, pair["cdf_prev"]).otherwise(pair["cdf"])
    push = F.when(whole, pair["cdf"] - pair["cdf_prev"]).otherwise(F.lit(0.0))
    over = 1.0 - pair["cdf"]
    return F.struct(
        floor0(under).alias("prob_under"),
        floor0(push).alias("prob_push"),
        floor0(over).alias("prob_over"),
    )


def outcome_probabilities(mean: Column, line: Column) -> Column:
    """Single-expression form of :func:`with_outcome_probabilities`."""
    x = checked_line(line)
    f = F.floor(x).cast("long")
    return probabilities_from_pair(x, f, poisson_cdf_pair(f, mean))
