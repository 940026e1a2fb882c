"""Spark-native pricing of basketball player props.

From a table of box scores the library builds leakage-safe form features,
projects each player's next-game stat (an empirical-Bayes Poisson rate or
gradient-boosted trees), and prices a board of over/under lines with outcome
probabilities, break-even odds, expected value and an edge rank. Every step is
a DataFrame transformation that Spark plans, partitions and shuffles.
"""

from edgeboard.settings import BoostedTrees, Form, PoissonRates, PropModel

__all__ = ["BoostedTrees", "Form", "PoissonRates", "PropModel"]
