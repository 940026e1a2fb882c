"""What a job projects, from which form, and with which kind of model.

Each part checks itself, so a mistake names the part it is in. The kind of
``fit`` chooses the backend: ``PoissonRates`` or ``BoostedTrees``.
"""

from __future__ import annotations

from dataclasses import dataclass


def _at_least(least: float, **values: float) -> None:
    low = [f"{name} is {value}" for name, value in values.items() if value < least]
    if low:
        raise ValueError(f"{', '.join(low)}; the least is {least:g}")


@dataclass(frozen=True)
class Form:
    """How earlier games become features: trailing means over ``windows`` games.

    ``tie_break`` names the columns that order games of one date.
    """

    windows: tuple[int, ...] = (3, 5, 10)
    tie_break: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        _at_least(1, **{f"window {i + 1}": w for i, w in enumerate(self.windows)})
        object.__setattr__(self, "windows", tuple(dict.fromkeys(self.windows)))


@dataclass(frozen=True)
class PoissonRates:
    """One scoring rate per player, pulled to the league mean as if by ``prior_games`` average games."""

    prior_games: float = 6.0

    def __post_init__(self) -> None:
        _at_least(0, prior_games=self.prior_games)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted regression trees.

    ``features`` defaults to all form features. A feature that the board has a
    column for is read from there when lines are scored. ``partitions`` is the
    number of parts the training rows are dealt to, by default one per core of the
    cluster. Rows are sampled by a hash of their values, so the number doesn't
    change which rows a tree sees.
    """

    trees: int = 300
    depth: int = 3
    learning_rate: float = 0.03
    row_share: float = 0.9
    feature_share: float = 0.9
    seed: int = 7
    features: tuple[str, ...] | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        _at_least(1, trees=self.trees, depth=self.depth, partitions=self.partitions or 1)


@dataclass(frozen=True)
class PropModel:
    """A projection of the box-score column ``stat`` for the board lines labelled ``label``.

    The label defaults to the column's name. A player's first
    ``warm_up_games`` games are not learned from.
    """

    stat: str = "points"
    label: str | None = None
    warm_up_games: int = 3
    form: Form = Form()
    fit: PoissonRates | BoostedTrees = PoissonRates()

    def __post_init__(self) -> None:
        _at_least(1, warm_up_games=self.warm_up_games)
        if self.label is None:
            object.__setattr__(self, "label", self.stat)
        if not self.label:
            raise ValueError("an empty label fits no line of a board")
