"""Hyperparameters and training configuration for gradient boosting."""

from dataclasses import dataclass
from typing import Literal

LOSSES = ("squared", "absolute", "softmax")
MAX_DEPTH = 16
PATIENCE = 50


@dataclass(frozen=True, order=True)
class Boosting:
    """Hyperparameters of a gradient-boosted model.

    Each tree subsamples rows and features independently. The feature count is rounded down, but never below two, since
    a single-feature tree cannot learn interactions.

    Let G be a node's gradient sum, soft-thresholded by ``l1``, and H its Hessian sum. The node's value is
    ``learning_rate * G / (H + l2)`` and its score is ``G**2 / (H + l2)``. For squared loss, G is the sum of residuals
    and H is the row count. A split must increase the total score by ``min_gain`` and leave at least ``min_leaf_rows``
    rows in each child.

    Tree growth is pipelined: each tree lags the previous one by ``stagger`` levels, so a round takes ``stagger`` passes
    over the data instead of one per level. Splits are chosen using the earlier trees as grown so far, which are always
    deeper than the level being split. Values and gains always use the exact gradients after all earlier trees. When
    ``stagger >= depth``, trees are grown sequentially.
    """

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    column_share: float = 0.8
    min_leaf_rows: int = 1
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    loss: Literal["squared", "absolute", "softmax"] = "squared"
    stagger: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(
                f"unknown loss {self.loss!r}; choose from {', '.join(LOSSES)}"
            )
        if (
            min(self.trees, self.min_leaf_rows, self.stagger) < 1
            or not 1 <= self.depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"trees, min_leaf_rows and stagger start at 1, and depth runs from 1 to {MAX_DEPTH}"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_share, self.column_share)
        ):
            raise ValueError(
                "the learning rate and the shares must be above 0 and at most 1"
            )
        if min(self.min_gain, self.l1, self.l2) < 0:
            raise ValueError("penalties cannot be negative")


EARLY_STOPPING = Boosting(trees=1000, learning_rate=0.05)


@dataclass(frozen=True)
class Fit:
    """Configuration for one training run.

    The ``held_out`` fold is excluded from training and evaluated after every round. If ``patience`` is set, training
    stops early after that many consecutive rounds without an improvement in validation loss.
    """

    settings: Boosting = Boosting()
    held_out: int | None = None
    patience: int | None = None
