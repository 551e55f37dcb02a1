"""Loss functions, their derivatives, and the base score that boosting starts from.

Derivatives are quantised to a grid on which the sum over all training rows fits a double's 53-bit significand. Every
sum is then exact, so a model depends neither on how the rows are partitioned nor on the order in which tasks finish.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.sql.functions import col

from thumbcast.frames import collect_small
from thumbcast.models.boosting.rows import BinnedRows, Block
from thumbcast.operators.class_rates import MAX_CLASSES
from thumbcast.operators.quantiles import quantile_values

# For the absolute loss, residuals are floored at this fraction of ``unit`` to cap their Hessian.
_MIN_RESIDUAL = 0.25
# Far larger than a partition's row count, but small enough that its square fits a double's significand.
_SIGN_PLACE = 2.0**26


@dataclass(frozen=True)
class Objective(ABC):
    """A training objective.

    Scores start at ``base``, one per output, and updates are scaled by ``unit``. Arrays have outputs on the first axis.
    """

    base: tuple[float, ...]
    grid: float
    unit: float = 1.0
    classes: tuple[int, ...] = ()

    @property
    def n_sums(self) -> int:
        """The number of sums tracked for a set of rows: the row count, then the gradients, then any Hessians."""
        return 1 + 2 * len(self.base)

    def derivatives(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the quantised negative gradient per output, followed by the Hessians unless they are always 1."""
        values = self._derivatives(label, scores)
        values /= self.grid
        return np.multiply(np.rint(values, out=values), self.grid, out=values)

    def pack(self, derivatives: np.ndarray) -> list[np.ndarray]:
        """Pack counts and derivatives into the fewest arrays whose per-partition sums :meth:`unpack` can decode."""
        return [np.ones(derivatives.shape[1]), *derivatives]

    def unpack(self, sums: list[np.ndarray]) -> list[np.ndarray]:
        """Decode packed sums into the row count and the derivative sums."""
        return sums[: self.n_sums]

    @abstractmethod
    def losses(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the per-row losses that are averaged for the learning curve."""

    @abstractmethod
    def _derivatives(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray: ...


class SquaredLoss(Objective):
    """The squared error."""

    n_sums = 2

    def losses(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.square(label - scores[0])

    def _derivatives(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return label - scores


class AbsoluteLoss(Objective):
    """The absolute error. Uses the Hessian of a tangent quadratic upper bound, so updates never overshoot."""

    def pack(self, derivatives: np.ndarray) -> list[np.ndarray]:
        return [1 + _SIGN_PLACE * derivatives[0], derivatives[1]]

    def unpack(self, sums: list[np.ndarray]) -> list[np.ndarray]:
        sign_sums = np.floor(sums[0] / _SIGN_PLACE)
        return [sums[0] - _SIGN_PLACE * sign_sums, sign_sums, sums[1]]

    def losses(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.abs(label - scores[0])

    def _derivatives(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
        residuals = (label - scores) / self.unit
        return np.concatenate(
            [np.sign(residuals), 1 / np.maximum(np.abs(residuals), _MIN_RESIDUAL)]
        )


class SoftmaxLoss(Objective):
    """The multiclass log loss. Its learning curve reports the misclassification rate."""

    def pack(self, derivatives: np.ndarray) -> list[np.ndarray]:
        """Pack each row's gradient sum, only a few grid steps, with its count so the first gradient can be omitted."""
        rounding_error = derivatives[: len(self.base)].sum(axis=0)
        return [1 + _SIGN_PLACE / self.grid * rounding_error, *derivatives[1:]]

    def unpack(self, sums: list[np.ndarray]) -> list[np.ndarray]:
        rounding_steps = np.floor(sums[0] / _SIGN_PLACE)
        first_gradient = rounding_steps * self.grid - sum(sums[1 : len(self.base)])
        return [
            sums[0] - _SIGN_PLACE * rounding_steps,
            first_gradient,
            *sums[1 : self.n_sums - 1],
        ]

    def losses(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.take(self.classes, scores.argmax(axis=0)) != label

    def _derivatives(self, label: np.ndarray, scores: np.ndarray) -> np.ndarray:
        probabilities = softmax(scores)
        derivatives = np.empty((2 * len(scores), len(label)))
        gradients, hessians = np.split(derivatives, 2)
        np.subtract(
            label == np.reshape(self.classes, (-1, 1)), probabilities, out=gradients
        )
        np.subtract(1, probabilities, out=hessians)
        # Twice the diagonal is an upper bound on the full Hessian matrix.
        hessians *= np.add(probabilities, probabilities, out=probabilities)
        return derivatives


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to class probabilities, with classes on the first axis."""
    exp_scores = scores - scores.max(axis=0)
    np.exp(exp_scores, out=exp_scores)
    return np.divide(exp_scores, exp_scores.sum(axis=0), out=exp_scores)


def objective_for(rows: BinnedRows, loss: str, held_out: int | None) -> Objective:
    """Build the objective, with the mean, median or log class priors of the rows outside ``held_out`` as base score."""
    n_train = rows.total("rows", held_out)
    labels_df = rows.labels.filter(~col("fold").eqNullSafe(held_out))
    if not n_train:
        raise ValueError("there are no training rows")

    def compute_grid_step(max_magnitude: float) -> float:
        return math.ldexp(1, math.frexp(n_train * max_magnitude)[1] - 53)

    if loss == "softmax":
        class_counts = collect_small(
            labels_df.groupBy("label").count(), "classes", MAX_CLASSES
        )
        classes, base = zip(
            *sorted(
                (int(row["label"]), math.log(row["count"] / n_train))
                for row in class_counts
            )
        )
        return SoftmaxLoss(base, compute_grid_step(1), classes=classes)

    train_folds = [stats for fold, stats in rows.folds.items() if fold != held_out]
    min_label = min(stats["least"] for stats in train_folds)
    max_label = max(stats["greatest"] for stats in train_folds)
    grid_step = compute_grid_step(2 * (max_label - min_label))

    def mean_abs_deviation(origin: float) -> float:
        def sum_grid_steps(block: Block) -> float:
            return float(
                np.rint(
                    np.abs(block.label[block.fold != held_out] - origin) / grid_step
                ).sum()
            )

        return rows.blocks.map(sum_grid_steps).sum() * grid_step / n_train

    if loss == "squared":
        return SquaredLoss((min_label + mean_abs_deviation(min_label),), grid_step)
    (median,) = quantile_values(labels_df, "label", [0.5])
    return AbsoluteLoss(
        (median,),
        compute_grid_step(1 / _MIN_RESIDUAL),
        mean_abs_deviation(median) or 1.0,
    )
