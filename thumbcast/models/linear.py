"""Least squares and ridge regression.

The moments are computed in one pass over the training rows and reused to solve for any penalty or subset of inputs.
Unlike an iterative solver, this also gives a unique, minimum-norm solution when features are linearly dependent.
Indicators are never expanded into one-hot columns: fitting uses per-level sums, and prediction uses a single lookup.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, lit

from thumbcast.functions.core import nested_literal
from thumbcast.functions.statistics import fit_metrics
from thumbcast.models.base import Model
from thumbcast.operators.level_sums import LevelSums
from thumbcast.operators.moments import compute_moments, solve_min_norm
from thumbcast.operators.ordering import rank_by_score
from thumbcast.operators.preparation import Preparation, level_index

RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)

_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model with an intercept. Coefficients of numeric inputs apply to their standardised values."""

    kind = "linear"
    coefficients: dict[str, float]
    intercept: float

    def expression(self) -> Column:
        """Return the prediction as a native column expression."""
        numeric_inputs = replace(self.preparation, indicators={}).inputs
        weights = self.coefficients
        terms = [
            value * weights[name]
            for name, value in numeric_inputs.items()
            if name in weights
        ]
        for column, levels in self.preparation.indicators.items():
            names = Preparation({}, indicators={column: levels}).input_names
            level_weights = nested_literal(
                [*(weights.get(name, 0.0) for name in names), 0.0], "array<double>"
            )
            terms.append(get(level_weights, level_index(column, levels)))
        return sum(terms, lit(self.intercept))

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return df.withColumn(name, self.expression())

    def _save_parameters(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return {"coefficients": self.coefficients, "intercept": self.intercept}

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        preparation: Preparation,
        parameters: dict[str, Any],
    ) -> Model:
        return cls(preparation, **parameters)


class LinearProblem:
    """Sufficient statistics of the preprocessed inputs and target over the training rows. The target must be finite."""

    def __init__(self, train: DataFrame, preparation: Preparation, target: str):
        columns = {
            **replace(preparation, indicators={}).inputs,
            target: col(target).cast("double"),
        }
        self.target = target
        self.moments = compute_moments(train, columns)
        if not self.moments.n:
            raise ValueError("there are no training rows")
        numeric_moments = self.moments.select(list(preparation.fills))
        scaling = dict(
            zip(
                numeric_moments.names,
                zip(numeric_moments.mean.tolist(), numeric_moments.scale.tolist()),
            )
        )
        self.preparation = replace(preparation, scaling=scaling)

        centred = [
            value - mean
            for value, mean in zip(columns.values(), self.moments.mean.tolist())
        ]
        self._levels = LevelSums.of(train, preparation, centred)
        indicator_names = (
            name for name in preparation.input_names if name not in columns
        )
        self._level_of = {name: index for index, name in enumerate(indicator_names)}

    def best_inputs(self, count: int) -> list[str]:
        """Return the top ``count`` inputs by squared correlation with the target, breaking ties by input order."""
        correlations = self.moments.correlations_with(self.target)
        n = self.moments.n
        denominators = np.sqrt(
            self._levels.counts
            * (n - self._levels.counts)
            * self.moments.covariance[-1, -1]
        )
        for name, total, denominator in zip(
            self._level_of, self._levels.sums[:, -1].tolist(), denominators.tolist()
        ):
            correlations[name] = total / denominator if denominator else None
        sort_keys = {
            name: math.inf if r is None else -round(r * r, 14)
            for name, r in correlations.items()
        }
        return sorted(self.preparation.input_names, key=sort_keys.get)[:count]

    def solve(
        self, alpha: float = 0.0, inputs: Sequence[str] | None = None
    ) -> LinearModel:
        """Minimise the sum of squared errors plus ``alpha`` times the sum of squared coefficients.

        Levels of a categorical feature are mutually exclusive, so their block of the Gram matrix is diagonal. The
        largest such block is eliminated first, leaving a dense system of only the other inputs and the intercept.
        """
        names = list(inputs or self.preparation.input_names)
        levels = self._levels
        n = self.moments.n
        selected = np.array(
            [self._level_of[name] for name in names if name in self._level_of], int
        )
        in_largest_category = (
            levels.category[selected]
            == np.bincount(levels.category[selected], minlength=1).argmax()
        )
        diag = selected[in_largest_category]
        dense = selected[~in_largest_category]
        numeric = self.moments.select(
            [*(name for name in names if name not in self._level_of), self.target]
        )
        centre, scale = np.array(
            [self.preparation.scaling.get(name, (0.0, 1.0)) for name in numeric.names]
        ).T
        level_sums = (
            levels.sums[:, [self.moments.names.index(name) for name in numeric.names]]
            / scale
        )

        # Column order: intercept, dense-block indicators, numeric inputs, target. All but the intercept are centred.
        numeric_gram = n * numeric.covariance / np.outer(scale, scale)
        blocks = [
            [levels.centred_products(dense, dense, n), level_sums[dense]],
            [level_sums[dense].T, numeric_gram],
        ]
        gram = np.pad(
            np.block(blocks) + alpha * np.eye(len(dense) + len(scale)), (1, 0)
        )
        gram[0, 0] = n
        cross = np.column_stack(
            [
                levels.counts[diag],
                levels.centred_products(diag, dense, n),
                level_sums[diag],
            ]
        )
        scaled_cross = cross / np.maximum(levels.counts[diag] + alpha, 1)[:, None]
        schur_complement = gram - cross.T @ scaled_cross
        weights = solve_min_norm(schur_complement[:-1, :-1], schur_complement[:-1, -1])

        level_names = np.array(list(self._level_of), object)
        coefficients = dict(
            zip([*level_names[dense], *numeric.names], weights[1:].tolist())
        )
        coefficients |= zip(
            level_names[diag],
            (scaled_cross[:, -1] - scaled_cross[:, :-1] @ weights).tolist(),
        )
        means = np.r_[levels.counts[dense] / n, ((numeric.mean - centre) / scale)[:-1]]
        intercept = numeric.mean[-1] + weights[0] - weights[1:] @ means
        return LinearModel(
            self.preparation,
            {name: coefficients[name] for name in names},
            float(intercept),
        )


def fit_linear(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    *,
    alpha: float = 0.0,
    indicators: Sequence[str] = (),
    keep: int | None = None,
) -> LinearModel:
    """Fit on median-imputed, standardised features and any ``indicators``, using the top ``keep`` inputs if set."""
    problem = LinearProblem(
        train, Preparation.fit(train, features, indicators=indicators), target
    )
    return problem.solve(alpha, problem.best_inputs(keep) if keep else None)


def fit_ridge(
    train: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    target: str,
    alphas: Sequence[float] = RIDGE_PENALTIES,
) -> tuple[LinearModel, float, list[dict]]:
    """Return the ridge model with the lowest validation MSE, its penalty, and the metrics for every penalty.

    Features are mean-imputed. All penalties are scored in one pass over the validation rows; ties go to the smallest.
    """
    problem = LinearProblem(
        train, Preparation.fit(train, features, fill="mean"), target
    )
    models = {float(alpha): problem.solve(alpha) for alpha in sorted(alphas)}

    params = [
        {"alpha": a, "bias": m.intercept, "weights": list(m.coefficients.values())}
        for a, m in models.items()
    ]
    candidates = inline(
        nested_literal(
            params, "array<struct<alpha double, bias double, weights array<double>>>"
        )
    )
    inputs = problem.preparation.inputs
    prepared = validation.select(
        target, *(value.alias(name) for name, value in inputs.items())
    ).select("*", candidates)
    prediction = sum(
        (col(name) * col("weights")[index] for index, name in enumerate(inputs)),
        col("bias"),
    )
    metrics_df = (
        prepared.withColumn("prediction", prediction)
        .groupBy("alpha")
        .agg(*fit_metrics(target, "prediction"))
    )
    metrics = [row.asDict() for row in sorted(metrics_df.collect())]

    best_mse = min((row["mse"] for row in metrics), default=0.0)
    best_alpha = next(
        (
            row["alpha"]
            for row in metrics
            if row["mse"] <= best_mse * (1 + _TIE_TOLERANCE)
        ),
        min(models),
    )
    return models[best_alpha], best_alpha, metrics


def coefficient_importance(model: LinearModel) -> list[dict]:
    """Return the coefficients by descending magnitude, each with its percentage of the total magnitude."""
    magnitudes = {name: abs(weight) for name, weight in model.coefficients.items()}
    total = sum(magnitudes.values())
    return [
        {
            "feature": name,
            "coefficient": model.coefficients[name],
            "share_pct": 100 * magnitudes[name] / total if total else None,
            "size_rank": rank,
        }
        for name, rank in rank_by_score(magnitudes).items()
    ]
