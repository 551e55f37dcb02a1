"""Walk-forward backtesting of a ridge model, in two passes over the data regardless of the number of periods.

Given a missing-value indicator, an imputed feature is linear in its fill value. The moments of each period's features,
indicators and target are therefore enough to fit a model on all earlier periods, and to score any model on any period.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, coalesce, col, lit, zeroifnull

from thumbcast.frames import collect_small, create_local_df
from thumbcast.functions.numbers import finite_or_null
from thumbcast.operators.moments import Moments, grouped_moments, solve_min_norm
from thumbcast.operators.stacking import COLUMN_INDEX, stack_columns


class _Ridge(NamedTuple):
    period: str
    fills: np.ndarray
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class _PeriodStats:
    """The count, mean and range of each feature's finite values, and the moments of features, indicators and target.

    In the moments, missing values are imputed with ``mean``.
    """

    count: np.ndarray
    mean: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    moments: Moments

    def filled_with(self, fill_values: np.ndarray) -> Moments:
        n_features = len(fill_values)
        transform = np.eye(len(self.moments.mean))
        transform[:n_features, n_features:-1] = np.diag(fill_values - self.mean)
        return self.moments.transformed(transform)

    def merge(self, other: Self) -> Self:
        count = self.count + other.count
        mean = self.mean + (other.mean - self.mean) * other.count / np.maximum(count, 1)
        ranges = np.minimum(self.least, other.least), np.maximum(
            self.greatest, other.greatest
        )
        return _PeriodStats(
            count, mean, *ranges, self.filled_with(mean).merge(other.filled_with(mean))
        )

    def fit(self, period: str, alpha: float) -> _Ridge:
        moments = self.moments
        non_constant = np.flatnonzero(self.least < self.greatest)
        gram = (
            moments.correlation[np.ix_(non_constant, non_constant)]
            + np.eye(len(non_constant)) * alpha / moments.n
        )
        weights = np.zeros(len(self.mean))
        scale = moments.scale[non_constant]
        weights[non_constant] = (
            solve_min_norm(gram, moments.covariance[non_constant, -1] / scale) / scale
        )
        return _Ridge(
            period,
            self.mean,
            weights,
            moments.mean[-1] - weights @ moments.mean[: len(weights)],
        )

    def score(self, model: _Ridge, prefix: str) -> dict[str, float | None]:
        moments = self.filled_with(model.fills)
        coefs = np.r_[-model.weights, np.zeros(len(model.weights)), 1]
        mse = float(
            max(coefs @ moments.covariance @ coefs, 0)
            + (coefs @ moments.mean - model.intercept) ** 2
        )
        variance = float(moments.covariance[-1, -1])
        return {
            f"{prefix}_rmse": math.sqrt(mse),
            f"{prefix}_r2": 1 - mse / variance if variance else None,
        }


def backtest_retraining(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    period: str,
    *,
    alpha: float,
    threshold: float,
    min_rows: int,
) -> list[dict]:
    """Return the RMSE and R-squared of the fresh and deployed models per period with at least ``min_rows`` before it.

    Periods must be strings that sort chronologically. Each fresh model is a ridge fit on all earlier rows, with
    mean-imputed, standardised features. The first fresh model is deployed, as is any that follows a period in which the
    deployed model's R-squared fell below ``threshold``.
    """
    records, history, deployed = [], None, None
    for name, stats in sorted(_summarise_periods(df, features, target, period).items()):
        if history and history.moments.n >= min_rows:
            fresh = history.fit(name, alpha)
            deployed = deployed or fresh
            scores = stats.score(fresh, "fresh") | stats.score(deployed, "deployed")
            retrain = (
                scores["deployed_r2"] is not None and scores["deployed_r2"] < threshold
            )
            period_info = {
                period: name,
                f"{period}_rows": stats.moments.n,
                "train_rows": history.moments.n,
            }
            records.append(
                {
                    **period_info,
                    **scores,
                    f"deployed_{period}": deployed.period,
                    "retrain": retrain,
                }
            )
            deployed = None if retrain else deployed
        history = history.merge(stats) if history else stats
    return records


def _summarise_periods(
    df: DataFrame, features: Sequence[str], target: str, period: str
) -> dict[str, _PeriodStats]:
    aggs = array(
        F.count("value").cast("double"),
        zeroifnull(avg("value")),
        coalesce(F.min("value"), lit(math.inf)),
        coalesce(F.max("value"), lit(-math.inf)),
    )
    stats_df = (
        stack_columns(df, features, [period])
        .groupBy(period, COLUMN_INDEX)
        .agg(aggs.alias("figures"))
    )
    stats = {}
    for row in collect_small(stats_df, "periods and features"):
        stats.setdefault(row[period], np.zeros((4, len(features))))[
            :, row[COLUMN_INDEX]
        ] = row["figures"]

    means = [(name, period_stats[1].tolist()) for name, period_stats in stats.items()]
    joined_df = df.join(
        broadcast(
            create_local_df(
                df.sparkSession, means, f"{period} STRING, _means ARRAY<DOUBLE>"
            )
        ),
        period,
    )
    columns = {
        name: coalesce(finite_or_null(name), col("_means")[i])
        for i, name in enumerate(features)
    }
    columns |= {
        f"{name} is missing": finite_or_null(name).isNull().cast("double")
        for name in features
    }
    moments = grouped_moments(
        joined_df, {**columns, target: col(target).cast("double")}, col(period)
    )
    return {name: _PeriodStats(*stats[name], moments[name]) for name in stats}
