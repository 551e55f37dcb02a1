"""Evaluation metrics for model predictions.

The regression operators expect finite ``actual_log``, ``predicted_log``, ``actual_raw`` and ``predicted_raw``
columns, and group their results by the ``by`` columns, such as model and dataset.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    stddev_samp,
    struct,
    when,
)

from thumbcast.frames import join_group_stats
from thumbcast.functions import statistics
from thumbcast.functions.core import nested_literal
from thumbcast.functions.numbers import Buckets, FractionLike, floor_fraction
from thumbcast.functions.statistics import fit_metrics, percent, has_variation
from thumbcast.operators.ordering import GROUP_ROWS, ORDINAL, with_ordinal
from thumbcast.operators.quantiles import exact_quantiles
from thumbcast.operators.stacking import COLUMN_INDEX, stack_columns

ACTUAL_AND_PREDICTED_COLUMNS = (
    "actual_log",
    "predicted_log",
    "actual_raw",
    "predicted_raw",
)
OVERFIT_METRICS = ("r2_log", "r2_raw", "mae_raw", "rmse_raw", "mape_raw")

# Exclusive upper bounds on the train-validation R-squared gap for each verdict; any larger gap is significant.
MINIMAL_GAP, SLIGHT_GAP = 0.05, 0.10


def add_prediction_errors(
    predictions: DataFrame, at_zero: Literal["null", "zero", "epsilon"] = "null"
) -> DataFrame:
    """Add the log residual and the signed, absolute and percentage errors on the raw scale.

    For non-positive actuals, ``at_zero`` sets the percentage error to null or 0, or uses ``epsilon`` as the denominator.
    """
    error = col("actual_raw") - col("predicted_raw")
    fallbacks = {
        "null": None,
        "zero": 0.0,
        "epsilon": 100 * error / sys.float_info.epsilon,
    }
    if at_zero not in fallbacks:
        raise ValueError(
            f"unknown percent error {at_zero!r} at zero; choose from {', '.join(fallbacks)}"
        )
    pct_error = when(
        col("actual_raw") > 0, percent(error, col("actual_raw"))
    ).otherwise(fallbacks[at_zero])
    return predictions.withColumns(
        {
            "residual_log": col("actual_log") - col("predicted_log"),
            "error_raw": error,
            "abs_error": F.abs(error),
            "pct_error": pct_error,
            "abs_pct_error": F.abs(pct_error),
        }
    )


def regression_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared on the log and raw scales, and MAPE on the raw scale."""
    return (
        add_prediction_errors(predictions)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            *fit_metrics("actual_log", "predicted_log", "_log"),
            *fit_metrics("actual_raw", "predicted_raw", "_raw"),
            avg("abs_pct_error").alias("mape_raw"),
        )
    )


def build_overfit_report(
    predictions: DataFrame, by: Sequence[str], split: str = "split"
) -> DataFrame:
    """Compare train and validation metrics for groups with both splits, with a ``verdict`` on the ``r2_log`` gap."""
    metrics = regression_metrics(
        predictions.filter(col(split).isin("train", "validation")), [*by, split]
    )

    def get_split_metrics(name: str) -> Column:
        return first(
            when(col(split) == name, struct(*OVERFIT_METRICS)), ignorenulls=True
        ).alias(name)

    def compare_metric(metric: str) -> Column:
        train = col("train")[metric]
        validation = col("validation")[metric]
        return struct(
            lit(metric).alias("metric"),
            train.alias("train_value"),
            validation.alias("validation_value"),
            (train - validation).alias("difference"),
            percent(train - validation, train).alias("difference_pct"),
        )

    gap = col("train.r2_log") - col("validation.r2_log")
    verdict = (
        when(gap < MINIMAL_GAP, "minimal")
        .when(gap < SLIGHT_GAP, "slight")
        .when(gap.isNotNull(), "significant")
    )
    pivoted = (
        metrics.groupBy(*by)
        .agg(get_split_metrics("train"), get_split_metrics("validation"))
        .dropna(subset=["train", "validation"])
    )
    return pivoted.select(
        *by,
        inline(array(*map(compare_metric, OVERFIT_METRICS))),
        verdict.alias("verdict"),
    )


def summarise_errors(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise the absolute, percentage and signed raw errors. Percentage errors exclude non-positive actuals."""
    errors = add_prediction_errors(predictions)
    moments = errors.groupBy(*by).agg(
        count("*").alias("n"),
        count_if(col("actual_raw") <= 0).alias("zero_actuals"),
        avg("abs_error").alias("abs_mean"),
        F.min("abs_error").alias("abs_min"),
        F.max("abs_error").alias("abs_max"),
        avg("abs_pct_error").alias("pct_mean"),
        avg("error_raw").alias("error_mean"),
        stddev_samp("error_raw").alias("error_std"),
        when(count("*") > 3, statistics.corrected_skewness("error_raw")).alias(
            "error_skewness"
        ),
        statistics.corrected_kurtosis("error_raw").alias("error_kurtosis"),
    )
    quantiles = {
        "abs_median": ("abs_error", 0.5),
        "abs_p75": ("abs_error", 0.75),
        "abs_p90": ("abs_error", 0.9),
        "abs_p95": ("abs_error", 0.95),
        "pct_median": ("abs_pct_error", 0.5),
        "error_median": ("error_raw", 0.5),
    }
    return join_group_stats(
        moments, _group_quantiles(errors, by, quantiles), by, "left"
    ).select(
        *by,
        *("n", "zero_actuals"),
        *(
            "abs_mean",
            "abs_min",
            "abs_median",
            "abs_p75",
            "abs_p90",
            "abs_p95",
            "abs_max",
        ),
        *("pct_mean", "pct_median"),
        *(
            "error_mean",
            "error_median",
            "error_std",
            "error_skewness",
            "error_kurtosis",
        ),
    )


def accuracy_within_thresholds(
    predictions: DataFrame, series: Mapping[str, Sequence[float]], by: Sequence[str]
) -> DataFrame:
    """Count the predictions whose absolute raw error is at or below each threshold of each named series.

    Each row is bucketed with a single binary search, so only the per-bucket counts are exploded across thresholds.
    """
    thresholds_desc = sorted(
        {
            float(threshold)
            for thresholds in series.values()
            for threshold in thresholds
        },
        reverse=True,
    )
    splits = [-math.inf, *(-threshold for threshold in thresholds_desc), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="slack", outputCol="met")
    negated_errors = add_prediction_errors(predictions).select(
        *by, (-col("abs_error")).alias("slack")
    )
    counts = bucketizer.transform(negated_errors).groupBy(*by, "met").count()

    steps = [
        {
            "series": name,
            "step": step,
            "threshold": float(threshold),
            "place": thresholds_desc.index(threshold),
        }
        for name, thresholds in series.items()
        for step, threshold in enumerate(thresholds)
    ]
    steps_array = nested_literal(
        steps, "array<struct<series string, step int, threshold double, place int>>"
    )
    within_count = F.sum(when(col("met") > col("place"), col("count")).otherwise(0))
    return (
        counts.select("*", inline(steps_array))
        .groupBy(*by, "series", "step", "threshold")
        .agg(
            within_count.alias("within_count"),
            percent(within_count, F.sum("count")).alias("within_pct"),
        )
    )


def metrics_by_bucket(
    predictions: DataFrame, buckets: Buckets, by: Sequence[str]
) -> DataFrame:
    """Compute raw-scale metrics per ``bucket`` of the actual value. R-squared is 0 if a bucket's actuals are constant."""
    by = [*by, "bucket"]
    errors = (
        add_prediction_errors(predictions)
        .withColumn("bucket", buckets.number("actual_raw"))
        .dropna(subset=["bucket"])
    )
    moments = errors.groupBy(*by).agg(
        count("*").alias("n"),
        avg("abs_error").alias("abs_mean"),
        avg("abs_pct_error").alias("pct_mean"),
        coalesce(statistics.r_squared("actual_raw", "predicted_raw"), lit(0.0)).alias(
            "r2"
        ),
        F.pow(statistics.pearson("actual_raw", "predicted_raw"), 2).alias(
            "squared_correlation"
        ),
    )
    medians = _group_quantiles(
        errors,
        by,
        {"abs_median": ("abs_error", 0.5), "pct_median": ("abs_pct_error", 0.5)},
    )
    return join_group_stats(moments, medians, by, "left").select(
        *by,
        "n",
        "abs_mean",
        "abs_median",
        "pct_mean",
        "pct_median",
        "r2",
        "squared_correlation",
    )


def tail_metrics(
    predictions: DataFrame, key: str, by: Sequence[str], fraction: FractionLike = 0.1
) -> DataFrame:
    """Compute log-scale errors for the ``low`` and ``high`` tails, each a ``fraction`` of the group by actual value."""
    ranked = with_ordinal(
        predictions.select(*by, key, "actual_log", "predicted_log"),
        ["actual_log", key],
        by,
    )
    tail_size = floor_fraction(col(GROUP_ROWS), fraction)
    tail = when(col(ORDINAL) <= tail_size, "low").when(
        col(ORDINAL) > col(GROUP_ROWS) - tail_size, "high"
    )
    tails = ranked.withColumn("tail", tail).dropna(subset=["tail"]).groupBy(*by, "tail")
    metrics = tails.agg(
        count("*").alias("tail_rows"),
        avg(col("actual_log") - col("predicted_log")).alias("mean_residual"),
        *fit_metrics("actual_log", "predicted_log"),
    )
    return metrics.select(
        *by, "tail", "tail_rows", "mean_residual", "mae", "rmse", "r2"
    )


def linear_fit_aggregates(y: str, x: str) -> list[Column]:
    """Return ``slope`` and ``intercept`` aggregates for the least-squares fit of y on x; null if x is constant."""
    return [
        when(has_variation(x), regr_slope(y, x)).alias("slope"),
        when(has_variation(x), regr_intercept(y, x)).alias("intercept"),
    ]


def calibration_line(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a linear regression of predicted on actual dislikes; an unbiased model has slope 1 and intercept 0."""
    return predictions.groupBy(*by).agg(
        count("*").alias("n"), *linear_fit_aggregates("predicted_raw", "actual_raw")
    )


def _group_quantiles(
    df: DataFrame, by: Sequence[str], specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Return one row per group with the named ``(column, probability)`` quantiles, all computed in the same passes."""
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    probabilities = {name: p for name, (_, p) in specs.items()}
    quantiles = exact_quantiles(
        stack_columns(df, columns, keep=by), "value", probabilities, [*by, COLUMN_INDEX]
    )
    indices = {name: columns.index(column) for name, (column, _) in specs.items()}
    agg_exprs = (
        F.max(when(col(COLUMN_INDEX) == index, col(name))).alias(name)
        for name, index in indices.items()
    )
    return quantiles.groupBy(*by).agg(*agg_exprs)
