"""Prediction intervals for dislikes, based on the quantiles of each model's held-out residuals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1

from thumbcast.frames import broadcast_if_small, join_group_stats
from thumbcast.functions.numbers import to_exact_fraction, finite_or_null, is_finite
from thumbcast.operators.quantiles import exact_quantiles

_TOLERANCE = 1e-9


def compute_residual_offsets(
    calibration: DataFrame, level: float, by: list[str]
) -> DataFrame:
    """Compute each group's ``calibration_rows`` and its ``low`` and ``high`` log residuals for coverage ``level``."""
    if not 0 < level < 1:
        raise ValueError("the level of an interval lies between 0 and 1")
    tail_prob = (1 - to_exact_fraction(level)) / 2
    residuals = calibration.withColumn(
        "residual", finite_or_null("actual_log") - finite_or_null("predicted_log")
    )
    offsets = exact_quantiles(
        residuals, "residual", {"low": tail_prob, "high": 1 - tail_prob}, by
    )
    return offsets.withColumnRenamed("n", "calibration_rows")


def with_intervals(
    predictions: DataFrame, offsets: DataFrame, by: list[str]
) -> DataFrame:
    """Return the finite predictions with their group's offsets, interval bounds in dislikes and a ``covered`` flag.

    The bounds are null for groups without offsets, and ``covered`` is null if the actual value is not finite.
    """
    joined = join_group_stats(
        predictions.filter(is_finite("predicted_log")),
        broadcast_if_small(offsets),
        by,
        "left",
    )
    predicted = col("predicted_log")
    low = col("low")
    high = col("high")
    return joined.fillna({"calibration_rows": 0}).withColumns(
        {
            "lower_dislikes": expm1(predicted + low),
            "upper_dislikes": expm1(predicted + high),
            "covered": (finite_or_null("actual_log") - predicted).between(
                low - _TOLERANCE, high + _TOLERANCE
            ),
        }
    )
