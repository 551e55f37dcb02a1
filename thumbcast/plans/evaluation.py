"""Evaluation reports on saved predictions, grouped by model and dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, when

from thumbcast.frames import broadcast_if_small, join_group_stats
from thumbcast.functions.numbers import (
    SIZE_CLASS_NAMES,
    SIZE_CLASSES,
    SIZE_RANGES,
    Buckets,
)
from thumbcast.operators import (
    classification,
    distributions,
    evaluation,
    intervals,
    residuals,
)
from thumbcast.operators.cleaning import drop_incomplete
from thumbcast.operators.features import APPROVAL_CLASSES
from thumbcast.operators.ordering import top_k
from thumbcast.sources.runs import Run
from thumbcast.sources.tables import Inputs, load

KEY = "prediction_id"
GROUP = ("model_name", "dataset")

# Absolute error thresholds, in dislikes: a short list for tables and a fine grid for plotting a curve.
ACCURACY_SERIES = {
    "list": (100, 250, 500, 1_000, 2_500, 5_000, 10_000),
    "curve": tuple(10_000 * step / 99 for step in range(100)),
}
PERCENT_ERROR_CAP = 200.0


def regression_metrics(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write MSE, RMSE, MAE and R-squared on the log and raw scales, plus MAPE."""
    with Run(spark, "metrics", output) as run:
        return run.write(
            "metrics",
            evaluation.regression_metrics(_load_predictions(spark, inputs), GROUP),
            "csv",
        )


def analyze_prediction_errors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise the distributions of absolute, percentage and signed errors."""
    return evaluation.summarise_errors(_load_predictions(spark, inputs), GROUP)


def overfit_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each model's training and validation metrics and classify the degree of overfitting."""
    return evaluation.build_overfit_report(
        _load_predictions(spark, inputs), ["model_name"], split="dataset"
    )


def accuracy_within(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the predictions within each absolute error threshold."""
    return evaluation.accuracy_within_thresholds(
        _load_predictions(spark, inputs), ACCURACY_SERIES, GROUP
    )


def metrics_by_size(
    spark: SparkSession,
    inputs: Inputs,
    *,
    buckets: Buckets = SIZE_CLASSES,
    names: Sequence[str] = SIZE_CLASS_NAMES,
) -> DataFrame:
    """Compute regression metrics for each bucket of the actual dislike count."""
    if len(names) != len(buckets):
        raise ValueError(f"{len(buckets)} buckets need as many names, not {len(names)}")
    metrics = evaluation.metrics_by_bucket(
        _load_predictions(spark, inputs), buckets, GROUP
    )
    labelled_metrics = metrics.withColumn(
        "bucket", get(lit(list(names)), col("bucket") - 1)
    )
    return labelled_metrics.withColumnRenamed("bucket", "size_class")


def error_box_stats(
    spark: SparkSession, inputs: Inputs, *, buckets: Buckets = SIZE_RANGES
) -> DataFrame:
    """Compute box plot statistics of absolute error and capped percentage error per dislike count bucket."""
    abs_pct_error = col("abs_pct_error")
    capped_pct_error = when(
        abs_pct_error > PERCENT_ERROR_CAP, PERCENT_ERROR_CAP
    ).otherwise(abs_pct_error)
    errors = _load_prediction_errors(spark, inputs).withColumns(
        {"bucket": buckets.number("actual_raw"), "pct_error": capped_pct_error}
    )
    group_cols = [*GROUP, "bucket"]
    long_df = errors.dropna(subset=["bucket"]).unpivot(
        group_cols, ["abs_error", "pct_error"], "measure", "value"
    )
    return distributions.box_stats(long_df, "value", [*group_cols, "measure"])


def tail_metrics(
    spark: SparkSession, inputs: Inputs, *, share: float = 0.1
) -> DataFrame:
    """Compute log-scale metrics for the least and most disliked videos."""
    return evaluation.tail_metrics(_load_predictions(spark, inputs), KEY, GROUP, share)


def calibration_line(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a linear regression of predicted on actual dislikes to show each model's bias."""
    return evaluation.calibration_line(_load_predictions(spark, inputs), GROUP)


def calibrate_prediction_intervals(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    level: float = 0.8,
) -> DataFrame:
    """Write test set prediction intervals, calibrated on each model's validation residuals, and their coverage.

    A ``coverage`` close to ``level`` indicates that the validation residuals are representative of unseen videos.
    """
    predictions = load(spark, inputs, "past_predictions")
    group_cols = ["model_name"]
    offsets = intervals.compute_residual_offsets(
        predictions.filter(col("dataset") == "validation"), level, group_cols
    )
    intervals_df = intervals.with_intervals(
        predictions.filter(col("dataset") == "test"), offsets, group_cols
    )
    coverage = broadcast_if_small(
        intervals_df.groupBy(*group_cols).agg(
            avg(col("covered").cast("int")).alias("coverage")
        )
    )
    with Run(spark, "prediction-intervals", output) as run:
        grouped_by_model = offsets.unionByName(
            coverage, allowMissingColumns=True
        ).groupBy(*group_cols)
        agg_exprs = (
            F.max(name).alias(name)
            for name in ("calibration_rows", "low", "high", "coverage")
        )
        run.write(
            "calibration",
            grouped_by_model.agg(lit(level).alias("level"), *agg_exprs),
            "csv",
        )
        output_cols = (
            "predicted_log",
            "calibration_rows",
            "lower_dislikes",
            "upper_dislikes",
            "covered",
            "coverage",
        )
        return run.write(
            "intervals",
            join_group_stats(intervals_df, coverage, group_cols).select(
                KEY, *group_cols, "video_id", *output_cols
            ),
        )


def largest_errors(spark: SparkSession, inputs: Inputs, *, k: int = 10) -> DataFrame:
    """Return the ``k`` predictions with the largest absolute error per model and dataset."""
    top_errors = top_k(
        _load_prediction_errors(spark, inputs),
        "error_raw",
        k,
        KEY,
        GROUP,
        absolute=True,
    )
    rank = col("rank").alias("error_rank")
    return top_errors.select(
        *GROUP, rank, KEY, "video_id", "actual_raw", "predicted_raw", "error_raw"
    )


def prediction_error_ecdf(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each prediction's errors with the empirical CDF of its absolute error."""
    errors = _load_prediction_errors(spark, inputs).select(
        KEY, *GROUP, "residual_log", "error_raw", "abs_error", "pct_error"
    )
    return residuals.error_ecdf(errors, "abs_error", KEY, GROUP)


def rolling_error_spread(
    spark: SparkSession, inputs: Inputs, *, window: int = residuals.ROLLING_WINDOW
) -> DataFrame:
    """Compute the rolling standard deviation of errors over a centred window ordered by predicted count."""
    errors = _load_prediction_errors(spark, inputs).select(
        KEY, *GROUP, "predicted_raw", "error_raw"
    )
    return residuals.rolling_error_std(
        errors, "error_raw", ["predicted_raw", KEY], GROUP, window
    ).drop("error_raw")


def residual_normality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Test the raw and log residuals for normality, without sampling."""
    return residuals.normality_test(
        _residuals_by_scale(spark, inputs), "residual", [*GROUP, "scale"]
    )


def residual_histograms(
    spark: SparkSession, inputs: Inputs, *, bins: int = 50
) -> DataFrame:
    """Compute histograms of the residuals on the raw and log scales."""
    return distributions.histogram(
        _residuals_by_scale(spark, inputs), "residual", [*GROUP, "scale"], bins
    )


def residual_qq(
    spark: SparkSession, inputs: Inputs, *, positions: str = "filliben"
) -> DataFrame:
    """Compute normal Q-Q plot points for the log residuals, with the fitted line and its R-squared."""
    residuals_df = _load_prediction_errors(spark, inputs).select(
        KEY, *GROUP, col("residual_log").alias("residual")
    )
    qq_points = residuals.qq_table(
        residuals_df, "residual", KEY, GROUP, positions
    ).withColumnRenamed("rank", "residual_rank")
    return qq_points.select(
        KEY,
        *GROUP,
        "residual_rank",
        "residual",
        "normal_quantile",
        "slope",
        "intercept",
        "r_squared",
    )


def confusion_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count classifier predictions by actual and predicted approval class."""
    return classification.confusion_matrix(
        load(spark, inputs, "past_predictions"), APPROVAL_CLASSES, GROUP
    )


def classification_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute precision, recall and F1 per approval class, their macro and weighted averages, and accuracy."""
    return classification.classification_report(
        load(spark, inputs, "past_predictions"), APPROVAL_CLASSES, GROUP
    )


def _load_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return drop_incomplete(
        load(spark, inputs, "past_predictions"), evaluation.ACTUAL_AND_PREDICTED_COLUMNS
    )


def _load_prediction_errors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return evaluation.add_prediction_errors(_load_predictions(spark, inputs))


def _residuals_by_scale(spark: SparkSession, inputs: Inputs) -> DataFrame:
    residuals_df = _load_prediction_errors(spark, inputs).withColumnsRenamed(
        {"error_raw": "raw", "residual_log": "log"}
    )
    return residuals_df.unpivot(list(GROUP), ["raw", "log"], "scale", "residual")
