"""Data profiling of the training table before model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, log1p, posexplode, when

from thumbcast.columns import ALL_FEATURES, NUMERIC_COLUMNS, TARGET, require_columns
from thumbcast.frames import broadcast_if_small, repartition_small_scan
from thumbcast.functions.numbers import SIZE_CLASSES, SIZE_RANGES
from thumbcast.functions.statistics import percent
from thumbcast.operators import distributions, profile, residuals
from thumbcast.operators.cleaning import tier_features, union_tagged
from thumbcast.operators.features import add_percentage_targets
from thumbcast.operators.stacking import COLUMN_INDEX, with_column_names, stack_columns
from thumbcast.plans.training import load_training_table
from thumbcast.sources.runs import Run
from thumbcast.sources.schemas import POSITION_COLUMNS
from thumbcast.sources.tables import Inputs, load

NEGLIGIBLE_DENSITY = 1e-12


def check_training_table(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    tier: str = "tier2_tree",
) -> DataFrame:
    """Report each model column's presence, missing values and summary statistics.

    Fails if the target column or any feature column in ``tier`` is absent.
    """
    df = load(spark, inputs, "training_videos")
    require_columns(df.columns, [TARGET, *tier_features(tier)], "training_videos")
    row_count = col("rows")
    is_present = col("column_name").isin(df.columns)
    missing_count = when(is_present, row_count - col("value_count"))
    column_stats = profile.describe_numeric(df, [*NUMERIC_COLUMNS, "desc_lang"]).select(
        "column_name",
        is_present.alias("present"),
        missing_count.alias("missing_rows"),
        percent(missing_count, row_count).alias("missing_pct"),
        when(is_present, col("value_count")).alias("value_count"),
        *("mean", "median", "std", "minimum", "maximum"),
    )
    with Run(spark, "training-check", output) as run:
        run.report(column_types=dict(df.dtypes))
        total_rows = F.max(col("missing_rows") + col("value_count"))
        return run.write("columns", column_stats, measures=[total_rows.alias("rows")])


def analyze_target(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the distributions of raw and log dislikes and recommend one as the training target."""
    return profile.compare_target_shape(
        load_training_table(spark, inputs, ["dislikes", TARGET])
    )


def target_normality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute normal Q-Q plot points and normality tests for raw and log dislikes, without sampling."""
    target_cols = ["dislikes", TARGET]
    long_df = stack_columns(
        load_training_table(spark, inputs, ["row_no", *target_cols]),
        target_cols,
        keep=["row_no"],
    )
    long_df = long_df.dropna(subset=["value"])
    normality_stats = residuals.normality_test(long_df, "value", [COLUMN_INDEX]).select(
        COLUMN_INDEX, "k2", "p_value", "is_normal"
    )
    qq_points = residuals.qq_table(
        long_df.select(COLUMN_INDEX, "row_no", "value"),
        "value",
        "row_no",
        [COLUMN_INDEX],
    )
    report_df = with_column_names(
        qq_points.join(broadcast_if_small(normality_stats), COLUMN_INDEX),
        target_cols,
        "target",
    )
    return report_df.withColumnsRenamed({"value": "target_value", "rank": "value_rank"})


def infer_column_roles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the cardinality and inferred modelling role of each column in the training and videos tables."""
    tables = {
        name: load(spark, inputs, name).drop(POSITION_COLUMNS[name])
        for name in ("training_videos", "videos")
    }
    roles = union_tagged(
        {name: profile.infer_column_roles(df) for name, df in tables.items()},
        "table_name",
    )
    return roles.select("table_name", "column_name", "levels", "role")


def feature_percentiles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    percentiles: Sequence[int] = profile.PERCENTILES,
) -> DataFrame:
    """Compute exact percentiles of both targets and every feature."""
    df = load_training_table(spark, inputs, NUMERIC_COLUMNS)
    return profile.percentile_table(df, NUMERIC_COLUMNS, percentiles).drop("n")


def approx_feature_quantiles(
    spark: SparkSession, inputs: Inputs, *, accuracy: int = 10_000
) -> DataFrame:
    """Approximate each numeric column's interior percentiles in one pass, with rank error at most ``n / accuracy``."""
    df = load_training_table(spark, inputs, NUMERIC_COLUMNS)
    return profile.percentile_table(
        df, NUMERIC_COLUMNS, profile.PERCENTILES[1:-1], accuracy=accuracy
    )


def feature_outliers(
    spark: SparkSession, inputs: Inputs, *, k: float = 1.5
) -> DataFrame:
    """Compute each numeric column's quartiles and the share of outliers more than ``k * IQR`` beyond them."""
    return profile.iqr_outliers(
        load_training_table(spark, inputs, NUMERIC_COLUMNS), NUMERIC_COLUMNS, k
    )


def dislike_size_buckets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count videos per dislike count bucket under the ``left``-closed and ``right``-closed schemes."""
    df = load_training_table(spark, inputs, ["dislikes"])
    schemes = {"left": SIZE_CLASSES, "right": SIZE_RANGES}
    counts = {
        name: distributions.bucket_distribution(df, "dislikes", buckets)
        for name, buckets in schemes.items()
    }
    return union_tagged(counts, "scheme").select(
        "scheme", "bucket", col("rows").alias("video_count"), "share_pct"
    )


def feature_histograms(
    spark: SparkSession, inputs: Inputs, *, bins: int = 50
) -> DataFrame:
    """Compute ``raw`` and ``log`` histograms of every feature, treating missing values as 0 on the ``log`` scale."""
    long_df = stack_columns(
        load_training_table(spark, inputs, ALL_FEATURES), ALL_FEATURES
    )
    values_by_scale = posexplode(
        array("value", log1p(coalesce("value", lit(0.0))))
    ).alias("scale", "value")
    histograms = distributions.histogram(
        long_df.select(COLUMN_INDEX, values_by_scale),
        "value",
        [COLUMN_INDEX, "scale"],
        bins,
    )
    scale_label = when(col("scale") == 0, "raw").otherwise("log")
    return with_column_names(histograms, ALL_FEATURES, "feature").withColumn(
        "scale", scale_label
    )


def percentage_histograms(
    spark: SparkSession, inputs: Inputs, *, bins: int = 50
) -> DataFrame:
    """Count videos per equal-width bin of the dislike percentage and of its logarithm."""
    long_df = _unpivot_percentages(
        load_training_table(spark, inputs, ["likes", "dislikes"])
    )
    histograms = distributions.histogram(long_df, "value", ["measure"], bins)
    return histograms.withColumnRenamed("value_count", "video_count").drop("density")


def percentage_density(
    spark: SparkSession, inputs: Inputs, *, points: int = 200
) -> DataFrame:
    """Estimate smooth density curves for the dislike percentage and its logarithm."""
    long_df = _unpivot_percentages(
        repartition_small_scan(
            load_training_table(spark, inputs, ["row_no", "likes", "dislikes"]),
            "row_no",
        )
    )
    curves = distributions.density_curve(long_df, "value", ["measure"], points)
    return curves.withColumn(
        "density",
        when(col("density") < NEGLIGIBLE_DENSITY, 0.0).otherwise(col("density")),
    )


def _unpivot_percentages(votes: DataFrame) -> DataFrame:
    percentages = add_percentage_targets(votes).select(
        "percentage_dislikes", "log_percentage_dislikes"
    )
    return percentages.toDF("percentage", "log_percentage").unpivot(
        [], None, "measure", "value"
    )
