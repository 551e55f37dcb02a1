"""Distribution statistics for bar charts, histograms, density curves and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from thumbcast.frames import broadcast_if_small, join_group_stats, create_local_df
from thumbcast.functions.numbers import Buckets, finite_or_null, is_finite
from thumbcast.operators.quantiles import QUARTILES, exact_quantiles

# Beyond this many bandwidths a Gaussian kernel is under 1e-31 of its peak, far below the sum's rounding error.
_KERNEL_RADIUS = 12


def bucket_distribution(df: DataFrame, column: str, buckets: Buckets) -> DataFrame:
    """Return each bucket's row count and percentage of non-null rows, including empty buckets."""
    counts = dict(
        df.filter(col(column).isNotNull())
        .groupBy(buckets.number(column))
        .count()
        .collect()
    )
    total = sum(counts.values())
    bucket_sizes = {
        bucket: counts.get(bucket, 0) for bucket in range(1, len(buckets) + 1)
    }
    rows = [
        (bucket, size, 100 * size / total if total else None)
        for bucket, size in bucket_sizes.items()
    ]
    return create_local_df(
        df.sparkSession, rows, "bucket INT, rows BIGINT, share_pct DOUBLE"
    )


def histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Compute per-group counts and densities of finite values in equal-width bins. The last bin includes the maximum."""
    values = _select_finite_values(df, column, by)
    margin = when(F.min("_value") == F.max("_value"), 0.5).otherwise(0.0)
    ranges = values.groupBy(*by).agg(
        (F.min("_value") - margin).alias("low"),
        (F.max("_value") + margin).alias("high"),
        F.count("*").alias("n"),
    )
    ranges = broadcast_if_small(ranges.filter(col("n") > 0))
    span = col("high") - col("low")
    bin_index = least(
        floor(try_divide(bins * (col("_value") - col("low")), span)), lit(bins - 1)
    )
    counts = (
        join_group_stats(values, ranges, by)
        .groupBy(*by, bin_index.cast("int").alias("bin"))
        .count()
    )

    grid = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    count = coalesce("count", lit(0))
    return join_group_stats(grid, counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (col("low") + col("bin") * span / bins).alias("bin_low"),
        (span / bins).alias("bin_width"),
        count.alias("value_count"),
        try_divide(count, col("n") * (span / bins)).alias("density"),
    )


def density_curve(
    df: DataFrame, column: str, by: Sequence[str] = (), points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) per group on a uniform grid, using Scott's bandwidth.

    Groups with fewer than two distinct values are omitted. Each value contributes only to grid points within the
    kernel radius, and contributions are summed per point before the shuffle.
    """
    values = _select_finite_values(df, column, by)
    kde_params = values.groupBy(*by).agg(
        F.min("_value").alias("low"),
        ((F.max("_value") - F.min("_value")) / (points - 1)).alias("step"),
        (stddev_samp("_value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        F.count("*").alias("n"),
    )
    kde_params = broadcast_if_small(
        kde_params.filter((col("step") > 0) & (col("bandwidth") > 0))
    )
    x = col("low") + col("grid_point") * col("step")

    centre = (col("_value") - col("low")) / col("step")
    radius = _KERNEL_RADIUS * col("bandwidth") / col("step")
    first = greatest(floor(centre - radius), lit(0))
    last = least(ceil(centre + radius), lit(points - 1))
    contributions = join_group_stats(values, kde_params, by).filter(
        col("step").isNotNull()
    )
    contributions = contributions.withColumn(
        "grid_point", explode(sequence(first.cast("int"), last.cast("int")))
    )
    z = (x - col("_value")) / col("bandwidth")
    kernel_sums = contributions.groupBy(*by, "grid_point").agg(
        F.sum(exp(-z * z / 2)).alias("mass")
    )

    grid = kde_params.withColumn(
        "grid_point", explode(sequence(lit(0), lit(points - 1)))
    )
    density = coalesce("mass", lit(0.0)) / (
        col("n") * col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return join_group_stats(grid, kernel_sums, [*by, "grid_point"], "left").select(
        *by, "grid_point", x.alias("x"), "bandwidth", density.alias("density")
    )


def box_stats(
    df: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers within ``k`` interquartile ranges, and the outlier count for each group."""
    values = _select_finite_values(df, column, by)
    quartiles = broadcast_if_small(exact_quantiles(values, "_value", QUARTILES, by))
    max_whisker_length = k * (col("q3") - col("q1"))
    too_low = col("_value") < col("q1") - max_whisker_length
    too_high = col("_value") > col("q3") + max_whisker_length
    return (
        join_group_stats(values, quartiles, by)
        .groupBy(*quartiles.columns)
        .agg(
            least(F.min(when(~too_low, col("_value"))), "q1").alias("whisker_low"),
            greatest(F.max(when(~too_high, col("_value"))), "q3").alias("whisker_high"),
            count_if(too_low | too_high).alias("outliers"),
        )
    )


def _select_finite_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return df.filter(is_finite(column)).select(
        *by, finite_or_null(column).alias("_value")
    )
