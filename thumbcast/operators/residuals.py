"""Residual diagnostics: empirical CDF, rolling standard deviation, normality test and Q-Q plot data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asinh,
    avg,
    cbrt,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expm1,
    lag,
    lead,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from thumbcast.frames import broadcast_if_small, join_group_stats
from thumbcast.functions import statistics
from thumbcast.functions.distributions import normal_quantile
from thumbcast.functions.numbers import integer_divide
from thumbcast.operators.evaluation import linear_fit_aggregates
from thumbcast.operators.ordering import GROUP_ROWS, ORDINAL, with_ordinal
from thumbcast.operators.selection import SIGNIFICANCE, SMALLEST_P_VALUE
from thumbcast.workspace import checkpoint

ROLLING_WINDOW = 300
_WINDOWS_PER_BLOCK = 16


def error_ecdf(
    df: DataFrame, value_col: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cumulative_pct``: the row number, ordered by value and then key, as a percentage of the group size."""
    cumulative_pct = statistics.percent(col(ORDINAL), col(GROUP_ROWS))
    return with_ordinal(df, [value_col, key], by).select(
        *df.columns, cumulative_pct.alias("cumulative_pct")
    )


def rolling_error_std(
    df: DataFrame,
    error_col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    window: int = ROLLING_WINDOW,
) -> DataFrame:
    """Add the centred rolling standard deviation ``error_std`` and a ``full_window`` flag.

    Rows without a full window get their group's mean ``error_std``. Each group is split into blocks of consecutive
    rows, with enough overlap to cover their windows, so a very large group is distributed across many tasks.
    """
    if window < 2:
        raise ValueError("a standard deviation needs a window of at least two rows")
    preceding = window // 2
    following = (window - 1) // 2
    block_rows = window * _WINDOWS_PER_BLOCK

    def get_block_id(offset: int) -> Column:
        return integer_divide(col(ORDINAL) + offset, block_rows)

    block_ids = explode(sequence(get_block_id(-following), get_block_id(preceding)))
    blocks_df = (
        with_ordinal(df, order_by, by)
        .withColumn("_block", block_ids)
        .repartition(*by, "_block")
    )
    deduped_df = _with_window_std(
        blocks_df, error_col, [*by, "_block"], preceding, following
    ).filter(col("_block") == get_block_id(0))
    is_full_window = (col(ORDINAL) > preceding) & (
        col(ORDINAL) + following <= col(GROUP_ROWS)
    )
    flagged_df = deduped_df.select(
        *df.columns,
        is_full_window.alias("full_window"),
        when(is_full_window, col("_std")).alias("_std"),
    )
    rolling_std_df = checkpoint(flagged_df)

    mean_std_df = broadcast_if_small(
        rolling_std_df.groupBy(*by).agg(avg("_std").alias("_typical"))
    )
    return join_group_stats(rolling_std_df, mean_std_df, by).select(
        *df.columns, "full_window", coalesce("_std", "_typical").alias("error_std")
    )


def normality_test(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Run the D'Agostino-Pearson omnibus test on each full group. Requires at least eight values, not all equal."""
    has_min_samples = count(value_col) >= 8
    moments_df = df.groupBy(*by).agg(
        count(value_col).alias("n"),
        when(has_min_samples, count(value_col).cast("double")).alias("size"),
        statistics.skewness(value_col).alias("skewness"),
        statistics.kurtosis(value_col).alias("kurtosis"),
    )
    scores_df = moments_df.select(
        *by,
        "n",
        _skewness_score(col("skewness"), col("size")).alias("z_skewness"),
        _kurtosis_score(col("kurtosis"), col("size")).alias("z_kurtosis"),
    )
    k2 = F.pow("z_skewness", 2) + F.pow("z_kurtosis", 2)
    p = exp(-k2 / 2)
    return scores_df.withColumns(
        {
            "k2": k2,
            "p_value": when(p < SMALLEST_P_VALUE, 0.0).otherwise(p),
            "is_normal": p > SIGNIFICANCE,
        }
    )


def qq_table(
    df: DataFrame,
    value_col: str,
    key: str,
    by: Sequence[str] = (),
    positions: str = "filliben",
) -> DataFrame:
    """Add Q-Q plot data: each value's ``rank``, its theoretical ``normal_quantile``, and its group's fitted line.

    ``positions`` selects the plotting positions: ``filliben`` for order statistic medians or ``uniform`` for
    ``rank / (n + 1)``. An ``r_squared`` closer to 1 indicates a better fit to the normal distribution.
    """
    rank, n = col(ORDINAL), col(GROUP_ROWS)
    # Both formulas are symmetric, so use the lower tail, where probabilities keep their floating-point precision.
    lower_rank = least(rank, n + 1 - rank)
    first_position = -expm1(math.log(0.5) / n)
    formulas = {
        "filliben": when(lower_rank == 1, first_position).otherwise(
            (lower_rank - 0.3175) / (n + 0.365)
        ),
        "uniform": lower_rank / (n + 1),
    }
    if positions not in formulas:
        raise ValueError(
            f"unknown plotting positions {positions!r}; choose from {', '.join(formulas)}"
        )
    ranked_df = with_ordinal(df, [value_col, key], by).withColumn(
        "_probability", formulas[positions]
    )
    quantile = signum(2 * rank - n - 1) * F.abs(normal_quantile(col("_probability")))
    points_df = ranked_df.select(
        *df.columns, rank.alias("rank"), quantile.alias("normal_quantile")
    )

    r_squared = F.pow(statistics.pearson(value_col, "normal_quantile"), 2).alias(
        "r_squared"
    )
    fits_df = points_df.groupBy(*by).agg(
        *linear_fit_aggregates(value_col, "normal_quantile"), r_squared
    )
    return join_group_stats(points_df, broadcast_if_small(fits_df), by)


def _with_window_std(
    df: DataFrame, value_col: str, by: Sequence[str], preceding: int, following: int
) -> DataFrame:
    """Add the rolling ``_std`` in O(1) per row; a sliding frame would re-aggregate the whole window for every row.

    Rows are split into window-sized segments, so each window is a suffix of one segment plus a prefix of the next.
    Their running moments are merged without subtraction, so a huge value only affects the windows that contain it.
    """
    size = preceding + 1 + following
    segment_window = Window.partitionBy(*by, "_segment")
    group_window = Window.partitionBy(*by).orderBy(ORDINAL)

    def accumulate_moments(order: Column) -> Column:
        frame = segment_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return struct(
            avg(value_col).over(frame).alias("mean"),
            var_pop(value_col).over(frame).alias("variance"),
        )

    moments_df = (
        df.withColumn("_segment", integer_divide(col(ORDINAL), size))
        .withColumns(
            {
                "_end": accumulate_moments(desc(ORDINAL)),
                "_start": accumulate_moments(asc(ORDINAL)),
            }
        )
        .withColumns(
            {
                "_end": lag("_end", preceding).over(group_window),
                "_start": lead("_start", following).over(group_window),
            }
        )
    )
    prefix_rows = pmod(col(ORDINAL) - preceding, lit(size))
    suffix_rows = size - prefix_rows
    delta = col("_end.mean") - col("_start.mean")
    ss_within = suffix_rows * col("_end.variance") + prefix_rows * col(
        "_start.variance"
    )
    return moments_df.withColumn(
        "_std",
        sqrt(
            (ss_within + delta * delta * suffix_rows * prefix_rows / size) / (size - 1)
        ),
    )


def _skewness_score(skewness: Column, n: Column) -> Column:
    """Convert population skewness to a z-score (D'Agostino, 1970)."""
    standardized = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = sqrt(2 * (beta2 - 1)) - 2
    return (
        signum(skewness)
        * asinh(F.abs(standardized) * sqrt(w2_minus_1 / 2))
        / sqrt(log1p(w2_minus_1) / 2)
    )


def _kurtosis_score(kurtosis: Column, n: Column) -> Column:
    """Convert population excess kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    standardized = (kurtosis + 6 / (n + 1)) / sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skew * (2 / skew + sqrt(1 + 4 / (skew * skew)))
    ratio = try_divide(1 - 2 / dof, 1 + standardized * sqrt(2 / (dof - 4)))
    return (1 - 2 / (9 * dof) - cbrt(ratio)) / sqrt(2 / (9 * dof))
