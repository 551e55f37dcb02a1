"""Exact quantiles without sorting or shuffling the data.

Spark's ``percentile`` collects every distinct value of a group in one task. Here each pass only builds a histogram
with the count, minimum and maximum of each bucket. The next pass subdivides just the buckets that contain a target
rank. Each pass narrows the range roughly a thousandfold: small tables converge in two passes, a trillion rows in four.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    log,
    stddev_samp,
    when,
)
from pyspark.sql.types import StructType

from thumbcast.frames import SMALL_TABLE_ROWS, collect_if_small, create_local_df
from thumbcast.functions.core import all_of
from thumbcast.functions.numbers import (
    FractionLike,
    ceil_fraction,
    to_exact_fraction,
    finite_or_null,
    floor_fraction,
    is_finite,
)
from thumbcast.operators.ordering import GROUP_ROWS, ORDINAL, with_ordinal
from thumbcast.operators.stacking import COLUMN_INDEX, stack_columns

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MAX_SUBDIVISIONS = 8192
MIN_SUBDIVISIONS = 8


class _SearchRange(NamedTuple):
    """A range containing the target value, at zero-based rank ``offset`` among the group's values in ``[low, high]``."""

    low: float
    high: float
    offset: int = 0


class _Histogram:
    """A histogram of disjoint buckets, each a ``(min, max, count)`` tuple."""

    def __init__(self, buckets: list[tuple[float, float, int]]):
        self.cells = sorted(buckets)
        self.starts = list(accumulate((size for _, _, size in self.cells), initial=0))
        self.size = self.starts[-1]

    def locate(self, rank: int) -> _SearchRange:
        index = bisect_right(self.starts, rank) - 1
        low, high, size = self.cells[index]
        offset = rank - self.starts[index]
        if offset == 0:
            return _SearchRange(low, low)
        return (
            _SearchRange(high, high)
            if offset == size - 1
            else _SearchRange(low, high, offset)
        )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, FractionLike],
    by: Sequence[str] = (),
    max_buckets: int = SMALL_TABLE_ROWS,
    max_passes: float = math.inf,
    moments: bool = False,
) -> DataFrame:
    """Return one row per group with finite values: the ``by`` keys, the count ``n`` and a column per named quantile.

    Quantiles are interpolated linearly at position ``p * (n - 1)``. Falls back to a distributed sort if the groups
    need more than ``max_buckets`` buckets. ``df`` is scanned several times, so checkpoint it first if it is expensive
    or non-deterministic. A quantile that has not converged after ``max_passes`` uses its bucket's minimum, which still
    reflects all values and is independent of row order. With ``moments``, the first pass also computes the ``mean``
    and the sample standard deviation ``std``.
    """
    values_df = df.filter(is_finite(value_col)).select(
        *by, finite_or_null(value_col).alias("_value")
    )
    moment_exprs = (
        {"mean": avg("_value"), "std": stddev_samp("_value")} if moments else {}
    )
    extra_aggs = [expr.alias(name) for name, expr in moment_exprs.items()]
    first_pass = collect_if_small(
        _aggregate_buckets(values_df, by, _log_bucket("_value"), *extra_aggs),
        max_buckets,
    )
    if first_pass is None:
        return _quantiles_by_sorting(values_df, probabilities, by, *extra_aggs)

    histograms = _collect_histograms(first_pass, by)
    positions = {
        key: [to_exact_fraction(p) * (hist.size - 1) for p in probabilities.values()]
        for key, hist in histograms.items()
    }
    search_ranges = {
        (key, rank): histograms[key].locate(rank)
        for key in histograms
        for position in positions[key]
        for rank in (math.floor(position), math.ceil(position))
    }
    passes = 1
    while passes < max_passes and (
        unresolved := {
            target: span
            for target, span in search_ranges.items()
            if span.low < span.high
        }
    ):
        search_ranges |= _narrow_ranges(values_df, by, unresolved, max_buckets)
        passes += 1

    def interpolate(key: tuple, position) -> float:
        lower = search_ranges[key, math.floor(position)].low
        upper = search_ranges[key, math.ceil(position)].low
        return lower + (upper - lower) * float(position % 1)

    rows = [
        (
            *key,
            histograms[key].size,
            *(interpolate(key, position) for position in positions[key]),
        )
        for key in histograms
    ]
    if moments:
        group_moments = _pooled_moments(first_pass, by)
        rows = [(*row, *group_moments[row[: len(by)]]) for row in rows]
    result_ddl = ", ".join(
        ["n BIGINT", *(f"`{name}` DOUBLE" for name in (*probabilities, *moment_exprs))]
    )
    return create_local_df(
        df.sparkSession, rows, _schema_with_keys(values_df, by, result_ddl)
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has finite values."""
    medians_df = exact_quantiles(
        stack_columns(df, columns), "value", {"median": 0.5}, by=[COLUMN_INDEX]
    )
    return {columns[row[COLUMN_INDEX]]: row["median"] for row in medians_df.collect()}


def quantile_values(
    df: DataFrame, value_col: str, probabilities: Sequence[FractionLike]
) -> list[float]:
    """Return exact quantiles of one column over all rows, or an empty list if it has no finite values."""
    row = exact_quantiles(
        df, value_col, {f"q{index}": p for index, p in enumerate(probabilities)}
    ).first()
    return list(row[1:]) if row else []


def _log_bucket(value_col: str) -> Column:
    """Return a log-scale bucket ID that is monotonic in the value. Buckets are 3% wide, so there are under 100,000."""
    bucket_id = floor(32 * (log(F.abs(value_col)) + 746))
    return (
        when(col(value_col) > 0, bucket_id)
        .when(col(value_col) < 0, -bucket_id)
        .otherwise(0)
    )


def _aggregate_buckets(
    values_df: DataFrame, by: Sequence[str], bucket_id: Column, *extra_aggs: Column
) -> DataFrame:
    bounds = F.min("_value").alias("_min"), F.max("_value").alias("_max")
    return values_df.groupBy(*by, bucket_id.alias("_cell")).agg(
        *bounds, count("*").alias("_size"), *extra_aggs
    )


def _pooled_moments(
    bucket_stats: pa.Table, by: Sequence[str]
) -> dict[tuple, tuple[float, float | None]]:
    """Combine per-bucket statistics into each group's mean and sample standard deviation."""
    group_buckets = defaultdict(list)
    group_moments = {}
    for row in zip(
        *(bucket_stats[name].to_pylist() for name in ("mean", "std", "_size", *by))
    ):
        group_buckets[row[3:]].append((row[0], row[1] or 0.0, row[2]))
    for key, buckets in group_buckets.items():
        means, stds, sizes = np.array(sorted(buckets)).T
        with np.errstate(all="ignore"):
            mean = means @ (sizes / sizes.sum())
            sum_squares = (sizes - 1) @ stds**2 + sizes @ (means - mean) ** 2
        group_moments[key] = float(mean), (
            math.sqrt(sum_squares / (sizes.sum() - 1)) if sizes.sum() > 1 else None
        )
    return group_moments


def _collect_histograms(
    bucket_stats: pa.Table, by: Sequence[str]
) -> dict[tuple, _Histogram]:
    group_buckets = defaultdict(list)
    for row in zip(
        *(bucket_stats[name].to_pylist() for name in ("_min", "_max", "_size", *by))
    ):
        group_buckets[row[3:]].append(row[:3])
    return {key: _Histogram(buckets) for key, buckets in group_buckets.items()}


def _schema_with_keys(values_df: DataFrame, by: Sequence[str], ddl: str) -> StructType:
    return StructType(
        [*(values_df.schema[name] for name in by), *StructType.fromDDL(ddl)]
    )


def _narrow_ranges(
    values_df: DataFrame,
    by: Sequence[str],
    search_ranges: Mapping[tuple, _SearchRange],
    max_buckets: int,
) -> dict[tuple, _SearchRange]:
    """Split each range into equal-width buckets in one pass, and narrow it to the bucket containing its target rank."""
    distinct_bounds = dict.fromkeys(
        (*key, span.low, span.high) for (key, _), span in search_ranges.items()
    )
    range_ids = {bounds: range_id for range_id, bounds in enumerate(distinct_bounds)}
    ranges_df = create_local_df(
        values_df.sparkSession,
        [(*bounds, range_id) for bounds, range_id in range_ids.items()],
        _schema_with_keys(values_df, by, "_low DOUBLE, _high DOUBLE, _range INT"),
    )
    in_range = (_log_bucket("_value") == _log_bucket("_low")) & col("_value").between(
        col("_low"), col("_high")
    )
    matched_df = values_df.join(
        broadcast(ranges_df),
        in_range & all_of(values_df[name].eqNullSafe(ranges_df[name]) for name in by),
    )

    subdivisions = min(
        MAX_SUBDIVISIONS, max(MIN_SUBDIVISIONS, max_buckets // len(range_ids))
    )
    bucket_id = floor(
        subdivisions * ((col("_value") - col("_low")) / (col("_high") - col("_low")))
    )
    histograms = _collect_histograms(
        _aggregate_buckets(matched_df, ["_range"], bucket_id).toArrow(), ["_range"]
    )
    return {
        (key, rank): histograms[(range_ids[(*key, span.low, span.high)],)].locate(
            span.offset
        )
        for (key, rank), span in search_ranges.items()
    }


def _quantiles_by_sorting(
    values_df: DataFrame,
    probabilities: Mapping[str, FractionLike],
    by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    max_rank = col(GROUP_ROWS) - 1

    def get_value_at(rank: Column) -> Column:
        return F.max(when(col(ORDINAL) == rank + 1, col("_value")))

    def interpolate(p: FractionLike) -> Column:
        numerator, denominator = to_exact_fraction(p).as_integer_ratio()
        lower = get_value_at(floor_fraction(max_rank, p))
        upper = get_value_at(ceil_fraction(max_rank, p))
        return lower + (upper - lower) * (
            F.max(max_rank) * numerator % denominator / denominator
        )

    quantiles = [interpolate(p).alias(name) for name, p in probabilities.items()]
    grouped = with_ordinal(values_df, ["_value"], by).groupBy(*by)
    return grouped.agg(count("*").alias("n"), *quantiles, *extra_aggs).filter(
        col("n") > 0
    )
