"""Column profiling: missing values, cardinality, summary statistics and distribution shape."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
)
from pyspark.sql.types import FractionalType, NumericType

from thumbcast.columns import TARGET, quoted
from thumbcast.frames import create_local_df
from thumbcast.functions import statistics
from thumbcast.functions.core import nested_literal
from thumbcast.functions.numbers import to_exact_fraction, finite_or_null
from thumbcast.functions.text import null_if_in, strip
from thumbcast.operators.distributions import box_stats
from thumbcast.operators.quantiles import exact_quantiles
from thumbcast.operators.stacking import COLUMN_INDEX, with_column_names, stack_columns

PERCENTILES = (0, 25, 50, 75, 90, 95, 99, 100)
MISSING_VALUE_TOKENS = ("", "na", "n/a", "none", "nan")
MAX_CATEGORY_LEVELS = 50

# A log transform is strongly recommended if it reduces target skewness from above SEVERE_SKEW to below MILD_SKEW.
SEVERE_SKEW, MILD_SKEW = 5, 1

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def null_profile(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Report whether each column is ``present``, its type, and its count of null, NaN and infinite values per group."""
    dtypes = dict(df.dtypes)

    def count_missing(name: str) -> Column:
        if name not in dtypes:
            return lit(None).cast("long")
        is_fractional = isinstance(df.schema[name].dataType, FractionalType)
        return F.count("*") - F.count(
            finite_or_null(name) if is_fractional else col(quoted(name))
        )

    entries = [
        struct(
            lit(name).alias("column_name"),
            lit(name in dtypes).alias("present"),
            lit(dtypes.get(name)).cast("string").alias("data_type"),
            count_missing(name).alias("missing_rows"),
        )
        for name in columns or df.columns
    ]
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("total_rows"), array(*entries).alias("entries")
    )
    profile_df = counts_df.select(*by, inline("entries"), "total_rows")
    return profile_df.withColumn(
        "missing_pct", statistics.percent(col("missing_rows"), col("total_rows"))
    )


def missing_percentages(df: DataFrame) -> dict[str, float | None]:
    """Return each column's percentage of missing values, in descending order."""
    rows = sorted(null_profile(df).collect(), key=lambda row: -row.missing_rows)
    return {row.column_name: row.missing_pct for row in rows}


def missing_by_shard(
    df: DataFrame, a: str, b: str, shard_col: str = "source_file"
) -> DataFrame:
    """Count each shard's rows and those missing ``a``, ``b`` and both. An absent column counts as entirely missing."""

    def is_missing(name: str) -> Column:
        return (
            null_if_in(lower(strip(name)), MISSING_VALUE_TOKENS).isNull()
            if name in df.columns
            else lit(True)
        )

    return df.groupBy(shard_col).agg(
        F.count("*").alias("total_rows"),
        count_if(is_missing(a)).alias(f"missing_{a}"),
        count_if(is_missing(b)).alias(f"missing_{b}"),
        count_if(is_missing(a) & is_missing(b)).alias("missing_both"),
    )


def distinct_counts(
    df: DataFrame, columns: Sequence[str], *, count_null: bool = False
) -> dict[str, int]:
    """Compute each column's exact distinct count in a single scan. NaN counts as a value; 0 and -0 are equal."""

    def cast_to_string(name: str) -> Column:
        is_fractional = isinstance(df.schema[name].dataType, FractionalType)
        return (col(name) + 0 if is_fractional else col(name)).cast("string")

    distinct_df = df.select(
        posexplode(array(*map(cast_to_string, columns))).alias(COLUMN_INDEX, "value")
    ).distinct()
    counts = dict(
        distinct_df.groupBy(COLUMN_INDEX)
        .agg(F.count("*" if count_null else "value"))
        .collect()
    )
    return {name: counts.get(index, 0) for index, name in enumerate(columns)}


def approximate_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Count rows and estimate distinct non-empty strings per group, plus a grand total row flagged ``overall``.

    The grand total merges the per-group HyperLogLog sketches, which avoids shuffling the raw values.
    """
    sketches_df = df.groupBy(by).agg(
        F.count("*").alias("total_rows"),
        *(
            hll_sketch_agg(null_if_in(name, [""]), _SKETCH_BITS).alias(name)
            for name in columns
        ),
    )
    rollup_df = sketches_df.rollup(by).agg(
        (grouping(by) == 1).alias("overall"),
        F.sum("total_rows").alias("total_rows"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns),
    )
    return rollup_df.select("overall", by, "total_rows", *columns)


def infer_column_roles(
    df: DataFrame,
    target_cols: Sequence[str] = ("dislikes", TARGET),
    encoded_cols: Sequence[str] = ("genre_id",),
    free_text_cols: Sequence[str] = ("title", "description"),
    max_levels: int = MAX_CATEGORY_LEVELS,
) -> DataFrame:
    """Infer each column's modelling ``role`` and report its cardinality, including null, as ``levels``.

    ``encoded_cols`` hold numeric category codes and are treated as ``both`` numeric and categorical.
    """

    def infer_role(name: str, cardinality: int) -> str:
        if name in target_cols:
            return "target"
        if name in encoded_cols:
            return "both"
        if isinstance(df.schema[name].dataType, NumericType):
            return "numeric"
        return (
            "categorical"
            if name not in free_text_cols and cardinality <= max_levels
            else "dropped"
        )

    counts = distinct_counts(df, df.columns, count_null=True)
    rows = [
        (name, cardinality, infer_role(name, cardinality))
        for name, cardinality in counts.items()
    ]
    return create_local_df(
        df.sparkSession, rows, "column_name STRING, levels BIGINT, role STRING"
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row count and summary statistics over its finite values.

    The statistics are count, mean, median, standard deviation, minimum, maximum and coefficient of variation.
    Non-numeric columns get only a non-null count, and absent columns get a count of 0.
    """
    present_cols = [name for name in columns if name in df.columns]
    numeric_cols = [
        name
        for name in present_cols
        if isinstance(df.schema[name].dataType, NumericType)
    ]
    non_numeric_cols = [name for name in present_cols if name not in numeric_cols]
    row_count, *counts = df.agg(F.count("*"), *map(F.count, non_numeric_cols)).first()
    stats = {
        name: {"value_count": count} for name, count in zip(non_numeric_cols, counts)
    }
    probabilities = {"minimum": 0, "median": 0.5, "maximum": 1}
    for row in exact_quantiles(
        stack_columns(df, numeric_cols),
        "value",
        probabilities,
        [COLUMN_INDEX],
        moments=True,
    ).collect():
        variation = row.std / row.mean if row.mean and row.std is not None else None
        stats[numeric_cols[row[COLUMN_INDEX]]] = {
            **row.asDict(),
            "value_count": row.n,
            "variation": variation,
        }
    records = [
        {
            "column_name": name,
            "rows": row_count if name in present_cols else 0,
            "value_count": 0,
            **stats.get(name, {}),
        }
        for name in columns
    ]
    stats_ddl = ", ".join(
        f"{name} DOUBLE"
        for name in ("mean", "std", "minimum", "maximum", "variation", "median")
    )
    return create_local_df(
        df.sparkSession,
        records,
        f"column_name STRING, rows BIGINT, value_count BIGINT, {stats_ddl}",
    )


def percentile_table(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    *,
    accuracy: int | None = None,
) -> DataFrame:
    """Return percentiles of each column's ``n`` finite values as ``(column_name, p, n, value)`` rows.

    Percentiles are exact and interpolated by default. With ``accuracy`` they are approximated in a single pass, and
    each is an actual column value with a rank error of at most ``n / accuracy``.
    """
    values_df = stack_columns(df, columns)
    if accuracy:
        estimates = percentile_approx("value", [p / 100 for p in percentiles], accuracy)
        quantiles_df = values_df.groupBy(COLUMN_INDEX).agg(
            F.count("value").alias("n"), estimates.alias("values")
        )
    else:
        probabilities = {f"p{p}": to_exact_fraction(p) / 100 for p in percentiles}
        quantiles_df = exact_quantiles(
            values_df, "value", probabilities, [COLUMN_INDEX]
        )
        quantiles_df = quantiles_df.withColumn("values", array(*probabilities))
    explode_expr = posexplode(nested_literal(list(percentiles), "array<int>")).alias(
        "step", "p"
    )
    exploded_df = (
        _pad_missing_columns(columns, with_column_names(quantiles_df, columns))
        .fillna({"n": 0})
        .select("*", explode_expr)
    )
    return exploded_df.select(
        "column_name", "p", "n", get("values", "step").alias("value")
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Return each non-empty column's quartiles and the number of outliers more than ``k`` IQRs outside them."""
    stats_df = box_stats(stack_columns(df, columns), "value", [COLUMN_INDEX], k).drop(
        "whisker_low", "whisker_high"
    )
    return with_column_names(stats_df, columns).withColumn(
        "outlier_pct", statistics.percent(col("outliers"), col("n"))
    )


def compare_target_shape(
    df: DataFrame, raw_col: str = "dislikes", log_col: str = TARGET
) -> DataFrame:
    """Return a row of distribution statistics each for the raw and log target, with one ``recommended`` for training."""
    targets = [raw_col, log_col]
    by_target = stack_columns(df, targets).groupBy(COLUMN_INDEX)
    moments_df = by_target.agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        try_divide(stddev_samp("value"), avg("value")).alias("variation"),
        statistics.skewness("value").alias("skewness"),
        statistics.kurtosis("value").alias("kurtosis"),
        statistics.corrected_skewness("value").alias("skewness_corrected"),
        statistics.corrected_kurtosis("value").alias("kurtosis_corrected"),
    )
    stats_df = _pad_missing_columns(
        targets,
        with_column_names(moments_df, targets).join(
            iqr_outliers(df, targets), "column_name"
        ),
    )
    stats_df = stats_df.fillna({"n": 0, "outliers": 0}).select(
        col("column_name").alias("target"),
        "n",
        "mean",
        "median",
        *moments_df.columns[2:],
        "outliers",
        "outlier_pct",
    )
    stats = {row.target: row.asDict() for row in stats_df.collect()}

    def get_skew(target: str, metric: str) -> float:
        return float("nan") if stats[target][metric] is None else stats[target][metric]

    recommended = (
        log_col
        if abs(get_skew(log_col, "skewness")) < abs(get_skew(raw_col, "skewness"))
        else raw_col
    )
    is_strong_case = (
        get_skew(log_col, "skewness_corrected") < MILD_SKEW
        and get_skew(raw_col, "skewness_corrected") > SEVERE_SKEW
    )
    records = [
        {
            **stats[target],
            "recommended": target == recommended,
            "strong_case": is_strong_case,
        }
        for target in targets
    ]
    schema = (
        stats_df.schema.toNullable()
        .add("recommended", "boolean")
        .add("strong_case", "boolean")
    )
    return create_local_df(df.sparkSession, records, schema)


def _pad_missing_columns(columns: Sequence[str], stats_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each of ``columns`` that has no row in ``stats_df``."""
    names_df = create_local_df(
        stats_df.sparkSession, [(name,) for name in columns], "column_name STRING"
    )
    return names_df.join(stats_df, "column_name", "left")
