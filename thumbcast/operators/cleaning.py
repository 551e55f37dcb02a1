"""Projections, filters and type coercions for cleaning raw input."""

import html
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, pandas_udf
from pyspark.sql.types import FractionalType, StringType

from thumbcast.columns import (
    FEATURE_TIERS,
    IDENTIFIERS,
    SENTIMENT_SCORES,
    TARGET,
    derives_from_target,
    quoted,
    require_columns,
    resolve_column,
)
from thumbcast.functions.core import all_of, first_match
from thumbcast.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_double,
    parse_long,
)
from thumbcast.functions.text import has_content, null_if_in, strip
from thumbcast.operators.quantiles import quantile_values
from thumbcast.operators.skew import look_up

log = logging.getLogger(__name__)

UNKNOWN_KEY = "UNKNOWN"
MISSING_CATEGORIES = ("", "nan", "None")

# Columns to drop for each preset.
DROP_PRESETS = {
    "scores_only": ("cid", "author", "votes", "text"),
    "text_only": ("author", *SENTIMENT_SCORES),
    "no_text": ("text",),
    "no_identifiers": IDENTIFIERS,
}


def conform_columns(df: DataFrame, roles: Mapping[str, str | None]) -> DataFrame:
    """Select each role's source column and rename it to the role. A source of None is resolved from known aliases."""
    resolved = {
        role: resolve_column(df.columns, role, source_col)
        for role, source_col in roles.items()
    }
    return df.select(
        *(col(quoted(name)).alias(role) for role, name in resolved.items())
    )


def drop_columns(df: DataFrame, preset: str) -> DataFrame:
    """Drop the columns listed in a :data:`DROP_PRESETS` entry, ignoring any that are missing."""
    if preset not in DROP_PRESETS:
        raise ValueError(
            f"unknown preset {preset!r}; choose from {', '.join(DROP_PRESETS)}"
        )
    return df.drop(*DROP_PRESETS[preset])


def tier_features(tier: str) -> tuple[str, ...]:
    """Return the feature names in the given tier."""
    if tier not in FEATURE_TIERS:
        raise ValueError(
            f"unknown feature tier {tier!r}; choose from {', '.join(FEATURE_TIERS)}"
        )
    return FEATURE_TIERS[tier]


def select_feature_set(
    df: DataFrame, tier: str = "tier2_tree", extra: Sequence[str] = ()
) -> DataFrame:
    """Select the identifiers, both targets, the tier's features and any ``extra`` ones. Warn about target leakage."""
    features = [*tier_features(tier), *extra]
    if leaky_features := [name for name in features if derives_from_target(name)]:
        log.warning(
            "these requested features derive from dislikes: %s",
            ", ".join(leaky_features),
        )
    require_columns(df.columns, features)
    passthrough_cols = [
        name for name in (*IDENTIFIERS, "dislikes", TARGET) if name in df.columns
    ]
    return df.select(*dict.fromkeys([*passthrough_cols, *features]))


def as_number(df: DataFrame, name: str, *, integer: bool = False) -> Column:
    """Convert a string or numeric column to a finite double or a truncated long. Invalid values become null."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_long(quoted(name)) if integer else parse_double(quoted(name))
    return col(quoted(name)).try_cast("long") if integer else finite_or_null(name)


def coerce_numeric(
    df: DataFrame,
    columns: Sequence[str],
    default: float | None = None,
    *,
    integer: bool = False,
) -> DataFrame:
    """Convert columns to numbers, using ``default`` for nulls, error cells, unparseable strings and infinities."""
    fallback = lit(default).cast("long" if integer else "double")
    return df.withColumns(
        {
            name: coalesce(as_number(df, name, integer=integer), fallback)
            for name in columns
        }
    )


def clean_category(df: DataFrame, column: str) -> DataFrame:
    """Trim a categorical column, unescape HTML entities once, and replace missing-value placeholders with null.

    Only distinct values containing ``&`` are sent to the pandas UDF.
    """

    @pandas_udf(StringType())
    def unescape(values: pd.Series) -> pd.Series:
        return values.map(html.unescape)

    stripped = df.withColumn(column, strip(column))
    escaped = stripped.where(col(column).contains("&")).select(column).distinct()
    decoded = look_up(
        stripped, escaped.withColumn("_decoded", unescape(column)), column
    )
    return decoded.withColumn(
        column, null_if_in(coalesce("_decoded", column), MISSING_CATEGORIES)
    ).drop("_decoded")


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any ``subset`` column (all columns by default)."""

    def is_valid(name: str) -> Column:
        return (
            is_finite(name)
            if isinstance(df.schema[name].dataType, FractionalType)
            else col(name).isNotNull()
        )

    return df.where(all_of(map(is_valid, df.columns if subset is None else subset)))


def filter_eligible(
    df: DataFrame,
    key: str | None = "video_id",
    target: str | None = "dislikes",
    language: str | None = "en",
) -> DataFrame:
    """Keep rows with a non-blank key, a positive target and ``desc_lang == language``. Pass None to skip a filter."""
    if key:
        df = df.where(has_content(key))
    if target:
        df = df.where(col(target) > 0)
    return df.where(col("desc_lang") == language) if language else df


def trim_upper_quantile(df: DataFrame, column: str, q: float = 0.99) -> DataFrame:
    """Keep rows strictly below the column's exact ``q`` quantile."""
    quantiles = quantile_values(df, column, [q])
    return df.where(col(column) < quantiles[0] if quantiles else lit(False))


def align_features(
    df: DataFrame, expected: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then ``expected`` in order. Missing features are filled with 0; existing nulls are preserved."""
    features = [
        col(name) if name in df.columns else lit(0.0).alias(name)
        for name in expected
        if name not in keep
    ]
    return df.select(*keep, *features)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str | None = None) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. ``tag_col``, if set, records each row's source."""
    tagged = (
        df.withColumn(tag_col, lit(name)) if tag_col else df for name, df in dfs.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def quarantine(
    df: DataFrame, rules: Mapping[str, Column], position_col: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and an error log of rejected rows. ``rules`` maps each reason to its failure condition."""
    reason = first_match((condition, name) for name, condition in rules.items()).cast(
        "string"
    )
    return df.where(reason.isNull()), build_error_log(
        df.where(reason.isNotNull()), position_col, key, reason
    )


def build_error_log(
    df: DataFrame, position_col: str, key: str, reason: Column
) -> DataFrame:
    """Build one error log entry per row, with the current timestamp, row position, key and reason."""
    return df.select(
        current_timestamp().alias("logged_at"),
        position_col,
        coalesce(key, lit(UNKNOWN_KEY)).alias(key),
        reason.alias("reason"),
    )
