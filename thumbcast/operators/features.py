"""Row-level feature engineering: ratios, class labels, log transforms, ages and calendar fields."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    hour,
    length,
    lit,
    log10,
    log1p,
    month,
    try_divide,
    weekday,
    when,
)

from thumbcast.columns import find_column
from thumbcast.functions.core import ColumnOrName, as_column, first_match
from thumbcast.functions.dates import (
    parse_day_first_timestamp_ntz,
    parse_day_first_timestamp,
)
from thumbcast.functions.numbers import Buckets, finite_or_null
from thumbcast.functions.statistics import percent

# Inclusive range of like shares classified as mixed approval.
MIXED_APPROVAL = (0.33, 0.67)
APPROVAL_NAMES = ("Very negative", "Negative", "Mixed", "Positive", "Very positive")
APPROVAL_CLASSES = tuple(range(len(APPROVAL_NAMES)))

_LOG_FUNCTIONS = {"log1p": log1p, "log10": log10}


def _counter_as_double(name: str) -> Column:
    """Cast a counter column to double to avoid integer overflow when counters are summed."""
    return col(name).cast("double")


def views_per_like(smoothing: Literal["floor", "add_one"]) -> Column:
    """Return views per like. ``floor`` divides by max(likes, 1); ``add_one``, used by the models, by likes + 1."""
    divisors = {
        "floor": greatest(_counter_as_double("likes"), lit(1.0)),
        "add_one": _counter_as_double("likes") + 1,
    }
    if smoothing not in divisors:
        raise ValueError(
            f"unknown smoothing {smoothing!r}; choose from {', '.join(divisors)}"
        )
    return try_divide(_counter_as_double("view_count"), divisors[smoothing])


def add_engagement_ratios(
    df: DataFrame, smoothing: Literal["floor", "add_one"] = "floor"
) -> DataFrame:
    """Add the like share of votes, views per like and per dislike, and dislikes per like."""
    views, likes, dislikes = map(
        _counter_as_double, ("view_count", "likes", "dislikes")
    )
    votes = likes + dislikes
    return df.withColumns(
        {
            "like_dislike_score": likes / when(votes == 0, 1.0).otherwise(votes),
            "view_like_ratio": views_per_like(smoothing),
            "view_dislike_ratio": views / greatest(dislikes, lit(1.0)),
            "dislike_like_ratio": dislikes / greatest(likes, lit(1.0)),
        }
    )


def approval_class(like_share: ColumnOrName) -> Column:
    """Classify a like share as -1 (mostly disliked), 0 (mixed) or 1 (mostly liked)."""
    share, (low, high) = as_column(like_share), MIXED_APPROVAL
    return when(share < low, -1).when(share <= high, 0).when(share > high, 1)


def has_votes() -> Column:
    """Check that likes and dislikes are non-null, non-negative and not both 0."""
    likes = col("likes")
    dislikes = col("dislikes")
    return (likes >= 0) & (dislikes >= 0) & ((likes > 0) | (dislikes > 0))


def _vote_percent(name: str) -> Column:
    return when(
        has_votes(),
        percent(
            _counter_as_double(name),
            _counter_as_double("likes") + _counter_as_double("dislikes"),
        ),
    )


def add_percentage_targets(df: DataFrame) -> DataFrame:
    """Add the dislike percentage and its ``log1p`` transform; both are null for videos without votes."""
    dislikes_pct = _vote_percent("dislikes")
    return df.withColumns(
        {
            "percentage_dislikes": dislikes_pct,
            "log_percentage_dislikes": log1p(dislikes_pct),
        }
    )


def add_approval_bins(df: DataFrame) -> DataFrame:
    """Add ``likes_pct``, its equal-width bin as ``approval_class`` (0 to 4), and the ``class_name``.

    An existing percentage column is reused, clamped to 0-100; otherwise the percentage is computed from the votes.
    Bins are right-inclusive, and videos without votes get a null class.
    """
    max_class = APPROVAL_CLASSES[-1]
    if existing_col := find_column(df.columns, "likes_pct"):
        value = finite_or_null(existing_col)
        likes_pct = when(value < 0, 0.0).when(value > 100, 100.0).otherwise(value)
        class_index = Buckets((20, 40, 60, 80), closed="right").number(likes_pct) - 1
    else:
        likes_pct = _vote_percent("likes")
        likes, dislikes = (
            col(name).cast("decimal(20, 0)") for name in ("likes", "dislikes")
        )
        cases = [
            (
                likes * (max_class - class_index) <= dislikes * (class_index + 1),
                class_index,
            )
            for class_index in range(max_class)
        ]
        class_index = when(has_votes(), first_match(cases, otherwise=max_class))
    classified = df.withColumns({"likes_pct": likes_pct, "approval_class": class_index})
    return classified.withColumn(
        "class_name", get(lit(list(APPROVAL_NAMES)), "approval_class")
    )


def add_log_features(
    df: DataFrame, columns: Sequence[str], kind: Literal["log1p", "log10"] = "log1p"
) -> DataFrame:
    """Add ``log_<column>`` for each column; null where the logarithm is undefined. ``expm1`` inverts ``log1p``."""
    if kind not in _LOG_FUNCTIONS:
        raise ValueError(
            f"unknown logarithm {kind!r}; choose from {', '.join(_LOG_FUNCTIONS)}"
        )
    return df.withColumns(
        {f"log_{name}": _LOG_FUNCTIONS[kind](name) for name in columns}
    )


def rate_features(df: DataFrame) -> DataFrame:
    """Add likes, comments and votes per view (null for videos without views), and the title length."""
    views = _counter_as_double("view_count")
    return df.withColumns(
        {
            "likes_per_view": try_divide(_counter_as_double("likes"), views),
            "comments_per_view": try_divide(_counter_as_double("comment_count"), views),
            "engagement_rate": try_divide(
                _counter_as_double("likes") + _counter_as_double("dislikes"), views
            ),
            "title_length": coalesce(length("title"), lit(0)),
        }
    )


CALENDAR_FEATURES = ("publish_hour", "publish_day", "publish_month")


def add_calendar_features(df: DataFrame, column: str = "published_at") -> DataFrame:
    """Add the parsed ``published_ts`` and its hour, weekday (Monday = 0) and month."""
    timestamp_ntz = parse_day_first_timestamp_ntz(column)
    fields = (hour(timestamp_ntz), weekday(timestamp_ntz), month(timestamp_ntz))
    return df.withColumns(
        {
            "published_ts": parse_day_first_timestamp(column),
            **dict(zip(CALENDAR_FEATURES, fields)),
        }
    )
