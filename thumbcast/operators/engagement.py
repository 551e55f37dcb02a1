"""Build the per-video engagement and feature tables, and enrich them with metadata."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_samp

from thumbcast.columns import (
    BASE_FEATURES,
    COUNTERS,
    MEAN_SENTIMENT_SCORES,
    TARGET,
    find_column,
    resolve_column,
)
from thumbcast.frames import create_local_df
from thumbcast.functions.dates import age_days, parse_day_first_timestamp
from thumbcast.functions.statistics import percent
from thumbcast.functions.text import null_if_in
from thumbcast.operators.cleaning import (
    clean_category,
    coerce_numeric,
    conform_columns,
    drop_incomplete,
)
from thumbcast.operators.comments import attach_sentiment, drop_missing_keys
from thumbcast.operators.encoding import encode_dictionary
from thumbcast.operators.features import (
    approval_class,
    add_engagement_ratios,
    add_log_features,
    views_per_like,
)
from thumbcast.operators.language import LanguageProfiles, detect_language
from thumbcast.operators.quantiles import column_medians
from thumbcast.operators.skew import skew_join
from thumbcast.workspace import checkpoint

VIDEO_IDENTIFIERS = ("row_index", "video_id", "channel_id", "published_at")
VIDEO_COLUMNS = (*VIDEO_IDENTIFIERS, *COUNTERS)
RATIOS = (
    "like_dislike_score",
    "view_like_ratio",
    "view_dislike_ratio",
    "dislike_like_ratio",
)
ENGAGEMENT_SCHEMA = """
    row_index BIGINT, video_id STRING, channel_id STRING, published_at STRING, view_count BIGINT, likes BIGINT,
    dislikes BIGINT, comment_count BIGINT, desc_lang STRING, like_dislike_score DOUBLE, ld_score_ohe INT,
    view_like_ratio DOUBLE, view_dislike_ratio DOUBLE, dislike_like_ratio DOUBLE, no_comments INT, avg_pos DOUBLE,
    avg_neu DOUBLE, avg_neg DOUBLE, avg_compound DOUBLE, comment_sample_size BIGINT"""

# When the video list's counters were captured. Also the default reference time for video age.
SNAPSHOT_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def counters_with_sentiment(videos: DataFrame, rollup: DataFrame) -> DataFrame:
    """Fill missing or invalid counters with 0 and add each video's mean comment sentiment."""
    return attach_sentiment(
        coerce_numeric(videos, COUNTERS, default=0, integer=True), rollup
    )


def engagement_table(
    videos: DataFrame, rollup: DataFrame, profiles: LanguageProfiles | None = None
) -> DataFrame:
    """Return every video row with its counters, ratios, approval class, description language and comment sentiment.

    Without ``profiles``, descriptions are not read and ``desc_lang`` is null.
    """
    if profiles:
        # Checkpoint so that hot key detection does not scan every description a second time.
        videos = checkpoint(
            detect_language(
                videos.select(*VIDEO_COLUMNS, "description"), "description", profiles
            )
        )
    else:
        videos = videos.select(
            *VIDEO_COLUMNS, lit(None).cast("string").alias("desc_lang")
        )
    engagement = add_engagement_ratios(counters_with_sentiment(videos, rollup))
    return engagement.select(
        *VIDEO_COLUMNS,
        "desc_lang",
        RATIOS[0],
        approval_class("like_dislike_score").alias("ld_score_ohe"),
        *RATIOS[1:],
        "no_comments",
        *MEAN_SENTIMENT_SCORES,
        "comment_sample_size",
    )


def summarise_engagement(engagement: DataFrame) -> DataFrame:
    """Summarise the engagement table as 27 rows of ``(measure, statistic, value)``."""
    engagement = checkpoint(
        engagement.select(
            "no_comments",
            "ld_score_ohe",
            "comment_sample_size",
            *MEAN_SENTIMENT_SCORES,
            *RATIOS,
        )
    )
    groups = {
        "with_comments": col("no_comments") == 0,
        "without_comments": col("no_comments") == 1,
        "class_negative": col("ld_score_ohe") == -1,
        "class_mixed": col("ld_score_ohe") == 0,
        "class_positive": col("ld_score_ohe") == 1,
    }
    aggregates = {
        (name, "count"): count_if(condition) for name, condition in groups.items()
    }
    aggregates |= {
        (name, "percent"): percent(count_if(condition), count("*"))
        for name, condition in groups.items()
    }
    aggregates |= {
        (name, "mean"): avg(name)
        for name in ("comment_sample_size", *MEAN_SENTIMENT_SCORES, *RATIOS)
    }
    aggregates |= {(name, "std"): stddev_samp(name) for name in MEAN_SENTIMENT_SCORES}

    stats = dict(
        zip(
            aggregates,
            engagement.agg(
                *(expr.cast("double") for expr in aggregates.values())
            ).first(),
        )
    )
    medians = column_medians(engagement, RATIOS)
    stats |= {(name, "median"): medians.get(name) for name in RATIOS}
    rows = [(*stat_key, value) for stat_key, value in stats.items()]
    return create_local_df(
        engagement.sparkSession, rows, "measure STRING, statistic STRING, value DOUBLE"
    )


def feature_table(
    engagement: DataFrame, as_of: datetime = SNAPSHOT_TIME, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table: identifiers, raw and log dislikes, and features that do not derive from dislikes.

    The input must have the columns produced by :func:`counters_with_sentiment`. Other columns are dropped unless
    listed in ``keep``. A timezone-naive ``as_of`` is treated as UTC.
    """
    as_of_ts = lit(
        (as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)).isoformat()
    ).cast("timestamp")
    features = add_log_features(engagement, COUNTERS).withColumns(
        {
            "age": age_days(parse_day_first_timestamp("published_at"), as_of_ts),
            "view_like_ratio": views_per_like("add_one"),
        }
    )
    return features.select(
        *dict.fromkeys([*VIDEO_IDENTIFIERS, "dislikes", TARGET, *BASE_FEATURES, *keep])
    )


def clean_metadata(raw_metadata: DataFrame) -> DataFrame:
    """Decode the genre, convert the duration to a number, and replace empty video ids with null."""
    cleaned = coerce_numeric(clean_category(raw_metadata, "genre"), ["duration"])
    return cleaned.withColumn("video_id", null_if_in("video_id", [""]))


def encode_metadata(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop rows missing a genre or duration and add ``genre_id``. Return the encoded rows and the genre dictionary."""
    return encode_dictionary(
        drop_incomplete(cleaned, ["genre", "duration"]), "genre", "genre_id"
    )


def join_metadata(videos: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner-join the metadata on video id, adding whichever of ``duration`` and ``genre_id`` it provides.

    Columns are resolved from known aliases. Duplicate ids produce one row per match; null or empty ids never match.
    """
    videos = videos.withColumnRenamed(
        resolve_column(videos.columns, "video_id"), "video_id"
    )
    metadata_cols = {
        role: name
        for role in ("duration", "genre_id")
        if (name := find_column(metadata.columns, role))
    }
    if not metadata_cols:
        raise ValueError(
            f"no duration or genre column among: {', '.join(metadata.columns)}"
        )
    metadata = drop_missing_keys(
        conform_columns(metadata, {"video_id": None, **metadata_cols})
    )
    return skew_join(
        drop_missing_keys(videos), metadata, "video_id", "inner", many_to_many=True
    ).select(*videos.columns, *metadata_cols)
