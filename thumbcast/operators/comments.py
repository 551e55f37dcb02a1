"""Per-video aggregations of scored comments. All use map-side partial aggregation, so hot keys add no extra cost."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from thumbcast.columns import MEAN_SENTIMENT_SCORES, SENTIMENT_SCORES, quoted
from thumbcast.frames import broadcast_if_small
from thumbcast.functions.core import ColumnOrName
from thumbcast.functions.numbers import finite_or_null
from thumbcast.functions.text import strip
from thumbcast.operators.skew import skew_join

NEUTRAL_SCORES = {"pos": 0.0, "neu": 1.0, "neg": 0.0, "compound": 0.0}
POLARITIES = ("positive", "neutral", "negative", "unscored")
POLARITY_THRESHOLD = 0.05

_ROUNDING_TOLERANCE = 1e-12


def drop_missing_keys(df: DataFrame, key: str = "video_id") -> DataFrame:
    """Drop rows whose key is null or empty."""
    return df.filter(col(key) != "")


def filter_by_keys(
    comments: DataFrame, videos: DataFrame, comment_key: str, video_key: str
) -> DataFrame:
    """Semi-join comments to videos on the trimmed id, leaving the comment rows unchanged. Blank ids never match."""
    video_ids = drop_missing_keys(
        videos.select(strip(quoted(video_key)).alias("_key")), "_key"
    ).distinct()
    keyed = comments.withColumn("_key", strip(quoted(comment_key)))
    hinted_ids = broadcast_if_small(video_ids)
    matched = (
        skew_join(keyed, video_ids, "_key", "left_semi")
        if hinted_ids is video_ids
        else keyed.join(hinted_ids, "_key", "left_semi")
    )
    return matched.drop("_key")


def aggregate_sentiment(comments: DataFrame, key: str = "video_id") -> DataFrame:
    """Compute mean scores and the comment count per video, ignoring non-finite scores. Supports streaming input."""
    means = (
        avg(finite_or_null(score_col)).alias(mean_col)
        for score_col, mean_col in zip(SENTIMENT_SCORES, MEAN_SENTIMENT_SCORES)
    )
    return (
        drop_missing_keys(comments, key)
        .groupBy(key)
        .agg(*means, count("*").alias("comment_sample_size"))
    )


def fill_missing_sentiment(
    df: DataFrame, fill_strategy: Literal["neutral", "null"] = "neutral"
) -> DataFrame:
    """After an outer join with the rollup, flag videos without comments and set their means to neutral or null."""
    if fill_strategy not in ("neutral", "null"):
        raise ValueError(
            f"videos without comments are 'neutral' or 'null', not {fill_strategy!r}"
        )
    is_unmatched = col("comment_sample_size").isNull()
    columns = {
        "no_comments": is_unmatched.cast("int"),
        "comment_sample_size": coalesce("comment_sample_size", lit(0)),
    }
    if fill_strategy == "neutral":
        for score_col, mean_col in zip(SENTIMENT_SCORES, MEAN_SENTIMENT_SCORES):
            columns[mean_col] = when(is_unmatched, NEUTRAL_SCORES[score_col]).otherwise(
                col(mean_col)
            )
    return df.withColumns(columns)


def attach_sentiment(
    videos: DataFrame,
    rollup: DataFrame,
    fill_strategy: Literal["neutral", "null"] = "neutral",
    key: str = "video_id",
) -> DataFrame:
    """Add each video's mean sentiment, ``comment_sample_size`` and ``no_comments``."""
    return fill_missing_sentiment(skew_join(videos, rollup, key, "left"), fill_strategy)


def find_sentiment_extremes(
    comments: DataFrame, order_by: str, key: str = "video_id"
) -> DataFrame:
    """Return the score and text of each video's most negative and most positive comment. Ties go to the earliest.

    If no comment scores below 1, the most negative score defaults to 1. If none scores above -1, the most positive
    score defaults to -1. The text is empty in both cases.
    """
    score = finite_or_null("compound")

    def min_by_score(signed_score: Column) -> Column:
        return F.min(
            when(
                signed_score < 1, struct(signed_score.alias("score"), order_by, "text")
            )
        )

    extremes = (
        drop_missing_keys(comments, key)
        .groupBy(key)
        .agg(
            min_by_score(score).alias("negative"),
            min_by_score(-score).alias("positive"),
        )
    )
    return extremes.select(
        key,
        coalesce("negative.score", lit(1.0)).alias("most_negative_score"),
        strip(coalesce("negative.text", lit(""))).alias("most_negative_text"),
        coalesce(-col("positive.score"), lit(-1.0)).alias("most_positive_score"),
        strip(coalesce("positive.text", lit(""))).alias("most_positive_text"),
    )


def polarity_label(compound: ColumnOrName) -> Column:
    """Label a compound score as ``positive``, ``neutral`` or ``negative``. Non-finite scores return null."""
    score = finite_or_null(compound)
    return (
        when(score >= POLARITY_THRESHOLD, "positive")
        .when(score <= -POLARITY_THRESHOLD, "negative")
        .when(score.isNotNull(), "neutral")
    )


def count_polarities(comments: DataFrame, key: str = "video_id") -> DataFrame:
    """Count positive, neutral, negative and unscored comments per video."""
    label = coalesce(polarity_label("compound"), lit("unscored"))
    labelled = drop_missing_keys(comments, key).select(key, label.alias("label"))
    counts = (count_if(col("label") == name).alias(name) for name in POLARITIES)
    return labelled.groupBy(key).agg(*counts)


def attach_scorer_comparison(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Add per-video means of the stored ``compound`` and the ``classify_text`` scores, and their agreement rate.

    ``agreement`` is the fraction of matching labels among comments labelled by both scorers. The join key is the
    trimmed video id. Videos without comments get zero counts and null means.
    """
    join_key = strip("video_id").alias("_key")
    is_classified = col("sentiment_pred_score").isNotNull()
    labels_match = when(
        is_classified, polarity_label("compound") == col("sentiment_pred")
    )
    mean_compound = avg(finite_or_null("compound"))
    rollup = comments.groupBy(join_key).agg(
        count("*").alias("comment_rows"),
        when(F.abs(mean_compound) <= _ROUNDING_TOLERANCE, 0.0)
        .otherwise(mean_compound)
        .alias("comment_compound"),
        count_if(is_classified).alias("classified_rows"),
        *(
            avg(f"sentiment_{label}").alias(f"model_{label}")
            for label in ("negative", "neutral", "positive")
        ),
        avg(labels_match.cast("int")).alias("agreement"),
    )
    joined = skew_join(videos.select("*", join_key), rollup, "_key", "left")
    return joined.drop("_key").fillna({"comment_rows": 0, "classified_rows": 0})
