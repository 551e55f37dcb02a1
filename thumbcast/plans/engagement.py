"""Jobs that build per-video tables from the video list and its scored comments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, lit, log1p

from thumbcast.columns import (
    COUNTERS,
    SENTIMENT_SCORES,
    TARGET,
    derives_from_target,
    require_columns,
)
from thumbcast.frames import repartition_small_scan
from thumbcast.operators import comments, coverage, engagement
from thumbcast.operators.cleaning import (
    as_number,
    filter_eligible,
    quarantine,
    select_feature_set,
    tier_features,
)
from thumbcast.operators.features import rate_features
from thumbcast.operators.language import (
    LanguageProfiles,
    detect_language,
    fit_language_profiles,
)
from thumbcast.operators.profile import missing_percentages
from thumbcast.sources.ranges import (
    RowRange,
    plan_ranges,
    read_parts,
    process_pending_ranges,
)
from thumbcast.sources.runs import Folder, Run
from thumbcast.sources.tables import Inputs, load, get_input_size_bytes
from thumbcast.workspace import checkpoint


def load_profiles(spark: SparkSession, inputs: Inputs) -> LanguageProfiles:
    """Fit language profiles on the labelled samples in ``inputs``."""
    return fit_language_profiles(
        load(spark, inputs, "language_samples", ["lang", "text"])
    )


def video_sentiment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the mean sentiment and comment count for each video with comments."""
    return comments.aggregate_sentiment(
        load(spark, inputs, "scored_comments", ["video_id", *SENTIMENT_SCORES])
    )


def build_engagement_table(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    start: int | None = None,
    end: int | None = None,
    resume: bool = False,
    rows_per_part: int | None = None,
) -> DataFrame:
    """Write each video row with its counters, approval ratios and class, language and mean comment sentiment.

    Rows with an unparseable counter are quarantined to an error log without failing the job. With ``resume``, the
    latest run in ``output`` continues with its unprocessed rows; otherwise a new run replaces it.
    """
    videos = load(
        spark,
        inputs,
        "videos",
        [*engagement.VIDEO_COLUMNS, "description"],
        as_text=COUNTERS,
    )
    sentiment_df = video_sentiment(spark, inputs)
    ranges = plan_ranges(
        videos,
        "row_index",
        start,
        end,
        get_input_size_bytes(spark, inputs, "videos"),
        rows_per_part,
    )
    if len(ranges) > 1:
        sentiment_df = checkpoint(sentiment_df)
    profiles = load_profiles(spark, inputs)
    error_conditions = {
        f"{name}_unreadable": isnotnull(name)
        & as_number(videos, name, integer=True).isNull()
        for name in COUNTERS
    }

    def write_part(part_dir: Folder, row_range: RowRange) -> None:
        valid_df, errors_df = quarantine(
            videos.filter(row_range.holds("row_index")),
            error_conditions,
            "row_index",
            "video_id",
        )
        part_dir.write(
            "engagement",
            engagement.engagement_table(
                repartition_small_scan(valid_df, "row_index"), sentiment_df, profiles
            ),
        )
        part_dir.write("errors", errors_df, "csv")

    with Run(spark, "engagement", output, resume=resume) as run:
        process_pending_ranges(run, ranges, write_part)
        return read_parts(run, "engagement", engagement.ENGAGEMENT_SCHEMA)


def engagement_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise comment coverage, approval classes, sentiment and ratios across the engagement table."""
    videos = load(spark, inputs, "videos", engagement.VIDEO_COLUMNS)
    return engagement.summarise_engagement(
        engagement.engagement_table(videos, video_sentiment(spark, inputs))
    )


def build_feature_table(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    as_of: datetime = engagement.SNAPSHOT_TIME,
    tier: str | None = None,
    extra_features: Sequence[str] = (),
) -> DataFrame:
    """Write the feature table, with video age computed relative to ``as_of``.

    It contains all base features or those of the given ``tier``, plus any ``extra_features`` from the engagement table.
    The run report lists requested features derived from dislikes (target leakage) and each column's missing percentage.
    """
    requested = [*(tier_features(tier) if tier else ()), *extra_features]
    profiles = load_profiles(spark, inputs) if "desc_lang" in requested else None
    engagement_df = engagement.engagement_table(
        load(spark, inputs, "videos"), video_sentiment(spark, inputs), profiles
    )
    features_df = engagement.feature_table(
        engagement_df,
        as_of,
        keep=[name for name in requested if name in engagement_df.columns],
    )
    require_columns(features_df.columns, requested, "the model table")
    with Run(spark, "features", output) as run:
        output_df = run.write(
            "features",
            (
                select_feature_set(features_df, tier, extra_features)
                if tier
                else features_df
            ),
        )
        run.report(
            leaking_features=list(filter(derives_from_target, requested)),
            missing_pct=missing_percentages(output_df),
        )
        return output_df


def merge_video_metadata(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    as_of: datetime = engagement.SNAPSHOT_TIME,
) -> DataFrame:
    """Write the feature table joined with duration and genre id, repeating a video per complete metadata record."""
    videos = load(spark, inputs, "videos", engagement.VIDEO_COLUMNS)
    shards = load(spark, inputs, "metadata_shards", ["video_id", "duration", "genre"])
    engagement_df = engagement.counters_with_sentiment(
        videos, video_sentiment(spark, inputs)
    )
    features_df = engagement.feature_table(engagement_df, as_of)
    with Run(spark, "merged-features", output) as run:
        metadata_df, _ = engagement.encode_metadata(
            checkpoint(engagement.clean_metadata(shards))
        )
        return run.write(
            "features", engagement.join_metadata(checkpoint(features_df), metadata_df)
        )


def engineer_rate_features(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the video list with per-view rates, title length and the log target, and return the new columns."""
    videos = load(spark, inputs, "videos")
    features_df = rate_features(videos).withColumn(
        TARGET, log1p(coalesce("dislikes", lit(0)))
    )
    with Run(spark, "rate-features", output) as run:
        output_df = run.write("videos", features_df)
        run.report(missing_pct=missing_percentages(output_df))
        return output_df.select(
            "row_index", "video_id", *output_df.drop(*videos.columns).columns
        )


def eligible_english_videos(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    require_id: bool = True,
    require_dislikes: bool = True,
    require_english: bool = True,
) -> DataFrame:
    """Write the videos eligible for training: those with an id, some dislikes and an English description."""
    videos = load(
        spark, inputs, "videos", ["row_index", "video_id", "dislikes", "description"]
    )
    eligible_df = filter_eligible(
        videos,
        "video_id" if require_id else None,
        "dislikes" if require_dislikes else None,
        None,
    )
    if require_english:
        labelled_df = detect_language(
            repartition_small_scan(eligible_df, "row_index"),
            "description",
            load_profiles(spark, inputs),
        )
        eligible_df = filter_eligible(labelled_df, key=None, target=None, language="en")
    with Run(spark, "eligible-videos", output) as run:
        run.report(rows_before=videos.count())
        return run.write(
            "eligible", eligible_df.select("row_index", "video_id", "dislikes")
        )


def comment_coverage_bounds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the comment crawl's first and last positions in the video list, and the number of videos with comments."""
    videos = load(
        spark,
        inputs,
        "videos",
        ["row_index", "video_id", "title", "channel_title", *COUNTERS],
    )
    return coverage.coverage_bounds(
        videos, load(spark, inputs, "scored_comments", ["line_id", "video_id"])
    )


def comment_coverage_gaps(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the videos in the crawled range that have no comments, so they can be refetched."""
    comments_df = load(spark, inputs, "scored_comments", ["line_id", "video_id"])
    videos = load(
        spark, inputs, "videos", ["row_index", "video_id", "title", "channel_title"]
    )
    crawled_df = coverage.filter_to_crawled_range(videos, comments_df)
    with Run(spark, "coverage-gaps", output) as run:
        gaps_df = run.write("gaps", coverage.coverage_gaps(crawled_df, comments_df))
        video_count = crawled_df.count()
        gap_count = run.figures["gaps_rows"]
        run.report(
            videos_in_range=video_count,
            with_comments=video_count - gap_count,
            without_comments=gap_count,
        )
        return gaps_df


def comment_polarity_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the positive, neutral, negative and unscored comments for each video."""
    return comments.count_polarities(
        load(spark, inputs, "scored_comments", ["video_id", "compound"])
    )


def sentiment_extremes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the most negative and most positive comment for each video."""
    comments_df = load(
        spark, inputs, "scored_comments", ["line_id", "video_id", "compound", "text"]
    )
    return comments.find_sentiment_extremes(comments_df, "line_id")
