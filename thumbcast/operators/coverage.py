"""Measure how much of the video list a comment crawl covered."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, max_by, min_by, struct
from pyspark.sql.types import StructType

from thumbcast.frames import create_local_df
from thumbcast.functions.text import truncate_text
from thumbcast.operators.comments import drop_missing_keys
from thumbcast.operators.skew import skew_join

log = logging.getLogger(__name__)

SHORT_TITLE_LENGTH = 50


@dataclass(frozen=True)
class CrawlBoundary:
    """The video id of a crawl's first or last comment, and the first matching row in the video list, if any."""

    video_id: str | None
    video: Row | None


def find_crawl_boundaries(
    videos: DataFrame, comments: DataFrame, order_by: str = "line_id"
) -> dict[str, CrawlBoundary]:
    """Return the crawl boundaries, keyed by ``first`` and ``last``."""
    first = min_by("video_id", order_by)
    last = max_by("video_id", order_by)
    boundary_ids = comments.agg(first.alias("first"), last.alias("last")).first()
    grouped = (
        drop_missing_keys(videos)
        .filter(col("video_id").isin(*boundary_ids))
        .groupBy("video_id")
    )
    videos_by_id = dict(
        grouped.agg(min_by(struct(*videos.columns), "row_index")).collect()
    )
    for bound, video_id in boundary_ids.asDict().items():
        if video_id not in videos_by_id:
            log.warning(
                "the video of the %s comment, %r, is not in the list", bound, video_id
            )
    return {
        bound: CrawlBoundary(video_id, videos_by_id.get(video_id))
        for bound, video_id in boundary_ids.asDict().items()
    }


def coverage_bounds(
    videos: DataFrame, comments: DataFrame, order_by: str = "line_id"
) -> DataFrame:
    """Return one row per crawl boundary, with its video list columns and the number of videos that have comments."""
    rows = [
        {
            **(boundary.video.asDict() if boundary.video else {}),
            "bound": bound,
            "video_id": boundary.video_id,
        }
        for bound, boundary in find_crawl_boundaries(videos, comments, order_by).items()
    ]
    schema = StructType(
        [*StructType.fromDDL("bound STRING"), *videos.schema.toNullable()]
    )
    commented_video_count = (
        drop_missing_keys(comments).select("video_id").distinct().count()
    )
    return create_local_df(videos.sparkSession, rows, schema).select(
        "bound",
        "video_id",
        _file_line_number(),
        *videos.drop("row_index", "video_id").columns,
        lit(commented_video_count).cast("long").alias("commented_videos"),
    )


def filter_to_crawled_range(
    videos: DataFrame, comments: DataFrame, order_by: str = "line_id"
) -> DataFrame:
    """Keep the videos between the crawl boundaries, inclusive. Return no rows if either boundary is not in the list."""
    first, last = (
        boundary.video
        for boundary in find_crawl_boundaries(
            videos.select("row_index", "video_id"), comments, order_by
        ).values()
    )
    return videos.filter(
        col("row_index").between(first.row_index, last.row_index)
        if first and last
        else lit(False)
    )


def coverage_gaps(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the videos that have no comments. ``videos`` is usually the output of :func:`filter_to_crawled_range`."""
    gaps = skew_join(
        videos,
        drop_missing_keys(comments).select("video_id").distinct(),
        "video_id",
        "left_anti",
    )
    short_title = truncate_text("title", SHORT_TITLE_LENGTH).alias("short_title")
    return gaps.select(_file_line_number(), "video_id", short_title, "channel_title")


def _file_line_number() -> Column:
    """Return the row's line number in the video list file, accounting for the header line."""
    return (col("row_index") + 1).alias("file_line")
