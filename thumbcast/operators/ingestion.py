"""Ingest the video list and raw responses into keyed tables of comments, metadata and counters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType

from thumbcast.columns import find_column, quoted
from thumbcast.functions.core import all_of
from thumbcast.functions.keys import extract_key
from thumbcast.functions.payloads import statistics_counters, text_members
from thumbcast.operators.cleaning import build_error_log
from thumbcast.operators.ordering import (
    GROUP_ROWS,
    ORDINAL,
    latest_per_key,
    filter_row_range,
    with_ordinal,
)
from thumbcast.operators.skew import skew_join
from thumbcast.workspace import checkpoint

COMMENTS_PER_VIDEO = 50
METADATA_FIELDS = ("duration", "genre")
ARRIVAL_ORDER = ("fetched_at", "fetch_id")


def infer_key(
    df: DataFrame, position_col: str, dialect: str, preferred_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each row's position, extracted ``video_id`` and ``source_column``; the last two are null without a key.

    Columns are tried in order: ``preferred_cols``, the standard ID column, then every other string column.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    candidates = dict.fromkeys(
        filter(
            None, [*preferred_cols, find_column(string_cols, "video_id"), *string_cols]
        )
    )
    tagged_keys = (
        concat(extract_key(quoted(name), dialect), lit(f" {name}"))
        for name in candidates
    )
    extracted = df.select(
        position_col, split(coalesce(*tagged_keys), " ", 2).alias("found")
    )
    return extracted.select(
        position_col,
        col("found")[0].alias("video_id"),
        col("found")[1].alias("source_column"),
    )


def deduplicate_keep_first(
    df: DataFrame,
    key: str,
    position_col: str,
    start: int | None = None,
    end: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Keep the first row per non-null key within a row range, optionally returning only the earliest ``limit`` rows."""
    value_cols = [name for name in df.columns if name not in (key, position_col)]
    grouped = (
        filter_row_range(df, position_col, start, end)
        .groupBy(key)
        .agg(F.min(struct(position_col, *value_cols)).alias("first"))
    )
    deduplicated = grouped.filter(col(key).isNotNull()).select(key, "first.*")
    if limit is None:
        return deduplicated
    return (
        with_ordinal(deduplicated, [position_col])
        .filter(col(ORDINAL) <= limit)
        .drop(ORDINAL, GROUP_ROWS)
    )


def build_work_list(
    videos: DataFrame,
    start: int | None = None,
    end: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the distinct valid keys in the video list, each with the ``first_row`` it appears in."""
    keys = infer_key(videos, "row_index", "url").withColumnRenamed(
        "row_index", "first_row"
    )
    return deduplicate_keep_first(keys, "video_id", "first_row", start, end, limit)


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the comment downloads that have no ``fetch_error``."""
    return fetches.filter(col("fetch_error").isNull())


def get_latest_downloads(
    fetches: DataFrame, max_comments: int = COMMENTS_PER_VIDEO
) -> DataFrame:
    """Return the newest ``max_comments`` ``entries`` (never null) from each video's latest successful download."""
    if max_comments < 1:
        raise ValueError("at least one comment per video must be kept")
    entries = coalesce(F.slice("entries", 1, max_comments), array()).alias("entries")
    downloads = filter_successful_fetches(fetches).select(
        "video_id", *ARRIVAL_ORDER, entries
    )
    return latest_per_key(downloads, "video_id", ARRIVAL_ORDER)


def ingest_comments(downloads: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per comment, with its fields and a 1-based ``comment_index``."""
    other_cols = downloads.drop("entries").columns
    entries = downloads.select(
        *other_cols, posexplode("entries").alias("position", "entry")
    )
    return entries.select(
        *other_cols, (col("position") + 1).alias("comment_index"), "entry.*"
    )


def get_latest_metadata(
    fetches: DataFrame, fields: Sequence[str] = METADATA_FIELDS
) -> DataFrame:
    """Extract ``fields`` as strings from each video's latest payload that is a non-empty JSON object."""
    parsed = fetches.select(
        "video_id", *ARRIVAL_ORDER, inline(text_members("payload", fields))
    )
    return latest_per_key(parsed, "video_id", ARRIVAL_ORDER)


def ingest_metadata(videos: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join the video list's keys to the output of :func:`get_latest_metadata`, recording any ``problems``."""
    fields = metadata.drop("video_id").columns
    video_keys = checkpoint(infer_key(videos, "row_index", "strict"))
    joined = skew_join(
        video_keys, metadata.withColumn("fetched", lit(True)), "video_id", "left"
    )
    problems = (
        when(col("video_id").isNull(), array(lit("no_key")))
        .when(col("fetched").isNull(), array(lit("fetch_failed")))
        .otherwise(
            array_compact(
                array(*(when(isnull(name), f"{name}_missing") for name in fields))
            )
        )
    )
    return joined.select("row_index", "video_id", *fields, problems.alias("problems"))


def filter_accepted_metadata(ingested: DataFrame) -> DataFrame:
    """Return the rows from :func:`ingest_metadata` that have a key, including those with missing fields."""
    return ingested.filter(col("video_id").isNotNull()).drop("problems")


def build_metadata_error_log(ingested: DataFrame) -> DataFrame:
    """Build an error log with one entry per problem reported by :func:`ingest_metadata`."""
    return build_error_log(ingested, "row_index", "video_id", explode("problems"))


def ingest_statistics(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with its three counters, dropping rows that have none. Supports streaming DataFrames."""
    return requests.select(
        *requests.drop("payload").columns, inline(statistics_counters("payload"))
    )


def consolidate_stored_metadata(shards: DataFrame) -> DataFrame:
    """Deduplicate the shards of an interrupted run to one row per ``row_index``.

    The complete record that sorts last is marked ``kept``. If there is none, the row is ``unresolved`` with null values.
    """
    value_cols = ["video_id", *METADATA_FIELDS]
    is_complete = all_of(col(name) != "" for name in value_cols)
    deduplicated = shards.groupBy("row_index").agg(
        F.max(when(is_complete, struct("source_file", *value_cols))).alias("line")
    )
    origin = when(col("line").isNull(), "unresolved").otherwise("kept")
    return deduplicated.select(
        "row_index", *(f"line.{name}" for name in value_cols), origin.alias("origin")
    )


def get_metadata_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new or changed rows to upsert, with their ``origin``. Rows stored as ``kept`` are never updated."""
    values = struct("video_id", *METADATA_FIELDS)
    joined = incoming.join(
        stored.select("row_index", "origin", values.alias("stored")),
        "row_index",
        "left",
    )
    origin = col("origin")
    is_changed = (
        origin.isNull()
        | (origin == "unresolved")
        | ((origin != "kept") & (values != col("stored")))
    )
    new_origin = when(origin.isNull() | (origin == "inserted"), "inserted").otherwise(
        "updated"
    )
    return joined.filter(is_changed).select(
        *incoming.columns, new_origin.alias("origin")
    )
