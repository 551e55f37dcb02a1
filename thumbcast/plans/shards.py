"""Jobs that read, filter, combine and audit CSV files from crawls and spreadsheet exports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from thumbcast import files
from thumbcast.columns import COUNTERS, resolve_column
from thumbcast.frames import create_local_df
from thumbcast.operators.cleaning import DROP_PRESETS, drop_columns
from thumbcast.operators.comments import filter_by_keys
from thumbcast.operators.engagement import (
    VIDEO_IDENTIFIERS,
    clean_metadata,
    encode_metadata,
)
from thumbcast.operators.profile import approximate_distinct_counts, missing_by_shard
from thumbcast.sources.delimited import (
    SHARD,
    Shards,
    scan_csv,
    scan_headerless,
    scan_lines,
    shard_folder,
)
from thumbcast.sources.headers import CSV_SUFFIXES
from thumbcast.sources.runs import Folder, Run
from thumbcast.sources.schemas import get_table_schema
from thumbcast.sources.tables import Inputs, load, load_shards, locate
from thumbcast.workspace import checkpoint

log = logging.getLogger(__name__)

LIST_COLUMNS = (*VIDEO_IDENTIFIERS, *COUNTERS, "description")
METADATA_COLUMNS = (
    "video_id",
    "duration",
    "genre",
    "genre_id",
    "row_index",
    "source_file",
)


def read_video_csv(
    spark: SparkSession, inputs: Inputs, *, columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Read the given columns from the raw video CSV files, applying the schema and parsing null tokens as null."""
    return scan_csv(
        spark, locate(spark, inputs, "videos"), get_table_schema("videos"), columns
    )


def read_headerless_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read a spreadsheet export of the training table by column position, ignoring repeated headers and error cells."""
    return scan_headerless(
        spark,
        locate(spark, inputs, "training_videos"),
        get_table_schema("training_videos"),
    )


def read_mixed_shards(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read metadata shards with mixed headers into one DataFrame. Files without an ID column are logged and skipped."""
    return _conform_to_metadata_schema(
        load_shards(spark, inputs, "metadata_shards", required=["video_id"]).rows
    )


def salvage_damaged_shards(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    suffixes: Sequence[str] = CSV_SUFFIXES,
) -> DataFrame:
    """Recover valid rows from corrupt comment shards and return the parse status of every line.

    Files whose names end in one of ``suffixes`` are parsed line by line, so a malformed line affects only one row.
    Writes valid rows to ``comments``, malformed lines to ``errors`` (with file, line number, reason and raw text),
    and per-shard counts of lines read, kept and quarantined to ``shards``.
    """
    _check_output_outside_input(spark, inputs, "scored_comments", output)
    schema = StructType(
        [
            field
            for field in get_table_schema("scored_comments")
            if field.name != "source_file"
        ]
    )
    with Run(spark, "salvaged-comments", output) as run:
        shards = scan_lines(
            spark, locate(spark, inputs, "scored_comments"), schema, suffixes
        )
        lines_df = shards.rows.withColumnRenamed(SHARD, "source_file")
        is_valid = col("status") == "ok"
        run.write(
            "comments",
            lines_df.filter(is_valid).select(get_table_schema("scored_comments").names),
        )
        run.write(
            "errors",
            lines_df.filter(~is_valid).selectExpr(
                "source_file", "line_no", "status AS reason", "raw"
            ),
        )
        files_df = create_local_df(
            spark,
            [(name, None) for name in shards.names],
            "source_file STRING, status STRING",
        )
        counts = {
            "lines_read": F.count("status"),
            "kept": count_if(is_valid),
            "quarantined": count_if(~is_valid),
        }
        by_shard = (
            lines_df.select(files_df.columns).union(files_df).groupBy("source_file")
        )
        run.write(
            "shards",
            by_shard.agg(*(count.alias(name) for name, count in counts.items())),
            "csv",
        )
        return lines_df.drop("raw")


def filter_comment_shards(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    comment_id_column: str | None = None,
    video_id_column: str | None = None,
) -> DataFrame:
    """Filter each comment shard to the videos in the ``videos`` table and write it as CSV.

    A shard with no matching comments still produces a header-only file and a row count of 0.
    """
    _check_output_outside_input(spark, inputs, "scored_comments", output)
    shards = load_shards(spark, inputs, "scored_comments")
    videos_df = load(spark, inputs, "videos")
    comment_key = resolve_column(shards.rows.columns, "video_id", comment_id_column)
    video_key = resolve_column(videos_df.columns, "video_id", video_id_column)
    with Run(spark, "filtered-comments", output) as run:
        matched_df = checkpoint(
            filter_by_keys(shards.rows, videos_df, comment_key, video_key)
        )
        output_df = run.write("comments", matched_df, "csv", by=[SHARD])
        for (shard,) in (
            _write_shard_counts(run, shards, matched_df)
            .filter("rows = 0")
            .select(SHARD)
            .toLocalIterator()
        ):
            run.write_records(
                f"comments/{shard_folder(shard or '')}/part-empty",
                [],
                output_df.columns,
            )
        return output_df


def combine_comment_scores(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    file_format: str = "csv",
) -> DataFrame:
    """Combine the comment shards into one table of scores, dropping comment IDs, authors, votes and text."""
    return _combine_comments(spark, inputs, output, "scores_only", file_format)


def combine_comment_texts(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    file_format: str = "csv",
) -> DataFrame:
    """Combine the comment shards into one table of texts for rescoring, dropping authors and existing scores."""
    return _combine_comments(spark, inputs, output, "text_only", file_format)


def strip_comment_text(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write a CSV copy of the comments without the text column to reduce file size."""
    _check_output_outside_input(spark, inputs, "scored_comments", output)
    shards = load_shards(spark, inputs, "scored_comments")
    if "text" not in shards.rows.columns:
        log.warning("the comments have no text column, so the copy keeps every column")
    with Run(spark, "comments-without-text", output) as run:
        return run.write(
            "comments", drop_columns(shards.rows.drop(SHARD), "no_text"), "csv"
        )


def combine_metadata_shards(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Clean the metadata shards, drop rows missing a genre or duration, and write them with label-encoded genres."""
    _check_output_outside_input(spark, inputs, "metadata_shards", output)
    shards = load_shards(spark, inputs, "metadata_shards")
    with Run(spark, "metadata", output) as run:
        cleaned_df = checkpoint(
            clean_metadata(_conform_to_metadata_schema(shards.rows))
        )
        metadata_df, genres_df = encode_metadata(cleaned_df)
        write_genre_dictionary(run, genres_df)
        run.report(rows_before_dropping=cleaned_df.count())
        return run.write("metadata", metadata_df.select(*METADATA_COLUMNS))


def audit_metadata_shards(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Count the rows missing a genre, a duration or both in each metadata shard, and report the totals."""
    counts_df = missing_by_shard(
        load(spark, inputs, "metadata_shards"), "genre", "duration"
    )
    with Run(spark, "metadata-audit", output) as run:
        return run.write(
            "shards",
            counts_df,
            measures=[F.sum(name).alias(name) for name in counts_df.columns[1:]],
        )


def approx_distinct_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct video, comment and author counts per comment shard and overall (labelled ``*``)."""
    aliases = {
        "video_id": "distinct_videos",
        "cid": "distinct_comments",
        "author": "distinct_authors",
    }
    comments_df = load(spark, inputs, "scored_comments", ["source_file", *aliases])
    return approximate_distinct_counts(
        comments_df, list(aliases), "source_file"
    ).select(
        when(col("overall"), "all").otherwise("shard").alias("scope"),
        when(col("overall"), "*").otherwise(col("source_file")).alias("source_file"),
        "total_rows",
        *(col(column).alias(name) for column, name in aliases.items()),
    )


def write_genre_dictionary(folder: Folder, genres_df: DataFrame) -> None:
    """Write the genre lookup table as CSV and JSON Lines."""
    folder.write("genres", genres_df, "csv")
    folder.write("genres.json", genres_df, "json")


def _combine_comments(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None,
    preset: str,
    file_format: str,
) -> DataFrame:
    _check_output_outside_input(spark, inputs, "scored_comments", output)
    shards = load_shards(
        spark, inputs, "scored_comments", without=[*DROP_PRESETS[preset], "source_file"]
    )
    with Run(spark, "combined-comments", output) as run:
        _write_shard_counts(run, shards, shards.rows)
        return run.write("comments", shards.rows.drop(SHARD), file_format)


def _conform_to_metadata_schema(rows: DataFrame) -> DataFrame:
    """Select the metadata schema's columns, adding any missing ones as typed nulls."""
    schema = get_table_schema("metadata_shards")
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in rows.columns
    }
    return rows.withColumns({**missing_cols, "source_file": col(SHARD)}).select(
        *schema.names
    )


def _write_shard_counts(run: Run, shards: Shards, kept: DataFrame) -> DataFrame:
    """Write the number of rows in ``kept`` per input shard, including shards with zero rows."""
    files_df = create_local_df(
        run.spark, [(name,) for name in shards.names], f"{SHARD} STRING"
    )
    zero_counts_df = (files_df if shards.names else shards.rows).select(
        SHARD, lit(0).alias("rows")
    )
    counts_df = kept.select(SHARD, lit(1).alias("rows")).union(zero_counts_df)
    return run.write(
        "shards", counts_df.groupBy(SHARD).agg(F.sum("rows").alias("rows")), "csv"
    )


def _check_output_outside_input(
    spark: SparkSession, inputs: Inputs, table: str, output: str | None
) -> None:
    """Output inside the input folder would be read as more shards by the next run."""
    source = locate(spark, inputs, table)
    if output and isinstance(source, str) and files.is_inside(spark, output, source):
        raise ValueError(f"the output {output} lies inside the input {source}")
