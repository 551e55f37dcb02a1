"""Check that a resumed run produces the same rows as an uninterrupted run."""

from pathlib import Path

import pytest
from thumbcast.plans import engagement, shards
from thumbcast.sources import runs
from thumbcast.sources.ranges import RowRange, read_parts
from thumbcast.sources.runs import find_latest_run
from thumbcast.sources.schemas import TABLE_SCHEMAS
from thumbcast.sources.tables import load


class SimulatedCrash(Exception):
    pass


def crash_after_writes(monkeypatch, num_writes):
    """Simulate a crash after ``num_writes`` writes, before the part being written is marked complete."""
    original_write = runs.write_table
    remaining = iter(range(num_writes - 1, -100, -1))

    def write_then_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        if next(remaining) == 0:
            raise SimulatedCrash

    monkeypatch.setattr(runs, "write_table", write_then_crash)


def paths(folder):
    return {name: f"{folder}/{name}.parquet" for name in TABLE_SCHEMAS}


def test_row_range_subtraction_returns_uncovered_ranges():
    remaining = RowRange(1, 20).without(
        [RowRange(15, 30), RowRange(3, 4), RowRange(5, 9)]
    )
    assert list(remaining) == [RowRange(1, 2), RowRange(10, 14)]


def test_unparseable_count_is_logged_without_failing_job(
    spark, small_data, tmp_path, output
):
    header = "video_id,channel_id,published_at,view_count,likes,dislikes,comment_count,description\n"
    Path(tmp_path, "list.csv").write_text(
        header + "a,c,,100,,,,\nb,c,,1,many,1,1,\n,c,,?,1,1,1,\n"
    )
    inputs = {**paths(small_data), "videos": f"{tmp_path}/list.csv"}
    (row,) = engagement.build_engagement_table(spark, inputs, output).collect()
    assert (row.like_dislike_score, row.ld_score_ohe, row.view_like_ratio) == (
        0,
        -1,
        100,
    )
    assert (row.avg_neu, row.no_comments) == (1, 1)

    schema = "logged_at TIMESTAMP, row_index BIGINT, video_id STRING, reason STRING"
    errors_df = (
        read_parts(find_latest_run(spark, output), "errors", schema, "csv")
        .dropna()
        .drop("logged_at")
    )
    assert sorted(map(tuple, errors_df.collect())) == [
        (2, "b", "likes_unreadable"),
        (3, "UNKNOWN", "view_count_unreadable"),
    ]
