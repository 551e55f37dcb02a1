"""Test that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql
from thumbcast import files
from thumbcast.operators.features import add_log_features
from thumbcast.plans import engagement_sql, text_sql
from thumbcast.sources.runs import find_latest_run
from thumbcast.sources.schemas import TABLE_SCHEMAS
from thumbcast.sources.sinks import write_table
from thumbcast.sources.tables import load
from thumbcast.streaming import jobs, jobs_sql


def run_with_crash_and_restart(spark, job, table_name, data_dir, output, monkeypatch):
    """Stream the last three rows, crash after their batch is written, then restart with the rest in a backdated file."""
    source_dir = Path(f"{output}-inbox")
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    inputs = {
        **{name: f"{data_dir}/{name}.parquet" for name in TABLE_SCHEMAS},
        table_name: str(source_dir),
    }
    source_dir.mkdir()
    pq.write_table(rows.slice(rows.num_rows - 3), source_dir / "tail.parquet")

    rename = files.rename

    def rename_then_crash(session, source, target):
        rename(session, source, target)
        if target.endswith("-000000000"):
            raise RuntimeError("crash before the stream records its progress")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="crash before"):
        patch.setattr(files, "rename", rename_then_crash)
        job(spark, inputs, output)

    pq.write_table(rows.slice(0, rows.num_rows - 3), source_dir / "rest.parquet")
    os.utime(source_dir / "rest.parquet", (86_400, 86_400))
    job(spark, inputs, output)
    result = job(spark, inputs, output)
    assert find_latest_run(spark, output).figures["batches"] == 2
    return result


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.stream_description_scores, "videos", text_sql.SCORE_DESCRIPTIONS),
        (
            jobs.stream_new_video_keys,
            "score_requests",
            jobs_sql.REQUESTED_WITHOUT_DOWNLOAD,
        ),
        (
            jobs.stream_sentiment_rollup,
            "scored_comments",
            engagement_sql.VIDEO_SENTIMENT,
        ),
    ],
    ids=["descriptions", "keys", "rollup"],
)
def test_stream_matches_batch_result_after_restart(
    spark, odd_data, output, monkeypatch, job, table, sql
):
    assert_same_rows(
        run_with_crash_and_restart(spark, job, table, odd_data, output, monkeypatch),
        run_sql(sql, odd_data),
    )


def test_csv_shards_stream_one_file_at_a_time(spark, small_data, output):
    write_table(
        load(spark, small_data, "scored_comments").repartition(2),
        f"{output}-inbox",
        "csv",
    )
    inputs = {"scored_comments": f"{output}-inbox"}
    rollup_df = jobs.stream_sentiment_rollup(
        spark, inputs, output, file_format="csv", files_per_batch=1
    )
    assert_same_rows(rollup_df, run_sql(engagement_sql.VIDEO_SENTIMENT, small_data))
    assert find_latest_run(spark, output).figures["batches"] == 2
