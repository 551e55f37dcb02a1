"""Test reading large and malformed CSV files. All files and their corruption are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.types import StructType

from tests.support import session_settings
from thumbcast.plans import shards
from thumbcast.sources import problems, records
from thumbcast.sources.delimited import scan_headerless, scan_shards
from thumbcast.sources.runs import find_latest_run

NOTES_SCHEMA = (
    StructType().add("number", "integer").add("title", "string").add("note", "string")
)


@pytest.fixture
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(records, "PAGE_LINES", 16)
    problems.take()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        yield


def to_csv_line(row, line_ending="\n"):
    csv.writer(buffer := io.StringIO(), lineterminator=line_ending).writerow(row)
    return buffer.getvalue()


def read_recorded_errors(spark):
    return sorted(
        spark.read.parquet(*problems.take()["error_tables"])
        .select("line_no", "reason", "raw")
        .collect()
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_single_multiline_csv_is_read_in_parallel(
    spark, tmp_path, small_splits, ending
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('ab,,""\n\n\r', k=rng.randrange(9))) or None
        for _ in range(2400)
    ]
    rows = [(number, texts.pop(), texts.pop()) for number in range(1200)]
    rows[600] = (600, "longer than a split", "7,looks like,a record\n" * 300)
    (tmp_path / "notes.csv").write_bytes(
        "".join(
            to_csv_line(row, ending) for row in [NOTES_SCHEMA.names, *rows]
        ).encode()
    )
    df = scan_shards(spark, str(tmp_path), NOTES_SCHEMA).rows
    assert df.orderBy("file_order").select(NOTES_SCHEMA.names).collect() == rows
    assert df.select("file_order.block").distinct().count() > 8 and not problems.take()


def test_quote_parity_resolves_ambiguous_record_boundaries(
    spark, tmp_path, small_splits
):
    notes = [f"\n{number}\n" for number in range(300)]
    (tmp_path / "notes.csv").write_text(
        "".join(to_csv_line([note]) for note in ["note", *notes])
    )
    df = scan_shards(spark, str(tmp_path), NOTES_SCHEMA).rows.orderBy("file_order")
    assert [row.note for row in df.collect()] == notes


def test_unclosed_quotes_in_multiline_csv_reject_only_affected_rows(
    spark, tmp_path, small_splits
):
    rows = [
        (
            n,
            f"title, {n}" if n % 2 else "plain",
            ["one", "two\nlines", '\n"three"\n'][n % 3],
        )
        for n in range(400)
    ]
    malformed = {
        number: f'"{to_csv_line(rows[number])}' for number in range(0, 400, 21)
    }
    lines = [
        to_csv_line(NOTES_SCHEMA.names),
        *(malformed.get(row[0]) or to_csv_line(row) for row in rows),
        '400,a 5" disk,sound\n',
    ]
    (tmp_path / "notes.csv").write_text("".join(lines))
    df = scan_shards(spark, str(tmp_path), NOTES_SCHEMA).rows.select(NOTES_SCHEMA.names)
    assert sorted(df.collect()) == [row for row in rows if row[0] not in malformed] + [
        (400, 'a 5" disk', "sound")
    ]
    line_numbers = {
        number: "".join(lines[: number + 2]).count("\n") for number in malformed
    }
    assert read_recorded_errors(spark) == [
        (line_numbers[number], "unclosed_quote", line[:-1])
        for number, line in malformed.items()
    ]


def test_headerless_scan_recovers_after_unclosed_quote(spark, tmp_path, small_splits):
    lines = [f"k{number},{number}" for number in range(102)]
    lines[1] = '"k1,1'
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    df = scan_headerless(
        spark, str(tmp_path), StructType.fromDDL("video_id STRING, likes BIGINT")
    )
    assert sorted(row.likes for row in df.collect()) == [0, *range(2, 102)]
    assert read_recorded_errors(spark) == [(2, "unclosed_quote", '"k1,1')]


def test_salvage_writes_valid_rows_errors_and_counts(spark, tmp_path, output):
    (input_dir := tmp_path / "shards").mkdir()
    (input_dir / "a.csv").write_bytes(
        b'line_id,text,pos\n1," x,\r""y"" ",0.5\n2,"open,1\nshut",1\n\n5,,\n6,x,1,extra\n'
    )
    (input_dir / "b.csv").write_bytes(b"pos,line_id\r\n0.25,7\r\n")
    (input_dir / "bare.csv").write_bytes(b"line_id\n")
    lines_df = shards.salvage_damaged_shards(
        spark, {"scored_comments": str(input_dir)}, output
    )
    statuses = [
        row.status for row in lines_df.orderBy("source_file", "line_no").collect()
    ]
    assert statuses == [
        "ok",
        "bad_quotes",
        "bad_quotes",
        "bad_field_count",
        "ok",
        "bad_field_count",
        "ok",
    ]

    run = find_latest_run(spark, output)
    valid_df = spark.read.parquet(run.path("comments")).select(
        "line_id", "text", "pos", "source_file"
    )
    expected = [
        (1, ' x,\r"y" ', 0.5, "a.csv"),
        (5, None, None, "a.csv"),
        (7, None, 0.25, "b.csv"),
    ]
    assert sorted(valid_df.collect()) == expected
    assert min(spark.read.parquet(run.path("errors")).collect()) == (
        "a.csv",
        3,
        "bad_quotes",
        '2,"open,1',
    )
    counts = sorted(
        spark.read.csv(run.path("shards"), header=True, inferSchema=True).collect()
    )
    assert counts == [("a.csv", 6, 2, 4), ("b.csv", 1, 1, 0), ("bare.csv", 0, 0, 0)]
    with pytest.raises(ValueError, match="inside the input"):
        shards.salvage_damaged_shards(
            spark, {"scored_comments": str(input_dir)}, str(input_dir / "out")
        )
