"""Tests for file readers and writers. All malformed input files are synthetic."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, get_physical_plan, session_settings, table
from thumbcast import files
from thumbcast.frames import SMALL_TABLE_ROWS, broadcast_if_small, create_local_df
from thumbcast.plans import engagement, shards
from thumbcast.sources import problems, runs
from thumbcast.sources.delimited import scan_csv, scan_headerless, scan_shards
from thumbcast.sources.keyed import KeyedTable
from thumbcast.sources.runs import Folder, Run, find_latest_run
from thumbcast.sources.schemas import get_table_schema
from thumbcast.sources.sinks import read_output_tables, recover_table, write_table
from thumbcast.sources.tables import load
from thumbcast.workspace import get_shared_folder

SAMPLE_SCHEMA = (
    StructType().add("first", "string").add("number", "integer").add("last", "string")
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(list("a,\"'\\#\r\n\t \x00\xa0😀")), max_size=6
)
EDGE_CASE_ROWS_STRATEGY = st.lists(
    st.tuples(
        EDGE_CASE_TEXT_STRATEGY | st.none(),
        st.integers(0, 99),
        EDGE_CASE_TEXT_STRATEGY | st.none(),
    ),
    min_size=150,
    max_size=150,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
    phases=["generate"],
)


def write_files(folder, contents):
    for name, content in contents.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


@pytest.mark.parametrize("file_format", ["csv", "json"])
@HYPOTHESIS_SETTINGS
@given(rows=EDGE_CASE_ROWS_STRATEGY)
def test_write_read_round_trip_is_lossless(spark, tmp_path_factory, file_format, rows):
    path = str(tmp_path_factory.mktemp("written") / "table")
    df = create_local_df(spark, rows, SAMPLE_SCHEMA)
    write_table(df, path, file_format)
    assert_same_rows(read_output_tables(spark, [path], SAMPLE_SCHEMA, file_format), df)


@HYPOTHESIS_SETTINGS
@given(rows=EDGE_CASE_ROWS_STRATEGY)
def test_scan_csv_preserves_special_characters_in_external_files(
    spark, tmp_path_factory, rows
):
    folder = tmp_path_factory.mktemp("foreign")
    for name, line_ending, encoding in (
        ("unix.csv", "\n", "utf-8"),
        ("windows [1].csv", "\r\n", "utf-8-sig"),
    ):
        with open(folder / name, "w", newline="", encoding=encoding) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [SAMPLE_SCHEMA.names, *rows]
            )
    expected = [
        (first or None, number, last or None) for first, number, last in rows
    ] * 2
    assert_same_rows(
        scan_csv(spark, str(folder), SAMPLE_SCHEMA),
        create_local_df(spark, expected, SAMPLE_SCHEMA),
    )


def test_read_video_csv_matches_null_tokens_exactly_and_rejects_missing_columns(
    spark, tmp_path
):
    inputs = {
        "videos": write_files(
            tmp_path, {"list.csv": "likes,video_id\n7.0,N/A\nnan, N/A\n,NONE\n"}
        )
    }
    df = shards.read_video_csv(spark, inputs, columns=["video_id", "likes"])
    assert list(map(tuple, df.collect())) == [(None, 7), (" N/A", None), ("NONE", None)]
    with pytest.raises(ValueError, match="lacks the columns: dislikes"):
        shards.read_video_csv(spark, inputs, columns=["video_id", "dislikes"])


def test_scan_headerless_drops_repeated_headers_and_nulls_error_cells(spark, tmp_path):
    path = write_files(
        tmp_path,
        {
            "sheet.csv": "a,397.0,#NUM!\nvideo_id,likes,ratio\n,#NUM!,-inf\r\nb,1e2,0.5\r\n"
        },
    )
    df = scan_headerless(
        spark, path, StructType.fromDDL("video_id STRING, likes BIGINT, ratio DOUBLE")
    )
    assert list(map(tuple, df.collect())) == [
        ("a", 397, None),
        (None, None, None),
        ("b", 100, 0.5),
    ]


def test_shard_reader_matches_columns_by_name_and_skips_invalid_files(spark, tmp_path):
    contents = {
        "a+b 100%.csv": "video_id,duration,genre,row_index\nk1, 5 ,x,1\n",
        "b.csv.gz": gzip.compress(b"ROW_INDEX,Genre,ID,duration_seconds\n2,y,k2,6\n"),
        "deep/c.csv": "id,Video ID,length,row_index\nother,k3,7,3\n",
        "no_id.csv": "duration,genre\n8,z\n",
        "empty.csv": "",
        "latin.csv": b"video_id,genre\nk4,ok\nk5,caf\xe9\n",
        "wide.csv": "video_id\nk8\n".encode("utf-16"),
        "not_gzip.csv.gz": "video_id\nk6\n",
        "notes.txt": "video_id\nk7\n",
    }
    path = write_files(tmp_path, contents)
    assert sorted(
        map(tuple, shards.read_mixed_shards(spark, {"metadata_shards": path}).collect())
    ) == [
        ("a+b 100%.csv", "k1", " 5 ", "x", 1),
        ("b.csv.gz", "k2", "6", "y", 2),
        ("c.csv", "k3", "7", None, 3),
        ("latin.csv", "k4", None, "ok", None),
        ("latin.csv", "k5", None, "caf\N{REPLACEMENT CHARACTER}", None),
    ]
    skipped = scan_shards(
        spark, path, get_table_schema("metadata_shards"), required=["video_id"]
    ).skipped
    assert {Path(file).name for file in skipped} == {
        "no_id.csv",
        "empty.csv",
        "wide.csv",
        "not_gzip.csv.gz",
    }


def test_missing_line_ids_are_assigned_in_file_order(spark, tmp_path):
    write_files(
        tmp_path / "scored_comments",
        {"2.csv": "video_id\nc\na\nlong\n", "1.csv": "video_id,a.b\nz,\ny,\n"},
    )
    comments_df = load(
        spark, str(tmp_path), "scored_comments", ["line_id", "video_id", "source_file"]
    )
    assert [row[1:] for row in sorted(comments_df.collect())] == [
        *((key, "1.csv") for key in ("z", "y")),
        *((key, "2.csv") for key in ("c", "a", "long")),
    ]


def test_column_aliases_are_resolved_for_dataframe_inputs(spark):
    input_df = create_local_df(
        spark, [("k", "5", "x")], "ID STRING, Duration_Seconds STRING, GENRE STRING"
    )
    loaded_df = load(
        spark,
        {"metadata_shards": input_df},
        "metadata_shards",
        ["video_id", "duration", "genre"],
    )
    assert loaded_df.first().asDict() == {
        "video_id": "k",
        "duration": "5",
        "genre": "x",
    }


def test_shard_audit_counts_absent_column_as_missing_in_every_row(
    spark, tmp_path, output
):
    path = write_files(
        tmp_path / "in",
        {
            "a.csv": "video_id,duration\nk,0\nk, N/A \n",
            "b.csv": "video_id,genre\nk,x\n",
        },
    )
    audit_df = shards.audit_metadata_shards(spark, {"metadata_shards": path}, output)
    assert sorted(map(tuple, audit_df.collect())) == [
        ("a.csv", 2, 2, 1, 1),
        ("b.csv", 1, 0, 1, 0),
    ]
    assert find_latest_run(spark, output).figures["missing_duration"] == 2


def test_filtering_writes_one_output_per_shard(spark, tmp_path, output):
    contents = {
        "a.csv": "line_id,the_video_id\n1, k1 \n2,k2\n3,\n",
        "b.csv": "the_video_id,line_id\nk1,4\nK1,5\n",
    }
    videos_df = table(
        spark, "videos", {"video_id": "k1"}, {"video_id": "k1\t"}, {"video_id": " "}
    )
    inputs = {
        "scored_comments": write_files(tmp_path / "in", contents),
        "videos": videos_df,
    }
    assert sorted(
        map(tuple, shards.filter_comment_shards(spark, inputs, output).collect())
    ) == [(1, " k1 "), (4, "k1")]

    run = find_latest_run(spark, output)
    assert {folder.name for folder in Path(run.path("comments")).glob("shard=*")} == {
        "shard=a.csv",
        "shard=b.csv",
    }
    assert run.figures["comments_rows"] == 2
    with pytest.raises(ValueError, match="no key column"):
        shards.filter_comment_shards(spark, inputs, comment_id_column="key")


def test_filtering_writes_output_and_count_for_shards_without_matches(
    spark, tmp_path, output
):
    contents = {
        "kept.csv": "video_id\nk1\n",
        "emptied #1.csv": "video_id\nk2\n",
        "bare.csv": "video_id\n",
    }
    videos_df = table(spark, "videos", {"video_id": "k1"})
    inputs = {
        "scored_comments": write_files(tmp_path / "in", contents),
        "videos": videos_df,
    }
    for folder in (output, f"{output}-again"):
        assert shards.filter_comment_shards(spark, inputs, folder).collect() == [
            ("k1",)
        ]
        run = find_latest_run(spark, folder)
        counts = dict(spark.read.csv(run.path("shards"), header=True).collect())
        assert counts == {"kept.csv": "1", "emptied #1.csv": "0", "bare.csv": "0"}
        assert len(list(Path(run.path("comments")).glob("shard=*/*.csv"))) == 3
        inputs["scored_comments"] = run.path("comments")


def test_job_reports_skipped_files_and_malformed_rows_without_failing(
    spark, tmp_path, output
):
    header = b"video_id,text,pos,neu,neg,compound\n"
    line = b"k,fine,1,0,0,1\n"
    contents = {
        "sound.csv": header + b'k,"two\nlines, ""quoted""\n",1,0,0,1\n',
        "latin.csv": header + line * 500 + b"k,caf\xe9,1,0,0,1\n" + line * 500,
        "unclosed.csv": header + b'other,"oops,1,0,0,1\n' + line * 2,
        "unclosed_last.csv": b'video_id,text\nother,"oops\nk,saved\n',
        "short.csv": header + b"other,cut\n",
        "empty.csv": b"",
    }
    videos_df = table(spark, "videos", {"video_id": "k"})
    inputs = {
        "scored_comments": write_files(tmp_path / "in", contents),
        "videos": videos_df,
    }
    problems.take()
    assert (
        engagement.build_feature_table(spark, inputs, output)
        .first()
        .comment_sample_size
        == 1005
    )
    metrics = find_latest_run(spark, output).figures
    assert [Path(file).name for file in metrics["skipped_files"]] == ["empty.csv"]
    assert {
        Path(file).name: error_counts
        for file, error_counts in metrics["damaged_files"].items()
    } == {
        "latin.csv": {"not_utf8": 1},
        "unclosed.csv": {"unclosed_quote": 1},
        "unclosed_last.csv": {"unclosed_quote": 1},
        "short.csv": {"wrong_field_count": 1},
    }
    errors = spark.read.parquet(
        find_latest_run(spark, output).path("input_errors")
    ).collect()
    assert {
        (Path(row.file).name, row.line_no, row.raw)
        for row in errors
        if row.reason == "unclosed_quote"
    } == {
        ("unclosed.csv", 2, 'other,"oops,1,0,0,1'),
        ("unclosed_last.csv", 2, 'other,"oops'),
    }


def test_files_without_multiline_fields_are_split_and_parsed_once(spark, tmp_path):
    path = write_files(
        tmp_path,
        {"big.csv": "video_id\n" + "".join(f"k{number}\n" for number in range(3000))},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = scan_shards(spark, path, get_table_schema("videos")).rows
        indexed_rows = load(
            spark, {"videos": path}, "videos", ["row_index", "video_id"]
        ).collect()
    assert (
        df.select("file_order.block").distinct().count() > 1
        and "csv" not in get_physical_plan(df).split()
    )
    assert sorted(indexed_rows) == [
        (number + 1, f"k{number}") for number in range(3000)
    ]


def test_table_is_replaced_only_after_successful_write(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path, mode="replace")
    write_table(spark.read.parquet(path).filter("id > 0"), path, mode="replace")
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"),
            path,
            mode="replace",
        )
    write_table(spark.range(7, 8), path, mode="append")
    assert sorted(spark.read.parquet(path).collect()) == [(1,), (2,), (7,)]
    assert len(list(tmp_path.glob("_table.before-*"))) == 1


def test_digest_is_read_instead_of_individual_markers(spark, output, monkeypatch):
    monkeypatch.setattr(runs, "MARKERS_PER_DIGEST", 3)
    folder = Folder(spark, output)
    read_paths = []
    read_json = files.read_json
    for number in range(7):
        with folder.new_part(f"batch-{number}", number=number):
            folder.digest_markers()
    monkeypatch.setattr(
        files,
        "read_json",
        lambda spark, path: read_paths.append(path) or read_json(spark, path),
    )
    assert [part.figures["number"] for part in folder.parts()] == list(
        range(7)
    ) and len(read_paths) == 2


def test_table_with_long_values_is_not_broadcast(spark):
    short_df, long_df = (
        create_local_df(spark, [(None,), ("x" * length,)], "genre STRING")
        for length in (10, 10_000)
    )
    assert (
        broadcast_if_small(long_df) is long_df
        and broadcast_if_small(short_df) is not short_df
    )
    assert_same_rows(broadcast_if_small(short_df), short_df)


@pytest.mark.parametrize("size", [3, SMALL_TABLE_ROWS + 1])
def test_genre_dictionary_format_is_independent_of_size(spark, output, size):
    genres_df = spark.range(size).selectExpr("string(id) AS genre", "id AS genre_id")
    shards.write_genre_dictionary(Folder(spark, output), genres_df)
    assert (
        spark.read.json(f"{output}/genres.json", genres_df.schema).dropna().count()
        == size
    )


def test_combining_rejects_missing_shards_and_output_inside_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        shards.combine_comment_scores(spark, {"scored_comments": str(tmp_path)})
    with pytest.raises(ValueError, match="inside the input"):
        shards.combine_comment_texts(
            spark, {"scored_comments": str(tmp_path)}, str(tmp_path / "combined")
        )


def test_strip_comment_text_warns_on_missing_text_column(spark, tmp_path, caplog):
    stripped_df = shards.strip_comment_text(
        spark,
        {"scored_comments": write_files(tmp_path, {"a.csv": "pos,line_id\nNaN,1\n"})},
    )
    assert stripped_df.columns == ["pos", "line_id"]
    assert "no text column" in caplog.text


def test_find_latest_run_ignores_failed_runs(spark, output):
    with Run(spark, "job", output) as run:
        run.write("numbers", spark.range(3))
    with pytest.raises(ZeroDivisionError), Run(spark, "job", output) as run:
        run.write("numbers", spark.range(5))
        raise ZeroDivisionError
    assert find_latest_run(spark, output).figures == {"numbers_rows": 3}


def test_upserts_replace_rows_ignore_replays_and_compact_into_snapshots(spark, output):
    keyed_table = KeyedTable(
        Folder(spark, output),
        "key",
        StructType.fromDDL("key INT, value STRING"),
        max_changes=2,
    )
    expected = {}
    for version, changes in enumerate(
        [{1: "a", 2: "b"}, {2: None}, {2: "c", 3: "d"}, {1: "e"}, {}]
    ):
        keyed_table.upsert(
            create_local_df(spark, changes.items(), keyed_table.schema), version
        )
        keyed_table.upsert(
            create_local_df(spark, [(9, "replayed")], keyed_table.schema), version
        )
        expected |= changes
        assert sorted(map(tuple, keyed_table.read().collect())) == sorted(
            expected.items()
        )
    assert [part.figures["snapshot"] for part in keyed_table.folder.parts()] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_append_recovers_replace_interrupted_between_renames(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    rename = files.rename
    assert not recover_table(spark, path)
    write_table(spark.range(3), path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files, "rename", lambda *args: 1 / 0 if args[-1] == path else rename(*args)
        )
        write_table(spark.range(5, 7), path, mode="replace")
    assert not files.exists(spark, path)
    write_table(spark.range(9, 10), path, mode="append")
    assert sorted(row.id for row in spark.read.parquet(path).collect()) == [
        5,
        6,
        9,
    ] and not recover_table(spark, path)
