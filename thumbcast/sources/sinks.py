"""Write output tables that round-trip losslessly."""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thumbcast import files
from thumbcast.sources.delimited import DIALECT, scan_output_csv

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, **DIALECT, **_MICROSECOND_TIMESTAMP_OPTIONS},
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
}


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    mode: Literal["create", "append", "replace"] = "create",
    by: Sequence[str] = (),
) -> None:
    """Create, append to or replace a table, partitioned by the ``by`` columns.

    A replacement is written to a sibling staging directory and swapped in only once complete, so it can be derived
    from the table itself, and a failed write leaves the table intact. Nothing is deleted: the previous version is kept
    as a sibling backup, ``_<name>.before-<time>``, which Spark's readers ignore. The swap takes two renames; if a job
    fails between them, :func:`recover_table` or the next append or replace completes it.
    """
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(_WRITE_OPTIONS)}"
        )
    if mode not in ("create", "append", "replace"):
        raise ValueError(f"unknown mode {mode!r}; choose create, append or replace")
    spark = df.sparkSession
    if mode != "create":
        recover_table(spark, path)
    writer = (
        df.write.format(file_format)
        .options(**_WRITE_OPTIONS[file_format])
        .partitionBy(*by)
    )
    if mode != "replace" or not files.exists(spark, path):
        writer.save(path, mode="append" if mode == "append" else "errorifexists")
        return
    parent, _, table_name = files.qualify_path(spark, path).rpartition("/")
    timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    writer.save(staging_path := f"{parent}/_{table_name}.draft-{timestamp}")
    files.rename(spark, path, f"{parent}/_{table_name}.before-{timestamp}")
    files.rename(spark, staging_path, path)


def recover_table(spark: SparkSession, path: str) -> bool:
    """Complete a replacement interrupted between its two renames, and return whether the table was recovered.

    A backup is made only after staging completes, so a staging directory with the same timestamp is safe to promote.
    """
    if files.exists(spark, path):
        return False
    parent, _, table_name = files.qualify_path(spark, path).rpartition("/")
    entries = files.list_names(spark, parent)
    backup_prefix = f"_{table_name}.before-"
    backup_timestamps = [
        entry.removeprefix(backup_prefix)
        for entry in entries
        if entry.startswith(backup_prefix)
    ]
    if (
        not backup_timestamps
        or (staging_name := f"_{table_name}.draft-{max(backup_timestamps)}")
        not in entries
    ):
        return False
    files.rename(spark, f"{parent}/{staging_name}", path)
    return True


def read_output_tables(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read tables written by :func:`write_table`, excluding any partition (``by``) columns."""
    if not paths:
        return spark.createDataFrame([], schema)
    if file_format == "csv":
        return scan_output_csv(spark, paths, schema)
    return spark.read.schema(schema).load(
        list(paths), file_format, recursiveFileLookup=True
    )
