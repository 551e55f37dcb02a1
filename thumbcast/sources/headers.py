"""Group CSV files by header, reading only the first line of each file."""

import csv
from collections import defaultdict
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, octet_length, try_validate_utf8, when

from thumbcast import files

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
MAX_HEADER_BYTES = 65_536

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_GROUPS_PER_HEADER = 64


class Layout(NamedTuple):
    """The column names and line ending shared by a group of CSV files."""

    header: tuple[str, ...]
    line_ending: str


def group_by_header(
    spark: SparkSession, path: str, suffixes: tuple[str, ...] = CSV_SUFFIXES
) -> tuple[dict[Layout, list[str]], list[str]]:
    """Return the CSV files at or under ``path`` grouped by layout, and the files with no readable header.

    Header lines are read and grouped on the executors; only distinct headers and file paths are collected.
    """
    if not files.find_file(spark, path, suffixes):
        raise FileNotFoundError(f"no CSV file at {path}")
    session = spark.newSession()
    storage_settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith("fs.")
    }
    for name, value in (storage_settings | _ONE_FILE_PER_TASK).items():
        session.conf.set(name, value)

    glob_filter = "*{" + ",".join(suffixes) + "}"
    reader = session.read.options(
        recursiveFileLookup=True, pathGlobFilter=glob_filter, ignoreCorruptFiles=True
    )
    lines_df = reader.text(path, lineSep="\n")
    valid_line = when(
        octet_length("value") <= MAX_HEADER_BYTES, try_validate_utf8("value")
    )
    headers_df = lines_df.select(
        "_metadata.file_path", "_metadata.file_block_start", valid_line.alias("line")
    )
    # Use the RDD API because no DataFrame operation stops reading a partition after its first row.
    headers_df = spark.createDataFrame(
        headers_df.rdd.mapPartitions(lambda rows: islice(rows, 1)), headers_df.schema
    )
    grouped = headers_df.filter("file_block_start = 0").groupBy(
        "line", F.hash("file_path") % _GROUPS_PER_HEADER
    )

    layout_by_path = {}
    for row in grouped.agg(collect_list("file_path").alias("paths")).collect():
        if header := _parse_header(row.line or ""):
            layout = Layout(header, "\r\n" if row.line.endswith("\r") else "\n")
            layout_by_path |= dict.fromkeys(
                (urlsplit(uri).path for uri in row.paths), layout
            )
    paths_by_layout = defaultdict(list)
    for uri in sorted(lines_df.inputFiles()):
        paths_by_layout[layout_by_path.get(urlsplit(uri).path)].append(unquote(uri))
    return paths_by_layout, paths_by_layout.pop(None, [])


def _parse_header(line: str) -> tuple[str, ...]:
    try:
        return tuple(
            next(csv.reader([line.encode().decode("utf-8-sig")], strict=True), ())
        )
    except csv.Error:
        return ()
