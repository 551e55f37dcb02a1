"""Resolve and load a job's input tables.

``inputs`` is either a directory containing ``<table>.parquet``, ``<table>.csv``, ``<table>.json`` or a ``<table>``
subdirectory, or a mapping from table name to a path, a glob or a DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from thumbcast import files
from thumbcast.columns import find_column, require_columns
from thumbcast.functions.text import NULL_TOKENS
from thumbcast.operators.ordering import GROUP_ROWS, ORDINAL, with_ordinal
from thumbcast.sources.delimited import FILE_ORDER, SHARD, Shards, scan_shards
from thumbcast.sources.headers import CSV_SUFFIXES
from thumbcast.sources.schemas import POSITION_COLUMNS, SHARDED_TABLES, get_table_schema

Inputs = str | Mapping[str, str | DataFrame]

_FORMAT_SUFFIXES = {
    "parquet": (".parquet",),
    "csv": CSV_SUFFIXES,
    "json": (".json", ".jsonl", ".json.gz"),
}

# Tables exported by tools that write nulls as tokens such as N/A. Other tables treat these tokens as literal text.
_TABLES_WITH_NULL_TOKENS = ("videos", "training_videos")


def locate(spark: SparkSession, inputs: Inputs, table: str) -> str | DataFrame:
    """Resolve a table name to its source path or DataFrame."""
    if isinstance(inputs, Mapping):
        if table not in inputs:
            raise FileNotFoundError(f"no input was given for the table {table}")
        return inputs[table]
    for suffix in (".parquet", ".csv", ".json", ""):
        if files.exists(spark, path := f"{inputs}/{table}{suffix}"):
            return path
    raise FileNotFoundError(f"{inputs} holds no table {table}")


def get_input_size_bytes(spark: SparkSession, inputs: Inputs, *tables: str) -> int:
    """Return the total size in bytes of the given tables' input files."""
    sources = [locate(spark, inputs, table) for table in tables]
    paths = [
        path
        for source in sources
        for path in ([source] if isinstance(source, str) else source.inputFiles())
    ]
    return sum(files.total_size(spark, path) for path in paths)


def detect_file_format(spark: SparkSession, path: str) -> str:
    """Return ``parquet``, ``csv`` or ``json`` based on the extension of the path or of a file under it."""
    supported_suffixes = sum(_FORMAT_SUFFIXES.values(), ())
    file_name = (
        path
        if path.endswith(supported_suffixes)
        else files.find_file(spark, path, supported_suffixes)
    )
    if file_name is None:
        raise FileNotFoundError(f"no Parquet, CSV or JSON file at {path}")
    return next(
        file_format
        for file_format, suffixes in _FORMAT_SUFFIXES.items()
        if file_name.endswith(suffixes)
    )


def load(
    spark: SparkSession,
    inputs: Inputs,
    table: str,
    columns: Sequence[str] = (),
    *,
    as_text: Sequence[str] = (),
) -> DataFrame:
    """Load a table with its declared column names, optionally selecting only ``columns``.

    Raises an error listing any requested columns that are missing. CSV columns in ``as_text`` are read as strings,
    for callers that report malformed values themselves.
    """
    df = _read(
        spark, inputs, table, (), as_text, lambda name: not columns or name in columns
    ).rows
    position_col = POSITION_COLUMNS.get(table)
    needs_position = (
        position_col
        and position_col not in df.columns
        and (position_col in columns or not columns)
    )
    if needs_position and FILE_ORDER in df.columns:
        df = (
            with_ordinal(df, [FILE_ORDER])
            .withColumnRenamed(ORDINAL, position_col)
            .drop(GROUP_ROWS)
        )
    if table in SHARDED_TABLES and "source_file" not in df.columns:
        df = df.withColumnRenamed(SHARD, "source_file")
    require_columns(df.columns, columns, table)
    return df.select(*dict.fromkeys(columns)) if columns else df.drop(SHARD, FILE_ORDER)


def load_shards(
    spark: SparkSession,
    inputs: Inputs,
    table: str,
    *,
    required: Sequence[str] = (),
    without: Sequence[str] = (),
) -> Shards:
    """Load a table with a ``shard`` column holding each row's CSV file or, for other formats, its ``source_file``."""
    shards = _read(spark, inputs, table, required, (), lambda name: name not in without)
    return replace(shards, rows=shards.rows.drop(FILE_ORDER, *without))


def _read(
    spark: SparkSession,
    inputs: Inputs,
    table: str,
    required: Sequence[str],
    as_text: Sequence[str],
    column_filter: Callable[[str], bool],
) -> Shards:
    source, table_schema = locate(spark, inputs, table), get_table_schema(table)
    file_format = (
        None if isinstance(source, DataFrame) else detect_file_format(spark, source)
    )
    if file_format == "csv":
        csv_schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in as_text else f
                for f in table_schema
            ]
        )
        na_values = NULL_TOKENS if table in _TABLES_WITH_NULL_TOKENS else ()
        return scan_shards(
            spark,
            source,
            csv_schema,
            required=required,
            na_values=na_values,
            wanted=column_filter,
        )

    if file_format == "json":
        source = spark.read.schema(table_schema).json(source, recursiveFileLookup=True)
    elif file_format == "parquet":
        source = spark.read.parquet(source)
    renames = {
        find_column(source.columns, name): name
        for name in table_schema.names
        if name not in source.columns
    }
    df = source.withColumnsRenamed(
        {source_name: name for source_name, name in renames.items() if source_name}
    )
    require_columns(df.columns, required, table)
    shard_col = col("source_file") if "source_file" in df.columns else lit(table)
    return Shards(df.withColumn(SHARD, shard_col))
