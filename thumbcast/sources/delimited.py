"""Lossless CSV readers that match columns by name and report all skipped files and malformed rows.

Spark's multi-file CSV read maps columns by position, which silently swaps reordered columns. To avoid this, files are
grouped by header and each group is scanned with its own column mapping. Files are parsed once and materialized as
Parquet in shared storage, so later passes benefit from column pruning and can run at any parallelism.

Large files are split across tasks even if they contain multiline fields, and a stray quote affects only its own line.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    replace,
    size,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from thumbcast.columns import find_column, quoted
from thumbcast.functions.core import first_match, nested_literal
from thumbcast.functions.numbers import parse_double, parse_long
from thumbcast.functions.text import NULL_TOKENS, extract, null_if_in
from thumbcast.sources import problems, records
from thumbcast.sources.headers import CSV_SUFFIXES, Layout, group_by_header
from thumbcast.workspace import materialize

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
SHARD = "shard"
FILE_ORDER = "file_order"

# The default charToEscapeQuoteEscaping would drop NUL characters adjacent to quotes.
READ_OPTIONS = {
    **DIALECT,
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "recursiveFileLookup": True,
}
_NULL_SENTINEL = "\x00absent\x00"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAMAGE = "_damage"
_RAW = "_raw"
_UNCLOSED = "unclosed_quote"


@dataclass(frozen=True)
class Shards:
    """Result of a CSV scan: the parsed rows, the skip reason for each skipped file, and all shard names.

    In addition to the source columns, ``rows`` has ``shard``, the name of the file or its ``shard=<name>`` partition,
    and ``file_order``, a sort key that orders rows by file name and then by position in the file.
    """

    rows: DataFrame
    skipped: dict[str, str] = field(default_factory=dict)
    names: Sequence[str] = ()


def scan_shards(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    required: Sequence[str] = (),
    na_values: Sequence[str] = (),
    wanted: Callable[[str], bool] = lambda name: True,
) -> Shards:
    """Read the ``wanted`` columns of every CSV file at or under ``path``, filling missing columns with null.

    Columns in ``schema`` are matched by name and cast to their declared types; other columns remain strings. Files
    with an unreadable header or a missing ``required`` column are skipped. A line with an unclosed quote is dropped
    unless later lines complete a valid record, and parsing resumes on the next line. Rows with the wrong field count
    or invalid UTF-8 (decoded as U+FFFD) are kept. All three kinds of malformed row are written to an error table and
    included in the run report.
    """
    layouts, skipped = _find_usable_layouts(spark, path, required)
    field_count = _lookup_by_layout([len(layout.header) for layout in layouts])
    records_df = _with_fields(
        records.join_multiline_records(_lines(spark, layouts), field_count),
        list(layouts),
    ).filter("text != ''")
    columns = [
        column.alias(name)
        for name, column in _columns(list(layouts), schema, na_values).items()
        if wanted(name)
    ]
    parsed_df = _parse_records(
        records_df, [*columns, _shard_name(col("file")).alias(SHARD)], field_count
    )
    return Shards(
        parsed_df,
        skipped,
        sorted(
            {
                _shard_name_from_path(path)
                for paths in layouts.values()
                for path in paths
            }
        ),
    )


def scan_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    suffixes: Sequence[str] = CSV_SUFFIXES,
) -> Shards:
    """Read CSV files with one record per line, parsing each line independently.

    Each line after the header gets a ``shard``, ``line_no`` and ``status``. The status is ``bad_quotes`` for an odd
    number of quotes, otherwise ``bad_field_count`` if the field count differs from the header's, otherwise ``ok``.
    Invalid lines keep their ``raw`` text. Valid lines populate the ``schema`` columns, with null for missing columns.
    """
    layouts, skipped = _find_usable_layouts(spark, path, (), suffixes)
    has_wrong_field_count = size("fields") != _lookup_by_layout(
        [len(layout.header) for layout in layouts]
    )
    error_rules = [
        (records.has_odd_quotes(col("text")), "bad_quotes"),
        (has_wrong_field_count, "bad_field_count"),
    ]
    lines_df = _with_fields(_lines(spark, layouts), list(layouts)).withColumn(
        "status", first_match(error_rules, "ok")
    )
    columns_by_name = _columns(list(layouts), schema, ())
    is_valid = col("status") == "ok"
    parsed_df = lines_df.select(
        *(
            _shard_name(col("file")).alias(SHARD),
            "line_no",
            "status",
            when(~is_valid, col("text")).alias("raw"),
        ),
        *(
            when(is_valid, columns_by_name.get(column.name))
            .cast(column.dataType)
            .alias(column.name)
            for column in schema
        ),
    )
    shard_names = sorted(
        {_shard_name_from_path(path) for paths in layouts.values() for path in paths}
    )
    return Shards(materialize(parsed_df, "parsed-lines"), skipped, shard_names)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    na_values: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read the selected columns of a CSV table, raising if any file is unreadable or is missing one of them."""
    columns = columns or schema.names
    shards = scan_shards(
        spark,
        path,
        schema,
        required=columns,
        na_values=na_values,
        wanted=set(columns).__contains__,
    )
    if shards.skipped:
        raise ValueError(
            f"cannot read all of {path}: {_format_skipped_files(shards.skipped)}"
        )
    return shards.rows.select(*map(quoted, columns))


def scan_headerless(
    spark: SparkSession, path: str, schema: StructType, key_col: str = "video_id"
) -> DataFrame:
    """Read a spreadsheet export, mapping columns by position.

    Repeated header rows, where ``key_col`` contains its own name, are dropped. Error cells such as ``#NUM!``
    and infinities become null. Malformed lines are handled as in :func:`scan_shards`.
    """

    def parse_cell(index: int, data_type: DataType) -> Column:
        text = _get_field(lit(index), ())
        return (
            parse_double(text)
            if isinstance(data_type, DoubleType)
            else _cast_field(text, data_type)
        )

    layout = Layout(tuple(schema.names), "\r\n")
    field_count = lit(len(schema))
    records_df = records.join_multiline_records(
        records.add_line_numbers(_scan_lines(spark, [path], 0)), field_count
    )
    columns = [
        parse_cell(index, column.dataType).alias(column.name)
        for index, column in enumerate(schema)
    ]
    is_header = (
        _get_field(lit(schema.names.index(key_col)), ())
        .eqNullSafe(key_col)
        .alias("_header")
    )
    parsed_df = _parse_records(
        _with_fields(records_df, [layout]).filter("text != ''"),
        [*columns, is_header],
        field_count,
    )
    return parsed_df.filter(~col("_header")).drop("_header", FILE_ORDER)


def scan_output_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV written by this library, where empty strings are quoted to distinguish them from null."""
    string_schema = reduce(
        lambda struct, name: struct.add(name, StringType()), schema.names, StructType()
    )
    reader = spark.read.schema(string_schema).options(
        **READ_OPTIONS, header=True, lineSep="\n", nullValue=_NULL_SENTINEL
    )
    raw_df = reader.csv(list(paths))
    return raw_df.select(
        *(col(quoted(column.name)).cast(column.dataType) for column in schema)
    )


def shard_folder(shard_name: str) -> str:
    """Return the escaped Hive-style partition directory name for a shard."""
    escaped = re.sub(
        r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        shard_name,
    )
    return f"{SHARD}={escaped or _HIVE_DEFAULT_PARTITION}"


def _find_usable_layouts(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    suffixes: Sequence[str] = CSV_SUFFIXES,
) -> tuple[dict[Layout, list[str]], dict[str, str]]:
    """Return the usable files grouped by layout, and the skip reason for each remaining file."""
    layouts, unreadable_paths = group_by_header(spark, path, tuple(suffixes))
    skipped = dict.fromkeys(unreadable_paths, "has no readable header")
    for layout in list(layouts):
        if missing_columns := [
            name for name in required if not find_column(layout.header, name)
        ]:
            skipped |= dict.fromkeys(
                layouts.pop(layout), f"lacks the columns: {', '.join(missing_columns)}"
            )
    problems.record_skipped_files(skipped)
    if not layouts:
        raise ValueError(
            f"no usable CSV file at {path}: {_format_skipped_files(skipped)}"
        )
    return layouts, skipped


def _scan_lines(
    spark: SparkSession, paths: Sequence[str], layout_index: int
) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        lit(layout_index).alias("layout"),
        make_valid_utf8("value").alias("text"),
    )


def _lines(spark: SparkSession, layouts: dict[Layout, list[str]]) -> DataFrame:
    """Read all non-header lines, each with its line number and its file's ``layout`` index."""
    escaped_path_groups = (
        [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
        for paths in layouts.values()
    )
    layout_dfs = (
        _scan_lines(spark, paths, layout_index)
        for layout_index, paths in enumerate(escaped_path_groups)
    )
    return records.add_line_numbers(reduce(DataFrame.union, layout_dfs)).filter(
        "line_no > 1"
    )


def _lookup_by_layout(values: list[int | None]) -> Column:
    is_constant = len(set(values)) == 1
    return (
        lit(values[0])
        if is_constant
        else get(nested_literal(values, "array<int>"), "layout")
    )


def _with_fields(records_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    is_crlf = _lookup_by_layout([len(layout.line_ending) for layout in layouts]) == 2
    text = when(is_crlf, records.strip_trailing_carriage_return(col("text"))).otherwise(
        col("text")
    )
    return records_df.withColumn("text", text).withColumn(
        "fields", records.split_fields(col("text"))
    )


def _get_field(index: Column, na_values: Sequence[str]) -> Column:
    return null_if_in(get("fields", index), ["", *na_values])


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        text = coalesce(text.try_cast("long"), parse_long(text))
    return text.try_cast(data_type)


def _columns(
    layouts: Sequence[Layout], schema: StructType, na_values: Sequence[str]
) -> dict[str, Column]:
    """Build a typed expression for every column in any layout, looking up its field index by each row's layout."""
    data_types = {column.name: column.dataType for column in schema}
    canonical_names = {}
    field_indices = {}
    for layout_index, layout in enumerate(layouts):
        header_to_schema_name = {
            find_column(layout.header, name): name for name in reversed(schema.names)
        }
        for field_index, header_name in enumerate(layout.header):
            name = (
                header_to_schema_name.get(header_name, header_name)
                or f"_c{field_index}"
            )
            field_indices.setdefault(
                canonical_names.setdefault(name.lower(), name), {}
            ).setdefault(layout_index, field_index)
    fields = {
        name: _get_field(
            _lookup_by_layout([*map(indices.get, range(len(layouts)))]), na_values
        )
        for name, indices in field_indices.items()
    }
    return {
        name: _cast_field(value, data_types.get(name, StringType()))
        for name, value in fields.items()
    }


def _parse_records(
    records_df: DataFrame, columns: Sequence[Column], field_count: Column
) -> DataFrame:
    """Materialize ``columns`` and ``file_order``, report malformed rows, and drop those flagged as unclosed quotes."""
    text = col("text")
    has_wrong_field_count = size("fields") != field_count
    error_reason = first_match(
        [
            (
                records.has_unclosed_quote(text)
                & (has_wrong_field_count | records.has_odd_quotes(text)),
                _UNCLOSED,
            ),
            (has_wrong_field_count, "wrong_field_count"),
            (text.contains("\N{REPLACEMENT CHARACTER}"), "not_utf8"),
        ]
    )
    file_order = F.struct("file", "block", "line_no").alias(FILE_ORDER)
    is_malformed = isnotnull(_DAMAGE)
    parsed_df = records_df.withColumn(_DAMAGE, error_reason).select(
        *columns, file_order, _DAMAGE, when(is_malformed, text).alias(_RAW)
    )
    parsed_df = materialize(parsed_df, "parsed-csv")
    errors_df = parsed_df.filter(is_malformed).select(
        f"{FILE_ORDER}.file", f"{FILE_ORDER}.line_no", _DAMAGE, _RAW
    )
    problems.record_malformed_rows(errors_df.toDF("file", "line_no", "reason", "raw"))
    return parsed_df.filter(~col(_DAMAGE).eqNullSafe(_UNCLOSED)).drop(_DAMAGE, _RAW)


def _shard_name(uri: Column) -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    # Partition values are percent-encoded twice: once in the directory name and again in the file URI.
    partition_value = percent_decode(
        percent_decode(extract(uri, f"/{SHARD}=([^/]+)/[^/]+$"))
    )
    file_name = percent_decode(substring_index(uri, "/", -1))
    return when(partition_value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        coalesce(partition_value, file_name)
    )


def _shard_name_from_path(path: str) -> str:
    """Compute ``_shard_name`` on the driver, so files with no rows also get a shard name."""
    *_, dir_name, file_name = path.split("/")
    if not dir_name.startswith(f"{SHARD}="):
        return file_name
    return (
        ""
        if dir_name == shard_folder("")
        else unquote(dir_name.removeprefix(f"{SHARD}="))
    )


def _format_skipped_files(skipped: dict[str, str]) -> str:
    return "; ".join(f"{file} {reason}" for file, reason in list(skipped.items())[:5])
