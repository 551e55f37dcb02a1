"""Parse CSV files into records and fields, in parallel across input splits.

Files are read as plain text lines. A multiline record runs from a line with an odd number of quotes to the next such
line, so in a well-formed file the running quote parity identifies every record boundary. A single stray quote would
flip the parity for the rest of the file. A span between two odd-quote lines is therefore accepted only if it parses
as one record with the expected field count, and the parity resets after each invalid span.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from thumbcast.frames import broadcast_if_small
from thumbcast.functions.numbers import integer_divide
from thumbcast.workspace import materialize

# Lines per window partition (a page), which bounds running aggregates and sorts regardless of file size.
PAGE_LINES = 16_384

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_NEXT_FIELD = rf"({_QUOTED_FIELD}|[^,]*+),"
_STRICT_FIELDS = rf'\A(?:(?:{_QUOTED_FIELD}|[^,"]*+),)*+\z'
_CLOSED_FIELDS = rf'\A(?:(?:{_QUOTED_FIELD}|(?!")[^,]*+),)*+\z'


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Materialize scanned lines and add a 1-based ``line_no`` per ``file``, ordering splits by ``block`` offset."""
    lines_df = materialize(
        df.withColumn("_id", monotonically_increasing_id()), "csv-lines"
    )
    splits_df = lines_df.groupBy("file", "block").agg(
        F.max("_id").alias("_last_id"), count("*").alias("_lines")
    )
    offset = F.sum("_lines").over(Window.partitionBy("file").orderBy("block")) - col(
        "_last_id"
    )
    joined_df = lines_df.join(
        broadcast_if_small(splits_df.select("file", "block", offset.alias("_offset"))),
        ["file", "block"],
    )
    return joined_df.select(*df.columns, (col("_id") + col("_offset")).alias("line_no"))


def join_multiline_records(lines_df: DataFrame, field_count: Column) -> DataFrame:
    """Merge the ``text`` of each multiline record with ``field_count`` fields into the row of its first line."""
    if lines_df.filter(has_odd_quotes(col("text"))).isEmpty():
        return lines_df
    pages = explode(
        sequence(
            *(integer_divide(col(bound), PAGE_LINES) for bound in ("first", "last"))
        )
    )
    spans_df = _find_multiline_record_spans(lines_df, field_count).select(
        "file", pages.alias("_page"), struct("first", "last").alias("_span")
    )
    # Sort each span just before its lines and forward-fill it to avoid a range join.
    paged_df = lines_df.withColumn("_page", integer_divide(col("line_no"), PAGE_LINES))
    combined_df = paged_df.unionByName(
        spans_df.withColumn("line_no", col("_span.first")), allowMissingColumns=True
    )
    page_window = Window.partitionBy("_page", "file").orderBy(
        "line_no", isnull("_span")
    )
    latest_span = last("_span", ignorenulls=True).over(
        page_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = combined_df.withColumn("_span", latest_span).filter(isnotnull("text"))

    is_in_span = coalesce(col("line_no") <= col("_span.last"), lit(False))
    merged_text = array_join(
        sort_array(collect_list(struct("line_no", "text")))["text"], "\n"
    ).alias("text")
    other_aggs = (
        F.min(name).alias(name)
        for name in lines_df.columns
        if name not in ("file", "text")
    )
    multiline_df = (
        filled_df.filter(is_in_span)
        .groupBy("file", "_span")
        .agg(merged_text, *other_aggs)
    )
    return (
        filled_df.filter(~is_in_span)
        .select(lines_df.columns)
        .union(multiline_df.select(lines_df.columns))
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values. Quotes that do not enclose a field are kept as text."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(
            field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped
        ).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD)), unquote_field
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def has_odd_quotes(text: Column) -> Column:
    """Check whether the text contains an odd number of quotes."""
    return regexp_count(text, lit('"')) % 2 == 1


def has_unclosed_quote(record: Column) -> Column:
    """Check whether any field opens with a quote that is not closed at the end of that field."""
    return record.contains('"') & ~concat(record, lit(",")).rlike(_CLOSED_FIELDS)


def strip_trailing_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _find_multiline_record_spans(lines_df: DataFrame, field_count: Column) -> DataFrame:
    """Find the ``first`` and ``last`` line numbers of each multiline record. Lines without quotes are ignored."""

    def count_delimiters(*fragments: Column) -> Column:
        """Count field delimiters in the concatenated fragments, or return null if they do not form valid fields."""
        record = concat(*fragments, lit(","))
        return when(
            record.rlike(_STRICT_FIELDS), regexp_count(record, lit(_NEXT_FIELD)) - 1
        )

    text = col("text")
    quote = lit('"')
    is_odd = col("odd") == 1
    quoted_df = lines_df.filter(text.contains('"')).withColumn(
        "odd", has_odd_quotes(text).cast("int")
    )
    closing_count = count_delimiters(quote, strip_trailing_carriage_return(text))
    continuation_count = count_delimiters(quote, text, quote)
    delimiter_counts_df = quoted_df.select(
        *("file", "line_no", "odd", field_count.alias("width")),
        when(is_odd, array(count_delimiters(text, quote), closing_count))
        .otherwise(array(continuation_count))
        .alias("readings"),
    )
    # The nth odd-quote line opens candidate span n and closes candidate span n - 1.
    exploded_df = _add_running_aggregate(
        delimiter_counts_df, F.sum, col("odd"), "line_no", "opened"
    ).select("*", posexplode("readings"))
    candidates_df = exploded_df.groupBy(
        "file", (col("opened") - col("pos")).alias("stretch")
    ).agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        (
            (F.sum("odd") == 2)
            & (count("col") == count("*"))
            & (F.sum("col") == F.max("width") - 1)
        ).alias("whole"),
    )
    candidates_df = materialize(candidates_df, "csv-stretches")
    spans_df = _add_running_aggregate(
        candidates_df, F.max, when(~col("whole"), col("stretch")), "stretch", "broken"
    )
    return spans_df.filter((col("stretch") - col("broken")) % 2 == 1)


def _add_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    position_col: str,
    name: str,
) -> DataFrame:
    """Add a per-file running sum or maximum of ``value``, seeding each page with the aggregate of preceding pages."""
    paged_df = df.withColumn("_page", integer_divide(col(position_col), PAGE_LINES))
    preceding_pages_window = (
        Window.partitionBy("file")
        .orderBy("_page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = paged_df.groupBy("_page", "file").agg(agg_func(value).alias(name))
    seeds_df = seeds_df.withColumn(
        name, agg_func(col(name)).over(preceding_pages_window)
    )
    running_window = (
        Window.partitionBy("_page", "file")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined_df = paged_df.withColumn(name, value).unionByName(
        seeds_df, allowMissingColumns=True
    )
    return (
        combined_df.withColumn(name, agg_func(col(name)).over(running_window))
        .filter(isnotnull(position_col))
        .drop("_page")
    )
