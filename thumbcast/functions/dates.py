"""Parsing of publication timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    split,
    translate,
    try_make_timestamp,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

from thumbcast.functions.core import ColumnOrName, as_column
from thumbcast.functions.numbers import integer_divide
from thumbcast.functions.text import extract

DAY_FIRST_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4} \d{1,2}:\d{2}\z"
ISO_8601_PATTERN = (
    r"\A(?!0000)(\d{4})-?(\d{2})-?(\d{2})"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?([0-5]\d(?:[.,]\d{1,6})?)(?:(?<=[.,]\d{6})\d+)?)?)?"
    r"(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?)?\z"
)
MICROSECONDS_PER_DAY = 86_400_000_000


def _extract_day_first_fields(text: ColumnOrName) -> list[Column]:
    text = as_column(text)
    fields = split(when(text.rlike(DAY_FIRST_PATTERN), text), "[/ :]").cast(
        "array<int>"
    )
    day, month, year, hour, minute = (fields[i] for i in range(5))
    return [year, month, day, hour, minute, lit(0)]


def parse_day_first_timestamp(text: ColumnOrName) -> Column:
    """Parse a day-first timestamp such as ``3/2/2021 7:05`` as UTC; return null for other formats or invalid dates."""
    return try_make_timestamp(*_extract_day_first_fields(text), lit("UTC"))


def parse_day_first_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse a day-first timestamp without a time zone, preserving the input's hour, weekday and month."""
    return try_make_timestamp_ntz(*_extract_day_first_fields(text))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC; return null if it is invalid."""
    year, month, day, hour, minute, second, zone = (
        extract(text, ISO_8601_PATTERN, group) for group in range(1, 8)
    )
    date_fields = [field.cast("int") for field in (year, month, day)]
    time_fields = [coalesce(field.cast("int"), lit(0)) for field in (hour, minute)]
    seconds = coalesce(translate(second, ",", "."), lit("0")).cast("decimal(16, 6)")
    return try_make_timestamp(
        *date_fields, *time_fields, seconds, coalesce(zone, lit("Z"))
    )


def age_days(published_at: Column, as_of: Column) -> Column:
    """Return the number of 24-hour days between two timestamps, truncated toward zero, or 0 if either is null."""
    elapsed_micros = unix_micros(as_of) - unix_micros(published_at)
    return coalesce(integer_divide(elapsed_micros, MICROSECONDS_PER_DAY), lit(0))
