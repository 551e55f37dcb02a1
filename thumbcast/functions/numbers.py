"""Numeric expressions. Undefined results return null instead of raising, regardless of ANSI mode."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    regexp_extract,
    when,
)

from thumbcast.columns import quoted
from thumbcast.functions.core import ColumnOrName, as_column, first_match
from thumbcast.functions.text import strip

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PART_PATTERN = r"\A([+-]?[0-9]+)(?:\.[0-9]*)?\z"

FractionLike = float | Fraction


def finite_sql(name: str, fill: float | None = None) -> str:
    """Return :func:`finite_or_null` as a SQL string, which needs far fewer JVM calls than Columns on wide tables."""
    value = f"double({quoted(name)})"
    fallback = "NULL" if fill is None else f"double('{float(fill)!r}')"
    return f"if(abs({value}) < double('inf'), {value}, {fallback})"


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return expr(f"abs(double({quoted(name)})) < double('inf')")


def finite_or_null(col: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    if isinstance(col, str):
        return expr(finite_sql(col))
    return when(F.abs(col.cast("double")) < math.inf, col.cast("double"))


def finite_or(name: str, fill: float) -> Column:
    """Cast to double, replacing null, NaN and infinities with ``fill``."""
    return expr(finite_sql(name, fill))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, or return null. Stricter than a cast, which accepts ``inf`` and ``245d``."""
    return finite_or_null(
        regexp_extract(strip(text), DECIMAL_PATTERN, 0).try_cast("double")
    )


def parse_long(text: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero, or return null. Plain decimal notation keeps 64-bit precision."""
    integer_part = regexp_extract(strip(text), INTEGER_PART_PATTERN, 1).try_cast("long")
    return coalesce(integer_part, parse_double(text).try_cast("long"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def to_exact_fraction(fraction: FractionLike) -> Fraction:
    """Convert to an exact Fraction, avoiding floating-point results such as 3.0000000000000004 instead of 3."""
    return Fraction(fraction).limit_denominator(1_000_000)


def floor_fraction(count: Column, fraction: FractionLike) -> Column:
    """Compute ``floor(fraction * count)`` in integer arithmetic."""
    numerator, denominator = to_exact_fraction(fraction).as_integer_ratio()
    return integer_divide(count * numerator, denominator)


def ceil_fraction(count: Column, fraction: FractionLike) -> Column:
    """Compute ``ceil(fraction * count)`` in integer arithmetic."""
    numerator, denominator = to_exact_fraction(fraction).as_integer_ratio()
    return integer_divide(count * numerator + (denominator - 1), denominator)


@dataclass(frozen=True)
class Buckets:
    """Buckets defined by ascending ``edges``, numbered from 1. ``above`` is an optional exclusive lower bound."""

    edges: Sequence[float]
    closed: Literal["left", "right"]
    above: float | None = None

    def __post_init__(self) -> None:
        if self.closed not in ("left", "right"):
            raise ValueError(
                f"buckets are closed on the 'left' or the 'right', not {self.closed!r}"
            )
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError("bucket edges must ascend")

    def __len__(self) -> int:
        return len(self.edges) + 1

    def number(self, col: ColumnOrName) -> Column:
        """Return the bucket number, or null if the value is null or out of range."""
        col = as_column(col)
        conditions = [
            col < edge if self.closed == "left" else col <= edge for edge in self.edges
        ]
        bucket = first_match(zip(conditions, range(1, len(self))), otherwise=len(self))
        return when(col.isNotNull() if self.above is None else col > self.above, bucket)


# Two schemes for bucketing videos by dislike count.
SIZE_CLASSES = Buckets((100, 500, 2_500, 10_000), closed="left")
SIZE_CLASS_NAMES = ("tiny", "small", "medium", "large", "huge")
SIZE_RANGES = Buckets((100, 500, 1_000, 5_000, 10_000), closed="right", above=0)
