"""Process the video list in row ranges, so an interrupted run can resume without losing or duplicating rows."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from thumbcast.operators.ordering import validate_row_range
from thumbcast.sources.runs import Folder
from thumbcast.sources.sinks import read_output_tables

# Size each part at a couple of tasks per core, so an interruption loses only minutes of work at any cluster size.
PART_BYTES_PER_CORE = 256 << 20


@dataclass(frozen=True, order=True)
class RowRange:
    """A range of row positions from ``first`` to ``last``, inclusive."""

    first: int
    last: int

    def holds(self, position_col: str) -> Column:
        """Return a predicate that is true where ``position_col`` is within this range."""
        return col(position_col).between(self.first, self.last)

    def without(self, excluded_ranges: Iterable["RowRange"]) -> Iterator["RowRange"]:
        """Yield the subranges not covered by ``excluded_ranges``."""
        first = self.first
        for excluded in sorted(excluded_ranges):
            if first <= (last := min(excluded.first - 1, self.last)):
                yield RowRange(first, last)
            first = max(first, excluded.last + 1)
        if first <= self.last:
            yield RowRange(first, self.last)


def plan_ranges(
    df: DataFrame,
    position_col: str,
    start: int | None,
    end: int | None,
    input_bytes: int,
    rows_per_part: int | None = None,
    *,
    clip: bool = False,
) -> list[RowRange]:
    """Split the requested rows (all by default) into ranges sized by ``rows_per_part`` or, if unset, ``input_bytes``.

    A bound beyond the last row raises an error unless ``clip`` is set.
    """
    validate_row_range(start, end)
    first, last, row_count = df.agg(
        F.min(position_col), F.max(position_col), count(position_col)
    ).first()
    if not clip:
        validate_row_range(start, end, last or 0)
    if not row_count:
        return []
    part_bytes = PART_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    part_count = math.ceil(
        row_count / rows_per_part if rows_per_part else max(input_bytes, 1) / part_bytes
    )
    range_size = math.ceil((last - first + 1) / part_count)
    first, last = max(first, start or first), min(last, end or last)
    return [
        RowRange(lower, min(lower + range_size - 1, last))
        for lower in range(first, last + 1, range_size)
    ]


def get_completed_ranges(run: Folder) -> list[RowRange]:
    """Return the row ranges that the run has completed."""
    return [
        RowRange(part.figures["first"], part.figures["last"]) for part in run.parts()
    ]


def process_pending_ranges(
    run: Folder,
    ranges: Iterable[RowRange],
    process_range: Callable[[Folder, RowRange], None],
) -> None:
    """Call ``process_range`` on each range not yet completed, then sum the row counts across all parts of the run."""
    completed_ranges = get_completed_ranges(run)
    for row_range in (
        pending
        for requested in ranges
        for pending in requested.without(completed_ranges)
    ):
        with run.new_part(
            f"rows-{row_range.first}-{row_range.last}",
            first=row_range.first,
            last=row_range.last,
        ) as part:
            process_range(part, row_range)
    parts = run.parts()
    row_count_keys = dict.fromkeys(
        name for part in parts for name in part.figures if name.endswith("_rows")
    )
    run.figures |= {
        name: sum(part.figures.get(name, 0) for part in parts)
        for name in row_count_keys
    }


def read_parts(
    run: Folder, table_name: str, schema: StructType | str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``table_name`` from all committed parts of a run."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return read_output_tables(
        run.spark, [part.path(table_name) for part in run.parts()], schema, file_format
    )
