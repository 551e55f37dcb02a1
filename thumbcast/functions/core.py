"""Building blocks for other column expressions."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, lit(True))


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once per row however often ``func`` references it."""
    return transform(array(expr), lambda x: func(x))[0]


def count_below(sorted_values: list, col: Column, data_type: str) -> Column:
    """Count the ascending ``sorted_values`` that are less than ``col`` by binary search; return 0 for null."""
    constants = nested_literal(sorted_values, f"array<{data_type}>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(constants, index + step - 1) < col, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance_index)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal, sent to the JVM as one JSON string and constant-folded there."""
    return from_json(lit(json.dumps(value)), data_type)
