"""Unpivot wide tables to long format, so that one small aggregation can summarise any number of columns.

Columns are identified by list index (``place``) until after aggregation, as integers group faster than strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, posexplode

from thumbcast.functions.core import nested_literal
from thumbcast.functions.numbers import finite_sql

COLUMN_INDEX = "place"


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``(*keep, place, value)`` rows; non-finite values become null."""
    values = expr(f"array({', '.join(map(finite_sql, columns))})").cast("array<double>")
    return df.select(*keep, posexplode(values).alias(COLUMN_INDEX, "value"))


def with_column_names(
    df: DataFrame, columns: Sequence[str], output_column: str = "column_name"
) -> DataFrame:
    """Replace the ``place`` index with the corresponding column name."""
    names = nested_literal(list(columns), "array<string>")
    return df.withColumn(COLUMN_INDEX, get(names, COLUMN_INDEX)).withColumnRenamed(
        COLUMN_INDEX, output_column
    )
