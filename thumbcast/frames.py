"""Helpers for creating, collecting and broadcasting small DataFrames, with size limits to protect the driver."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from thumbcast.columns import quoted

SMALL_TABLE_ROWS = 200_000
SMALL_ROW_BYTES = 512


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from dicts or tuples via Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_small(
    df: DataFrame, what: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[dict]:
    """Collect a DataFrame expected to be small, such as class labels; raise ValueError if it exceeds ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise ValueError(f"there are more than {max_rows} {what}")
    return table.to_pylist()


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` if its row count and row sizes are within limits; otherwise leave it for a shuffle join.

    Oversized values are set to null on the executors, so the check itself never collects more than the limits allow.
    """
    non_numeric_names = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    cols = {name: F.col(quoted(name)) for name in non_numeric_names}
    byte_lengths = (
        zeroifnull(octet_length(col.cast("string"))) for col in cols.values()
    )
    within_limit = sum(byte_lengths, lit(0)) <= SMALL_ROW_BYTES
    masked_df = df.withColumns(
        {"_short": within_limit}
        | {name: when(within_limit, col) for name, col in cols.items()}
    )
    table = collect_if_small(masked_df, max_rows)
    if table is None or pc.all(table["_short"]).as_py() is False:
        return df
    return broadcast(
        df.sparkSession.createDataFrame(table.drop_columns("_short"), df.schema)
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, group_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add per-group statistics to each row with a null-safe join. Empty ``group_cols`` means one global group."""
    if not group_cols:
        row = stats_df.first()
        return df.withColumns(
            {
                f.name: lit(row[f.name] if row else None).cast(f.dataType)
                for f in stats_df.schema
            }
        )
    join_keys = {name: f"_group{i}" for i, name in enumerate(group_cols)}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(key)) for name, key in join_keys.items()
    ]
    return df.join(stats_df.withColumnsRenamed(join_keys), join_conditions, how).drop(
        *join_keys.values()
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores, as some splits may be empty. Skip larger scans."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, *keys) if is_small_scan else df
