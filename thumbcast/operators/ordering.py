"""Row numbering and top-k selection that avoid sorting an entire table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from thumbcast.columns import quoted
from thumbcast.frames import broadcast_if_small, join_group_stats
from thumbcast.functions.core import ColumnOrName, all_of, as_column
from thumbcast.workspace import checkpoint

ORDINAL = "ordinal"
GROUP_ROWS = "group_rows"


def with_ordinal(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``ordinal``, the 1-based row number within each ``by`` group, and ``group_rows``, the group's size.

    Rows are range-partitioned on the group and sort keys, so a large group spans many partitions that are numbered
    independently. Offsets come from the row counts per partition and group (at most partitions + groups rows).
    The sorted rows are checkpointed because range bounds are sampled and would differ on recomputation.
    End ``order_by`` with a unique key to make the row numbers deterministic.
    """
    ordered = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    partitioned = checkpoint(
        ordered.withColumns(
            {"_task": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )

    keys = [f"_key{index}" for index in range(len(by))]
    partition_counts = partitioned.groupBy(
        col("_task").alias("_run"),
        *(col(name).alias(key) for name, key in zip(by, keys)),
    ).agg(F.max("_id").alias("_last_id"), count("*").alias("_length"))
    # The trailing constant key lets the same window spec handle both grouped and ungrouped input.
    group_window = Window.partitionBy(*keys, col("_run").isNotNull())
    offsets = partition_counts.select(
        "_run",
        *keys,
        (F.sum("_length").over(group_window.orderBy("_run")) - col("_last_id")).alias(
            "_offset"
        ),
        F.sum("_length").over(group_window).alias(GROUP_ROWS),
    )
    same_group = all_of(col(name).eqNullSafe(col(key)) for name, key in zip(by, keys))
    joined = partitioned.join(
        broadcast_if_small(offsets), (col("_task") == col("_run")) & same_group
    )
    return joined.select(
        *map(quoted, df.columns),
        (col("_id") + col("_offset")).alias(ORDINAL),
        GROUP_ROWS,
    )


def with_running_totals(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before``, the sum of preceding rows in the ``by`` group; null if they have no non-null values.

    ``order_by`` must be unique within a group. As in :func:`with_ordinal`, a large group spans many partitions,
    each summed independently and then offset by the totals of the preceding partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_task", spark_partition_id())
    )
    preceding_rows = (
        Window.partitionBy(*by, "_task")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_totals = partitioned.withColumns(
        {f"{name}_before": F.sum(name).over(preceding_rows) for name in columns}
    )

    partition_totals = partitioned.groupBy(*by, "_task").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("_task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = struct(
        *(F.sum(name).over(preceding_partitions).alias(name) for name in columns)
    )
    offsets = partition_totals.select(
        *by,
        "_task",
        prefix_sums.alias("_carried"),
        count("*").over(preceding_partitions).alias("_runs"),
    )
    # Only a partition's first group can start in an earlier partition, so this keeps at most one row per partition.
    offsets = broadcast_if_small(offsets.filter(col("_runs") > 0).drop("_runs"))

    def apply_offset(name: str) -> Column:
        local_total = col(f"{name}_before")
        offset = col("_carried")[name]
        return coalesce(offset + local_total, offset, local_total).alias(
            f"{name}_before"
        )

    return join_group_stats(local_totals, offsets, [*by, "_task"], "left").select(
        *map(quoted, df.columns), *map(apply_offset, columns)
    )


def shuffled_order(key: str, seed: int | Column) -> list[Column]:
    """Return pseudorandom sort keys that depend only on the seed and each row's unique key, not on partitioning."""
    return [xxhash64(lit(seed), key), col(key)]


def validate_row_range(
    start: int | None, end: int | None, last_row: int | None = None
) -> None:
    """Reject an inclusive row range that starts below 1, ends before its start or extends past ``last_row``."""
    if start is not None and start < 1:
        raise ValueError(f"rows count from 1, so a range cannot start at {start}")
    if end is not None and end < (start or 1):
        raise ValueError(
            f"the row range ends at {end}, before its start at {start or 1}"
        )
    if last_row is not None and any(
        bound is not None and bound > last_row for bound in (start, end)
    ):
        raise ValueError(
            f"the row range lies outside the list, whose last row is {last_row}"
        )


def filter_row_range(
    df: DataFrame, position_col: str, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Keep rows with ``position_col`` between ``start`` and ``end`` inclusive. Supports predicate pushdown."""
    validate_row_range(start, end)
    if start is not None:
        df = df.filter(col(position_col) >= start)
    return df if end is None else df.filter(col(position_col) <= end)


def top_k(
    df: DataFrame,
    value: ColumnOrName,
    k: int,
    key: str,
    by: Sequence[str] = (),
    *,
    absolute: bool = False,
) -> DataFrame:
    """Return each group's top ``k`` rows by value or magnitude, with their ``rank``. Ties break by ascending key.

    Spark limits each input partition to ``k`` rows per group before the shuffle.
    """
    sort_keys = [
        (F.abs(value) if absolute else as_column(value)).desc_nulls_last(),
        col(key),
    ]
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
        )
    else:
        ranked = (
            with_ordinal(df, sort_keys, by)
            .withColumnRenamed(ORDINAL, "rank")
            .drop(GROUP_ROWS)
        )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("int"))


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Sample exactly ``min(n, df.count())`` rows uniformly without replacement."""
    sort_keys = shuffled_order(key, seed)
    fraction = (2 * n + 200) / max(df.count(), 1)
    if fraction < 1:
        # The n smallest hashes all lie below this bound, except with a probability under 1e-50.
        df = df.filter(sort_keys[0] < int(fraction * 2**64) - 2**63)
    return df.orderBy(*sort_keys).limit(n)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``, dropping those columns. Each task shuffles one row per key."""
    value_cols = [name for name in df.columns if name != key and name not in order_by]
    return (
        df.groupBy(key)
        .agg(max_by(struct(*value_cols), struct(*order_by)).alias("_row"))
        .select(key, "_row.*")
    )


def rank_by_score(scores: Mapping[str, float | None]) -> dict[str, int]:
    """Return 1-based ranks for a small set of named scores: descending, with None last and ties broken by name."""

    def sort_key(name: str) -> tuple[bool, float, str]:
        return scores[name] is None, -float(f"{scores[name] or 0:.11e}"), name

    return {
        name: rank for rank, name in enumerate(sorted(scores, key=sort_key), start=1)
    }
