"""Salted joins for skewed data, where a few keys (including null) account for a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from thumbcast.columns import quoted
from thumbcast.frames import SMALL_TABLE_ROWS, broadcast_if_small

HOT_KEY_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    *,
    many_to_many: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``key``, salting hot keys to spread them across tasks.

    A key with at least ``hot_rows`` left rows is salted: its left rows are split across salt values and its right rows
    are replicated for each. Other keys are joined normally. The right side should be aggregated to a few rows per
    key. If it cannot be, set ``many_to_many`` (inner joins only), which detects hot keys by the product of their left
    and right row counts and splits each into buckets of about ``hot_rows`` output rows.
    """
    if how not in (
        ("inner",) if many_to_many else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"cannot salt a {how!r} join")
    left, right, salt_columns = (_salt_hot_keys if many_to_many else _salt)(
        left, right, key, hot_rows
    )
    return left.join(right, [key, *salt_columns], how).drop(*salt_columns)


def look_up(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table, broadcasting it if it is small and salting hot keys otherwise."""
    broadcast_df = broadcast_if_small(lookup_df)
    joined_df = (
        skew_join(df, lookup_df, key, "left")
        if broadcast_df is lookup_df
        else df.join(broadcast_df, key, "left")
    )
    return joined_df.select(*map(quoted, df.columns), *lookup_df.drop(key).columns)


def _salt(
    divided: DataFrame, repeated: DataFrame, key: str, hot_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add a salt column to both sides if ``divided`` has hot keys. Sampling affects only the plan, not the result.

    Each key's salt count is proportional to its row count. The hot key list is broadcast, so it is capped at
    ``SMALL_TABLE_ROWS`` keys; any key beyond the cap holds less than ``1 / SMALL_TABLE_ROWS`` of all rows.
    """
    key_hash = _fingerprint(divided, key)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    sample_df = divided.select(key_hash).sample(fraction, seed=0)
    key_counts = sample_df.groupBy("_fingerprint").agg(
        (count("*") / fraction).alias("rows")
    )
    hot_keys = (
        key_counts.filter(col("rows") >= hot_rows)
        .orderBy(desc("rows"))
        .limit(SMALL_TABLE_ROWS)
    )
    salt_table = hot_keys.select(
        "_fingerprint", (2 * ceil(col("rows") / hot_rows)).alias("_salt")
    ).toArrow()
    if not salt_table.num_rows:
        return divided, repeated, []
    salt_counts = broadcast(divided.sparkSession.createDataFrame(salt_table))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", key_hash).join(salt_counts, "_fingerprint", "left")
        return joined_df.withColumn("_salt", salt).drop("_fingerprint")

    num_salts = coalesce("_salt", lit(1))
    return (
        add_salt(divided, _hash_salt(divided, num_salts)),
        add_salt(repeated, _explode_salts(num_salts)),
        ["_salt"],
    )


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, key: str, hot_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides on a 2D grid per hot key, balancing each cell's left and right row counts where possible."""
    key_hash = _fingerprint(left, key)
    left_rows = col("left_rows").cast("double")
    right_rows = col("right_rows")
    key_counts = left.groupBy(key_hash).agg(count("*").alias("left_rows"))
    key_counts = key_counts.join(
        right.groupBy(key_hash).agg(count("*").alias("right_rows")), "_fingerprint"
    )
    num_cells = ceil(left_rows * right_rows / hot_rows)
    grid_rows = least(ceil(sqrt(num_cells * left_rows / right_rows)), num_cells)
    grids = key_counts.filter(num_cells > 1).select(
        "_fingerprint",
        grid_rows.alias("_rows"),
        ceil(num_cells / grid_rows).alias("_columns"),
    )
    grids = broadcast_if_small(grids)
    if grids.isEmpty():
        return left, right, []
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salts(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        joined_df = (
            df.select("*", key_hash)
            .join(grids, "_fingerprint", "left")
            .fillna(1, ["_rows", "_columns"])
        )
        salted_df = joined_df.withColumn(
            hash_axis, _hash_salt(df, col(hash_axis))
        ).withColumn(explode_axis, _explode_salts(col(explode_axis)))
        # Force a sort-merge join: broadcasting a small side would leave the other's partitions producing all the rows.
        return (
            salted_df.drop("_fingerprint")
            .hint("merge")
            .repartition(num_partitions, key, "_rows", "_columns")
        )

    return (
        add_salts(left, "_rows", "_columns"),
        add_salts(right, "_columns", "_rows"),
        ["_rows", "_columns"],
    )


def _fingerprint(df: DataFrame, key: str) -> Column:
    return xxhash64(col(key).try_cast(df.schema[key].dataType)).alias("_fingerprint")


def _hash_salt(df: DataFrame, num_salts: Column) -> Column:
    """Hash each row to a salt that is stable across task retries. The partition id spreads out exact duplicates."""
    hashable_columns = [
        quoted(column.name)
        for column in df.schema
        if "map<" not in column.dataType.simpleString()
    ]
    return (
        when(
            num_salts > 1,
            pmod(xxhash64(spark_partition_id(), *hashable_columns), num_salts),
        )
        .otherwise(0)
        .cast("long")
    )


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), num_salts - 1))
