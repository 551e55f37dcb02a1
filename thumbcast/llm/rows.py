"""Helpers for row keys, repartitioning and salted joins on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from thumbcast.columns import quoted

NUM_SALTS = 1024


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, salting the join key with a hash of ``salt_by`` to reduce skew.

    ``lookup_df`` must have one row per ``join_key``. Each of its rows is replicated only for the salts that occur with
    its key, so rare keys add no overhead.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), lit(NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


def repartition_for_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Distribute small but compute-heavy rows across all shuffle partitions, which Spark would otherwise coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_key
    )


def with_row_key(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Pack each row into a ``row`` struct and add a compact surrogate ``key`` shared only by exact duplicates.

    Keys sort by id with nulls last, so they can replace ids that may be null or non-unique.
    """
    columns = [quoted(name) for name in df.columns]
    row, row_id = struct(*columns), col(id_column)
    row_hash = xxhash64(
        *(part for name in df.columns for part in _null_safe_hash_inputs(row[name]))
    )
    # The cast makes every field nullable to match keys read from storage, so joining on them avoids a second shuffle.
    key_type = (
        StructType()
        .add("unnamed", "boolean")
        .add("id", df.schema[id_column].dataType)
        .add("digest", "long")
    )
    key = struct(row_id.isNull(), row_id, row_hash).cast(key_type)
    return df.select(key.alias("key"), row.alias("row"))


def fetch_rows(keyed_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Join ``requested_df`` to the deduplicated ``keyed_df`` on ``key`` to attach each key's ``row``."""
    return keyed_df.dropDuplicates(["key"]).join(requested_df, "key")


def _null_safe_hash_inputs(column: Column) -> tuple[Column, Column]:
    # Spark's hash functions ignore nulls and do not support map types.
    return column.isNull(), column.cast("string")
