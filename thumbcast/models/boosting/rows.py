"""Training rows binned to one byte per feature and stored in blocks on the executors."""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import call
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    count,
    isnull,
    lit,
    posexplode_outer,
    when,
    xxhash64,
)

from thumbcast.frames import collect_small
from thumbcast.models.partitions import (
    MIN_PARTITIONS,
    choose_histogram_partition_count,
    run_concurrently,
)
from thumbcast.operators.preparation import Preparation
from thumbcast.operators.quantiles import exact_quantiles
from thumbcast.workspace import checkpoint, ship_package

BINS = 64

_BATCHES_PER_BLOCK = 12
_CELLS_PER_INPUT = 4096
# To avoid skew, a level that exceeds this fraction of a partition's rows is spread across all partitions.
_HOT_LEVEL_SHARE = 1 / 16


class Block(NamedTuple):
    """A columnar batch of binned training rows.

    ``bins`` has shape (features, rows), ``level`` holds the hashed category level, if there is a category, and
    ``draw`` is the row hash used for sampling. ``level_rows`` is the table-wide row count of each row's level, or 0
    for a hot level that is spread across partitions.
    """

    bins: np.ndarray
    level: np.ndarray | None
    label: np.ndarray
    fold: np.ndarray
    draw: np.ndarray
    level_rows: np.ndarray | None


@dataclass(frozen=True)
class BinnedRows:
    """A binned training set: the blocks, each feature's upper bin ``edges``, and per-fold row counts and label ranges.

    ``category`` is treated as one-hot encoded, with null as its own level. The levels are never enumerated or expanded
    into columns, so there is no limit on cardinality.
    """

    preparation: Preparation
    category: str | None
    edges: np.ndarray
    folds: dict[int, dict]
    labels: DataFrame
    blocks: RDD

    @classmethod
    def of(
        cls,
        df: DataFrame,
        preparation: Preparation,
        target: str,
        key: str,
        *,
        fold: Column | None = None,
        unseen_fold: int | None = None,
        category: str | None = None,
        keep_levels: bool = False,
    ) -> Self:
        """Bin a DataFrame with a unique ``key`` and a finite ``target``.

        Rows in ``unseen_fold`` are excluded when computing the bin edges. With ``keep_levels``, the preparation's
        categorical features use their level index as the bin index.
        """
        if not preparation.input_names:
            raise ValueError("boosting needs at least one numeric input")
        ship_package(df.sparkSession)
        # Select the inputs first: inside their lambdas, an earlier alias would shadow a source column of the same name.
        rows = df.select(
            array(*preparation.inputs.values()).alias("inputs"),
            xxhash64(key).alias("draw"),
            col(target).cast("double").alias("label"),
            (lit(0) if fold is None else fold).cast("short").alias("fold"),
            level_key(category).alias("level"),
        )
        fold_stats_df = rows.groupBy("fold").agg(
            count("*").alias("rows"),
            F.min("label").alias("least"),
            F.max("label").alias("greatest"),
            (approx_count_distinct("level") if category else lit(0)).alias("levels"),
        )
        jobs = (
            partial(
                _compute_bin_edges,
                rows.filter(~col("fold").eqNullSafe(unseen_fold)),
                len(preparation.input_names),
            ),
            partial(collect_small, fold_stats_df, "folds"),
            partial(_start_python_workers, df.sparkSession),
        )
        edges, fold_stats, _ = run_concurrently(df.sparkSession, call, jobs)
        folds = {stats.pop("fold"): stats for stats in fold_stats}
        if not folds.keys() - {unseen_fold}:
            raise ValueError("there are no training rows")
        n_levels = [
            len(levels) for levels in preparation.categories.values() if keep_levels
        ]

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
                block = _to_block(pa.concat_batches(chunk), edges, category, n_levels)
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        def deserialize_block(row: Row) -> Block:
            return pickle.loads(row.block)

        partitioned_df = _partition_rows(
            rows, sum(stats["rows"] for stats in folds.values()), category
        )
        blocks = checkpoint(
            partitioned_df.mapInArrow(serialize_blocks, "block binary")
        ).rdd.map(deserialize_block)
        return cls(
            preparation, category, edges, folds, rows.select("fold", "label"), blocks
        )

    def total(self, statistic: str, without: int | None = None) -> int:
        """Sum a statistic across folds, excluding the fold ``without`` if given."""
        return sum(
            stats[statistic] for fold, stats in self.folds.items() if fold != without
        )


def level_key(category: str | None) -> Column:
    """Return a nonzero 64-bit hash of the row's category level, or 0 if there is no category."""
    return (
        xxhash64(col(category).cast("string")).bitwiseOR(1)
        if category
        else lit(0).cast("long")
    )


def _partition_rows(rows: DataFrame, n_rows: int, category: str | None) -> DataFrame:
    """Repartition the rows evenly, co-locating the rows of each level except for hot levels."""
    n_partitions = choose_histogram_partition_count(
        n_rows, rows.sparkSession.sparkContext.defaultParallelism
    )
    if not category:
        return rows.repartition(n_partitions, "draw").sortWithinPartitions("draw")
    hot_levels_df = (
        rows.groupBy("level")
        .count()
        .filter(col("count") > _HOT_LEVEL_SHARE * n_rows / n_partitions)
    )
    joined_df = rows.join(broadcast(hot_levels_df), "level", "left")
    is_rare = isnull("count")
    keyed_df = joined_df.withColumn(
        "home", when(is_rare, col("level")).otherwise(col("draw"))
    )
    level_rows = (
        when(is_rare, count("*").over(Window.partitionBy("home", "level")))
        .otherwise(0)
        .cast("int")
    )
    partitioned_df = keyed_df.repartition(n_partitions, "home").withColumn(
        "level_rows", level_rows
    )
    return partitioned_df.sortWithinPartitions("home", "draw").drop("home", "count")


def _start_python_workers(spark: SparkSession) -> None:
    """Warm up the Arrow and RDD Python workers. Each kind takes seconds to start, which can overlap with binning."""
    warmup_df = spark.range(0, 1, 1, MIN_PARTITIONS).mapInArrow(_passthrough, "id long")
    warmup_df.rdd.mapPartitions(_passthrough).count()


def _passthrough(items: Iterator) -> Iterator:
    yield from items


def _compute_bin_edges(rows: DataFrame, n_inputs: int) -> np.ndarray:
    """Compute each feature's bin edges, just below the midpoints of evenly spaced quantiles, padded with infinity."""
    values_df = rows.select(posexplode_outer("inputs").alias("input", "value"))
    probs = {f"q{i}": i / (BINS - 1) for i in range(BINS)}
    results = exact_quantiles(
        values_df, "value", probs, ["input"], n_inputs * _CELLS_PER_INPUT, max_passes=2
    ).collect()
    edges = np.full((n_inputs, BINS), math.inf)
    for feature, _, *quantiles in results:
        distinct = np.unique(quantiles)
        midpoints = distinct[:-1] / 2 + distinct[1:] / 2
        edges[feature, : len(midpoints)] = np.maximum(
            np.nextafter(midpoints, -math.inf), distinct[:-1]
        )
    return edges


def _to_block(
    rows: pa.RecordBatch, edges: np.ndarray, category: str | None, n_levels: list[int]
) -> Block:
    inputs = rows["inputs"].flatten().to_numpy().reshape(len(rows), len(edges))
    dtype = np.min_scalar_type(max([BINS, *n_levels]))
    n_ordered = len(edges) - len(n_levels)
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, inputs.T)
        ],
        dtype,
    )
    bins[n_ordered:] = inputs.T[n_ordered:]
    level, label, fold, row_hash = (
        rows[name].to_numpy() for name in ("level", "label", "fold", "draw")
    )
    level_rows = rows["level_rows"].to_numpy() if category else None
    return Block(
        bins,
        level if category else None,
        label,
        fold,
        row_hash.view(np.uint64),
        level_rows,
    )
