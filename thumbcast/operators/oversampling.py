"""Oversample the rare upper tail of a regression target, based on SMOGN (Branco, Torgo and Ribeiro, 2017).

An approximate nearest-neighbour search avoids comparing all pairs of rare rows. Rows are sorted along several randomly
rotated and shifted Z-order curves (Liao, Lopez and Leutenegger, 2001), each curve is split into fixed-size blocks, and
each row keeps its nearest neighbours across its blocks. Blocks are split by row number, so duplicates cannot skew them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    cos,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from thumbcast.functions.numbers import integer_divide
from thumbcast.operators.ordering import ORDINAL, shuffled_order, with_ordinal
from thumbcast.operators.quantiles import quantile_values
from thumbcast.operators.stacking import COLUMN_INDEX, stack_columns
from thumbcast.workspace import checkpoint, ship_package

REAL = "real"
INTERPOLATED = "interpolated"
NOISE = "noise"

_NEIGHBOUR_SCHEMA = "seed_no long, neighbour_no long, distance double"
_Z_ORDER_BITS = 20
_SYNTHETIC_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class OversamplingSettings:
    """Settings for oversampling and the nearest-neighbour search.

    ``neighbours`` is the number of nearest neighbours to sample from, and ``noise`` is in standard deviations. Each
    seed row's median distance is estimated from a sample of about ``distance_partners`` other rare rows.
    """

    neighbours: int = 5
    noise: float = 0.02
    fence: float = 1.5
    curves: int = 8
    block_rows: int = 2048
    distance_partners: int = 1024
    seed: int = 42


@dataclass(frozen=True)
class _ColumnStats:
    low: float
    width: float
    deviation: float


def oversample_rare(
    df: DataFrame,
    key: str,
    target: str,
    features: Sequence[str],
    categories: Sequence[str] = (),
    settings: OversamplingSettings = OversamplingSettings(),
) -> DataFrame:
    """Append synthetic rows until the rare row count is half the original row count. Expects no missing values.

    Rare rows have a target above the upper IQR fence. Each synthetic row is generated from a rare seed row, identified
    by ``key``, and one of its nearest neighbours. It is interpolated between the two unless the neighbour is more than
    half the seed's median distance away, in which case Gaussian noise is added to the seed instead.
    """
    numeric_cols = [target, *features]
    input_df = df.select(
        key, *(col(name).cast("double") for name in numeric_cols), *categories
    )
    real_df = input_df.select(
        key,
        lit(0).cast("long").alias("copy_no"),
        lit(REAL).alias("origin"),
        lit(None).cast(df.schema[key].dataType).alias(f"neighbour_{key}"),
        *numeric_cols,
        *categories,
    )
    q1, q3 = quantile_values(input_df, target, [0.25, 0.75]) or (0.0, 0.0)
    is_rare = col(target) > q3 + settings.fence * (q3 - q1)
    total_count, rare_count, *minimums = input_df.agg(
        count("*"), count_if(is_rare), *map(F.min, numeric_cols)
    ).first()
    synthetic_count = total_count // 2 - rare_count
    if rare_count < 2 or synthetic_count < 1:
        return real_df

    rare_df = with_ordinal(input_df.where(is_rare), shuffled_order(key, settings.seed))
    stats = _compute_column_stats(rare_df, numeric_cols)
    scaled_features = array(
        *(
            (col(name) - stats[name].low) / (stats[name].width or 1.0)
            for name in features
        )
    )
    points_df = rare_df.select(
        col(ORDINAL).alias("seed_no"), scaled_features.alias("point")
    )
    values_df = rare_df.select(
        col(ORDINAL).alias("seed_no"), struct(*input_df.columns).alias("values")
    )
    seeds_df = _seeds_with_neighbours(points_df, values_df, rare_count, settings)

    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(synthetic_count / _SYNTHETIC_ROWS_PER_TASK),
    )
    ids_df = df.sparkSession.range(
        0, synthetic_count, numPartitions=num_partitions
    ).withColumn("seed_no", col("id") % rare_count + 1)
    neighbour_index = floor(
        _uniform(settings.seed, "neighbour") * size("neighbours")
    ).cast("int")
    pairs_df = ids_df.join(seeds_df, "seed_no").select(
        "id", "seed", get("neighbours", neighbour_index).alias("neighbour")
    )

    is_near = col("neighbour.near")
    weight = _uniform(settings.seed, "position")

    def synthesize_numeric(name: str, min_value: float) -> Column:
        base = col("seed")[name]
        neighbour = col("neighbour.values")[name]
        interpolated = least(
            greatest(base + weight * (neighbour - base), least(base, neighbour)),
            greatest(base, neighbour),
        )
        noisy = base + settings.noise * stats[name].deviation * _gaussian(
            settings.seed, name
        )
        return (
            when(is_near, interpolated)
            .otherwise(greatest(noisy, lit(0.0)) if min_value >= 0 else noisy)
            .alias(name)
        )

    def synthesize_categorical(name: str) -> Column:
        base = col("seed")[name]
        neighbour = col("neighbour.values")[name]
        return when(is_near & (weight > 0.5), neighbour).otherwise(base).alias(name)

    synthetic_df = pairs_df.select(
        col("seed")[key].alias(key),
        (integer_divide(col("id"), rare_count) + 1).alias("copy_no"),
        when(is_near, INTERPOLATED).otherwise(NOISE).alias("origin"),
        when(is_near, col("neighbour.values")[key]).alias(f"neighbour_{key}"),
        *map(synthesize_numeric, numeric_cols, minimums),
        *map(synthesize_categorical, categories),
    )
    return real_df.unionByName(synthetic_df)


def nearest_neighbours(
    points_df: DataFrame, num_points: int, settings: OversamplingSettings
) -> DataFrame:
    """Return approximate nearest neighbours as ``(seed_no, neighbour_no, distance)`` rows.

    ``points_df`` must have ``num_points`` rows of ``(seed_no, point)``, with coordinates scaled to [0, 1].
    """
    num_blocks = math.ceil(num_points / settings.block_rows)
    k = settings.neighbours

    def search_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seed_no")
        seed_ids = pdf["seed_no"].to_numpy()
        vectors = np.stack(pdf["point"])
        sq_distances = _squared_distances(vectors)
        block_k = min(k, len(pdf) - 1)
        src = np.repeat(np.arange(len(pdf)), block_k)
        dst = np.argpartition(sq_distances, block_k, axis=1)[:, :block_k].ravel()
        distances = np.linalg.norm(vectors[src] - vectors[dst], axis=1)
        return pd.DataFrame(
            {
                "seed_no": seed_ids[src],
                "neighbour_no": seed_ids[dst],
                "distance": distances,
            }
        )

    ship_package(points_df.sparkSession)
    curves_df = _with_z_order(
        points_df, settings.curves if num_blocks > 1 else 1, settings.seed
    )
    block_id = integer_divide((col(ORDINAL) - 1) * num_blocks, num_points).alias(
        "block"
    )
    blocks_df = with_ordinal(curves_df, ["z", "seed_no"], by=["curve"]).select(
        "curve", block_id, "seed_no", "point"
    )
    candidates_df = blocks_df.groupBy("curve", "block").applyInPandas(
        search_block, _NEIGHBOUR_SCHEMA
    )
    deduped_df = (
        candidates_df.repartition("seed_no")
        .groupBy("seed_no", "neighbour_no")
        .agg(F.min("distance").alias("distance"))
    )
    nearest = F.slice(
        sort_array(collect_list(struct("distance", "neighbour_no"))), 1, k
    )
    return (
        deduped_df.groupBy("seed_no")
        .agg(nearest.alias("nearest"))
        .select("seed_no", inline("nearest"))
    )


def median_distances(points_df: DataFrame, num_points: int, partners: int) -> DataFrame:
    """Compute each point's ``median_distance`` to at most ``partners`` other points, using all if within that limit.

    Points are numbered in random order, so grouping by ``seed_no`` modulo the group count gives each a random sample.
    """
    if partners < 2:
        raise ValueError("a median distance needs at least two partners")

    def compute_medians(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seed_no")
        sq_distances = np.sort(_squared_distances(np.stack(pdf["point"])), axis=1)[
            :, :-1
        ]
        return pdf[["seed_no"]].assign(
            median_distance=np.median(np.sqrt(sq_distances.clip(0)), axis=1)
        )

    ship_package(points_df.sparkSession)
    grouped = points_df.withColumn(
        "group", col("seed_no") % math.ceil(num_points / (partners + 1))
    ).groupBy("group")
    return grouped.applyInPandas(
        compute_medians, "seed_no long, median_distance double"
    )


def _squared_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances for one block of bounded size, with infinity on the diagonal."""
    centred = vectors - vectors.mean(axis=0)
    sq_norms = np.square(centred).sum(axis=1)
    sq_distances = sq_norms[:, None] + sq_norms - 2 * centred @ centred.T
    np.fill_diagonal(sq_distances, np.inf)
    return sq_distances


def _with_z_order(points_df: DataFrame, num_curves: int, seed: int) -> DataFrame:
    """Return one row per point and ``curve``, with a Z-order key ``z`` built by interleaving the coordinate bits."""
    bits = _Z_ORDER_BITS

    def add_z_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch["point"]) - 0.5
            dimensions = vectors.shape[1]
            for curve in range(num_curves):
                rng = np.random.default_rng([seed, curve])
                rotated = (
                    vectors
                    @ np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
                    / np.sqrt(dimensions)
                )
                quantized = (
                    (rotated + 0.5 + rng.random(dimensions)) * 2 ** (bits - 1)
                ).astype(np.int32)
                bit_planes = (
                    quantized[:, None, :] >> np.arange(bits, dtype=np.int32)[::-1, None]
                ) & 1
                keys = np.packbits(
                    bit_planes.reshape(len(quantized), -1).astype(np.uint8), axis=1
                )
                yield batch.assign(curve=curve, z=[row.tobytes() for row in keys])

    return points_df.mapInPandas(
        add_z_keys, "seed_no long, point array<double>, curve int, z binary"
    )


def _seeds_with_neighbours(
    points_df: DataFrame,
    values_df: DataFrame,
    num_points: int,
    settings: OversamplingSettings,
) -> DataFrame:
    """Return each rare row's ``seed`` values and its ``neighbours``, each with its values and a ``near`` flag."""
    medians_df = median_distances(points_df, num_points, settings.distance_partners)
    thresholds_df = medians_df.select(
        "seed_no", (col("median_distance") / 2).alias("reach")
    )
    pairs_df = nearest_neighbours(points_df, num_points, settings).join(
        thresholds_df, "seed_no"
    )
    pairs_df = pairs_df.join(
        values_df.withColumnRenamed("seed_no", "neighbour_no"), "neighbour_no"
    )
    neighbour = struct(
        "neighbour_no", (col("distance") <= col("reach")).alias("near"), "values"
    )
    neighbours_df = pairs_df.groupBy("seed_no").agg(
        sort_array(collect_list(neighbour)).alias("neighbours")
    )
    return checkpoint(
        neighbours_df.join(values_df.withColumnRenamed("values", "seed"), "seed_no")
    )


def _compute_column_stats(
    rare_df: DataFrame, columns: Sequence[str]
) -> dict[str, _ColumnStats]:
    grouped = stack_columns(rare_df, columns).groupBy(COLUMN_INDEX)
    # Cast the standard deviation to float to drop the low-order digits, which depend on summation order.
    stats_df = grouped.agg(
        F.min("value"),
        F.max("value") - F.min("value"),
        stddev_samp("value").cast("float"),
    )
    return {
        columns[index]: _ColumnStats(*stats) for index, *stats in stats_df.collect()
    }


def _uniform(seed: int, salt: str) -> Column:
    """Return a uniform sample in (0, 1), hashed from the row's ``id`` so it is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(lit(f"{seed}:{salt}"), "id"), 12) + 0.5) / 2**52


def _gaussian(seed: int, salt: str) -> Column:
    radius = sqrt(-2 * log(_uniform(seed, f"{salt} radius")))
    return radius * cos(2 * math.pi * _uniform(seed, f"{salt} angle"))
