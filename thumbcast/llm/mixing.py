"""Mix sources to target sizes and partition the result into shuffled shards with a hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order, once per epoch, up to the source's target, and
this stream is split into equal-sized blocks. A binary tree over the shards then recursively halves the exact block
quotas, using one multivariate hypergeometric draw per node. Each shard therefore gets the source distribution of a
global block shuffle, without a global sort. A shard takes its own range of each source's permuted blocks and
shuffles their documents locally.
"""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from thumbcast.frames import collect_small, create_local_df
from thumbcast.llm.batches import Batches, map_batches

Source = str | None

_LEVELS_PER_STAGE = 6
_NODE_SCHEMA = "shard long, n_shards long, firsts array<long>, quotas array<long>"


def compute_source_sizes(
    docs: DataFrame, *, source_column: str = "source", size_column: str = "size"
) -> dict[Source, int]:
    """Return the total size per source, in code point order with null last. Null and negative sizes count as 0."""
    totals = docs.groupBy(col(source_column).cast("string").alias("source"))
    totals = collect_small(
        totals.agg(F.sum(greatest(size_column, lit(0))).alias("size")), "sources"
    )
    totals.sort(key=lambda row: _source_sort_key(row["source"]))
    return {row["source"]: row["size"] for row in totals}


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess.

    Sources without a weight get 0. If every weighted source is capped, the targets can sum to less than ``total``.
    """
    if total < 0 or max_epochs <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "the total and the weights cannot be negative, and max_epochs must be positive"
        )
    weighted_sources = sorted(
        (source for source in sizes if weights.get(source)),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weights = np.cumsum(
        [weights[source] for source in reversed(weighted_sources)]
    )[::-1].tolist()
    targets = dict.fromkeys(sizes, 0.0)
    for source, remaining_weight in zip(weighted_sources, remaining_weights):
        targets[source] = float(
            min(total * weights[source] / remaining_weight, max_epochs * sizes[source])
        )
        total -= targets[source]
    return targets


def mix_sources(
    docs: DataFrame,
    targets: Mapping[Source, float],
    *,
    block_size: int = 2048,
    shard_blocks: int = 64,
    whole_documents: bool = True,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Sample documents up to each source's target size and assign them to shuffled shards.

    Returns one row per sample: ``doc_id``, ``source``, ``epoch``, ``taken``, ``shard`` and ``position`` in the shard.
    A document is sampled at most once per epoch, and only repeats after its source is exhausted. With
    ``whole_documents``, ``taken`` is the document's size and each source is within half a document of its target.
    Otherwise a source's last sample is truncated to match its rounded target exactly. Shards hold about
    ``shard_blocks`` blocks of ``block_size``. The result depends on the rows and ``seed``, not their physical layout.

    Null is a valid source. Sources without a target and rows with a null or non-positive size are never sampled.
    Duplicate rows and null ids are treated as regular documents; ids may be of any sortable type. A document that
    spans several blocks is assigned to the block containing its midpoint. Empty input returns an empty result, and
    other columns are ignored. ``docs`` is read several times, so persist it first if sizes are expensive to compute.
    """
    if block_size < 1 or shard_blocks < 1:
        raise ValueError("blocks and shards need a positive size")
    spark = docs.sparkSession
    quotas = {
        source: round(targets[source])
        for source in sorted(targets, key=_source_sort_key)
    }
    quotas = {source: quota for source, quota in quotas.items() if quota > 0}
    block_counts = [math.ceil(quota / block_size) for quota in quotas.values()]

    df = docs.select(
        col(id_column).alias("doc_id"),
        col(source_column).cast("string").alias("source"),
        col(size_column).cast("long").alias("size"),
    )
    stream = _build_source_streams(
        df.filter(col("size") > 0), quotas, block_counts, seed
    )
    remaining_quota = col("quota") - col("start")
    if whole_documents:
        sampled = stream.filter(col("size") < 2 * remaining_quota).withColumn(
            "taken", col("size")
        )
    else:
        sampled = stream.filter(remaining_quota > 0).withColumn(
            "taken", least("size", remaining_quota)
        )
    block = expr(f"(start + taken div 2) div {block_size}")
    sampled = sampled.withColumn(
        "slot", (block * col("stride") + col("shift")) % col("blocks")
    )

    n_shards = max(1, math.ceil(sum(block_counts) / shard_blocks))
    # The blocks are generated from a single row, so without the hint Spark underestimates their size and broadcasts them.
    sharded = sampled.join(
        assign_blocks_to_shards(spark, block_counts, n_shards, seed).hint("merge"),
        ["source_index", "slot"],
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source_index", "start"), "source_index"
    )
    position = row_number().over(shard_window) - 1
    return sharded.select(
        "doc_id", "source", "epoch", "taken", "shard", position.alias("position")
    )


def assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], n_shards: int, seed: int
) -> DataFrame:
    """Return ``source_index``, ``slot`` and ``shard`` for every slot in each source's block quota.

    Shard sizes differ by at most one block. Each task splits its nodes a few levels deep, and the children are
    repartitioned for the next stage. Each node's draw is seeded by its tree position, so retries are deterministic.
    """
    nodes = create_local_df(
        spark, [(0, n_shards, [0] * len(quotas), quotas)], _NODE_SCHEMA
    )
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STAGE):
        nodes = map_batches(
            nodes, partial(_split_nodes, seed=seed), _NODE_SCHEMA
        ).repartition("shard")
    ranges = nodes.select(
        "shard", "firsts", posexplode("quotas").alias("source_index", "quota")
    ).filter("quota > 0")
    first_slot = col("firsts")[col("source_index")]
    slots = sequence(first_slot, first_slot + col("quota") - 1)
    return ranges.select("source_index", explode(slots).alias("slot"), "shard")


def draw_hypergeometric(
    rng: np.random.Generator, quotas: np.ndarray, size: int
) -> np.ndarray:
    """Return per-category counts for a uniform sample of ``size`` items, drawn without replacement.

    Unlike NumPy's sampler, this supports over a billion items. Binomial draws add or remove items to reach ``size`` in
    expectation, so each iteration shrinks the gap to about its square root. All items are treated symmetrically, so
    every subset of the final size is equally likely.
    """
    counts = np.zeros_like(quotas)
    while gap := size - int(counts.sum()):
        pool = quotas - counts if gap > 0 else counts
        counts = counts + np.sign(gap) * rng.binomial(pool, abs(gap) / pool.sum())
    return counts


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _build_source_streams(
    df: DataFrame, quotas: Mapping[Source, int], block_counts: list[int], seed: int
) -> DataFrame:
    """Repeat each row once per epoch its source needs, and add its ``start`` offset in the source's stream.

    The cumulative sum for a source of n rows uses about sqrt(n) hash buckets, so no task holds an entire large source.
    """
    totals = df.groupBy("source").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    totals = {row["source"]: row for row in collect_small(totals, "sources")}
    source_params = [
        (
            source,
            index,
            quota,
            math.ceil(quota / totals[source]["size"]),
            math.isqrt(totals[source]["rows"]),
        )
        + (
            block_counts[index],
            *_draw_affine_permutation(block_counts[index], [seed, index]),
        )
        for index, (source, quota) in enumerate(quotas.items())
        if source in totals
    ]
    base_schema = "name string, source_index int, quota long, epochs int, buckets long"
    source_params = create_local_df(
        df.sparkSession,
        source_params,
        f"{base_schema}, blocks long, stride long, shift long",
    )
    replicated = (
        df.join(broadcast(source_params), col("source").eqNullSafe(col("name")))
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("rank", xxhash64(lit(seed), "epoch", "doc_id", "size"))
        .withColumn("bucket", col("epoch") * col("buckets") + pmod("rank", "buckets"))
    )
    keys = ["source_index", "bucket"]
    bucket_sizes = replicated.groupBy(*keys).agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("source_index").orderBy("bucket")
    ) - col("size")
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy("rank", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("before") + F.sum("size").over(bucket_window) - col("size")
    return replicated.join(
        bucket_sizes.select(*keys, bucket_offset.alias("before")), keys
    ).withColumn("start", start)


def _draw_affine_permutation(n_blocks: int, seed: list[int]) -> tuple[int, int]:
    """Draw a stride and shift so that ``(block * stride + shift) % n_blocks`` is a permutation and fits in 64 bits."""
    rng = np.random.default_rng(seed)
    while (
        math.gcd(
            stride := int(rng.integers(1, min(n_blocks, 2**62 // n_blocks) + 1)),
            n_blocks,
        )
        != 1
    ):
        continue
    return stride, int(rng.integers(n_blocks))


def _split_nodes(batches: Batches, seed: int) -> Batches:
    def split_node(
        shard: int,
        n_shards: int,
        first_slots: np.ndarray,
        quotas: np.ndarray,
        levels: int,
    ) -> list[tuple]:
        if n_shards == 1 or not levels:
            return [(shard, n_shards, first_slots, quotas)]
        half, total = n_shards // 2, int(quotas.sum())
        rng = np.random.default_rng([seed, shard, n_shards])
        left_quotas = draw_hypergeometric(rng, quotas, total * half // n_shards)
        return [
            *split_node(shard, half, first_slots, left_quotas, levels - 1),
            *split_node(
                shard + half,
                n_shards - half,
                first_slots + left_quotas,
                quotas - left_quotas,
                levels - 1,
            ),
        ]

    for batch in batches:
        for node in batch.to_pylist():
            first_slots, quotas = (
                np.array(node[name], np.int64) for name in ("firsts", "quotas")
            )
            children = split_node(
                node["shard"], node["n_shards"], first_slots, quotas, _LEVELS_PER_STAGE
            )
            yield pa.record_batch(list(map(list, zip(*children))), schema=batch.schema)
