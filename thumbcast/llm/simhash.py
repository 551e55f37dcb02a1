"""Near-duplicate detection using SimHash (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if their Hamming balls of radius ``r / 2`` share a
variant. Each fingerprint is therefore expanded to its whole ball, and equal variants are grouped. Variants are
partitioned by bit prefix. Only one row per fingerprint and partition is shuffled, and the receiving task expands it
into variants. For ``r = 4``, 56 rows represent all 2,081 variants.
"""

from functools import cache, reduce
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, lit, shiftrightunsigned
from xxhash import xxh64_digest

from thumbcast.functions.core import ColumnOrName, nested_literal
from thumbcast.llm.batches import map_texts
from thumbcast.llm.graph import EDGES_SCHEMA, connected_components, spanning_stars
from thumbcast.llm.rows import join_salted, repartition_for_parallelism
from thumbcast.workspace import materialize, ship_package

BITS = 64
HASH_SEED = 42

# Prefix lengths used as the partition key: the initial length, then one per split of an oversized partition.
_PREFIX_BITS = (10, 16, 22, 28, 36, 48, 64)
_SHINGLE_BATCH_SIZE = 65_535


def group_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_variants: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, with no false negatives.
    ``component_id`` is the smallest id in the connected component. Each task holds about ``max_variants`` variants
    at a time; this affects the query plan but never the result.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with
    a null id are matched too, but ``component_id`` is null only if every id in the component is null. Ids may be of
    any sortable type. Empty input returns an empty result, and other columns are ignored.
    """
    fingerprints_df = docs.select(
        col(id_column).alias("doc_id"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(
        materialize(fingerprints_df, "fingerprints"), max_distance, max_variants
    )


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the SimHash: the bits set in over half of the word shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _fingerprint(content, shingle_words)
            for content in texts.cast(pa.large_binary()).to_pylist()
        ]

    return map_texts(text, compute_fingerprints, "long")


def group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, max_variants: int = 2_000_000
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id`` and ``fingerprint`` pairs.

    Fingerprints are deduplicated first, so each Hamming ball is generated only once.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("balls are only practical for distances from 0 to 6 bits")
    vertices_df = fingerprints_df.groupBy(col("fingerprint").alias("vertex")).agg(
        F.min("doc_id").alias("id")
    )
    vertices_df = materialize(vertices_df, "distinct-fingerprints")

    def find_edges(partition: pa.Table) -> pa.Table:
        return _find_collision_edges(partition, max_distance)

    ship_package(fingerprints_df.sparkSession)
    variants_df = _partition_variants(
        vertices_df, _ball_radius(max_distance), max_variants
    )
    edges_df = (
        variants_df.groupBy("prefix_bits", "prefix")
        .applyInArrow(find_edges, EDGES_SCHEMA)
        .distinct()
    )
    components_df = connected_components(vertices_df, edges_df).select(
        col("vertex").alias("fingerprint"), "component_id"
    )
    return join_salted(fingerprints_df, components_df, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _ball_radius(max_distance: int) -> int:
    return (max_distance + 1) // 2


@cache
def _generate_flip_masks(low: int, high: int, flips: int) -> np.ndarray:
    """Return all 64-bit masks with exactly ``flips`` bits set, at positions in ``[low, high)``."""
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(low, high), flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _partition_variants(
    vertices_df: DataFrame, radius: int, max_variants: int
) -> DataFrame:
    """Return one row per fingerprint and partition that its Hamming ball overlaps.

    ``spare`` is the number of flips remaining for the bits after the prefix. Partitions that would exceed
    ``max_variants`` are split on longer prefixes, down to a single variant if necessary.
    """
    variants_df = repartition_for_parallelism(vertices_df, "vertex")
    variants_df = variants_df.select(
        "vertex", lit(0).cast("long").alias("flipped"), lit(radius).alias("spare")
    )
    finalized_dfs = []
    for prev_bits, prefix_bits in pairwise((0, *_PREFIX_BITS)):
        masks_by_budget = [
            [
                mask
                for flips in range(flip_budget + 1)
                for mask in _generate_flip_masks(
                    BITS - prefix_bits, BITS - prev_bits, flips
                ).tolist()
            ]
            for flip_budget in range(radius + 1)
        ]
        variants_df = variants_df.withColumn(
            "mask",
            explode(
                nested_literal(masks_by_budget, "array<array<long>>")[col("spare")]
            ),
        )
        flip_mask = col("flipped").bitwiseOR(col("mask"))
        variants_df = variants_df.select(
            "vertex",
            flip_mask.alias("flipped"),
            (radius - bit_count(flip_mask)).alias("spare"),
            lit(prefix_bits).alias("prefix_bits"),
            shiftrightunsigned(
                col("vertex").bitwiseXOR(flip_mask), BITS - prefix_bits
            ).alias("prefix"),
        )
        variant_counts = [
            sum(comb(BITS - prefix_bits, flips) for flips in range(flip_budget + 1))
            for flip_budget in range(radius + 1)
        ]
        partition_sizes_df = variants_df.groupBy("prefix").agg(
            F.sum(lit(variant_counts)[col("spare")]).alias("variants")
        )
        oversized_df = materialize(
            partition_sizes_df.where(col("variants") > max_variants).select("prefix"),
            "crowded-variants",
        )
        if prefix_bits == BITS or oversized_df.isEmpty():
            break
        finalized_dfs.append(variants_df.join(oversized_df, "prefix", "left_anti"))
        variants_df = variants_df.join(oversized_df, "prefix", "left_semi")
    return reduce(DataFrame.unionByName, [*finalized_dfs, variants_df]).drop("flipped")


def _find_collision_edges(partition: pa.Table, max_distance: int) -> pa.Table:
    """Return edges connecting the fingerprints whose Hamming balls intersect in this partition.

    Fingerprints that share a variant are paired only with the one nearest to that variant. If any two are within
    ``max_distance`` via this variant, both are also within that distance of the nearest, so connectivity is preserved.
    """
    fingerprints = partition["vertex"].to_numpy()
    flip_budgets = partition["spare"].to_numpy()
    suffix_bits = BITS - partition["prefix_bits"][0].as_py()
    radius = _ball_radius(max_distance)
    variants, source_fingerprints = [], []
    for unused_flips in range(radius, -1, -1):
        for flips in range(radius - unused_flips + 1):
            selected = fingerprints[flip_budgets == unused_flips + flips]
            masks = _generate_flip_masks(0, suffix_bits, flips)
            variants.append((selected[:, None] ^ masks).ravel())
            source_fingerprints.append(np.repeat(selected, len(masks)))
    # Compare suffixes only: all variants in this partition share a prefix, even if their fingerprints do not.
    variants = np.concatenate(variants) & (1 << suffix_bits) - 1
    source_fingerprints = np.concatenate(source_fingerprints)

    is_collision = pd.Index(variants).duplicated(keep=False)
    collisions = pd.DataFrame(
        {"variant": variants[is_collision], "a": source_fingerprints[is_collision]}
    )
    candidate_pairs = collisions.assign(
        b=collisions.groupby("variant", sort=False)["a"].transform("first")
    )[["a", "b"]].drop_duplicates()
    a = candidate_pairs["a"].to_numpy()
    b = candidate_pairs["b"].to_numpy()
    within_distance = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    return pa.table(
        list(spanning_stars(a[within_distance], b[within_distance])), ["a", "b"]
    )
