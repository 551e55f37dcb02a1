"""Test spherical-cap filters and embedding grouping against brute-force references."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import (
    to_sorted_tuples,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import session_settings
from thumbcast.frames import create_local_df
from thumbcast.llm import embedding_dedup, queries
from thumbcast.llm.cap_filters import CapFilters, design_filters, normalize_rows
from thumbcast.llm.embedding_dedup import group_similar_embeddings


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows, element_type="DOUBLE"):
    return create_local_df(
        spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )


def brute_force_groups(ids, vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    components = reference_component_ids(ids, np.argwhere(adjacency).tolist())
    return to_sorted_tuples(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            components,
            map(int.__eq__, ids, components),
        )
    )


def test_list_decoding_matches_brute_force():
    filters = CapFilters(dimension=10, words=9, height=0.6, codes=2, seed=1)
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(50, 10)))
    expected = set()
    for code in range(filters.codes):
        first, second, third = filters.directions(code).T.reshape(3, 9, 10)
        directions = (first[:, None, None] + second[:, None] + third).reshape(-1, 10)
        expected |= {
            (row, code * 9**3 + index)
            for row, index in np.argwhere(vectors @ directions.T >= 0.6).tolist()
        }
    assert (
        expected
        and set(zip(*(array.tolist() for array in filters.decode(vectors)))) == expected
    )


@pytest.mark.parametrize(
    ("dimension", "n_vectors"),
    [(2, 10), (3, 10), (16, 10), (64, 10), (64, 10**8), (200, 10)],
)
def test_pairs_at_threshold_share_a_filter_in_any_dimension(dimension, n_vectors):
    rng = np.random.default_rng(5)
    filters = design_filters(dimension, n_vectors, 0.95, 0.9999, seed=42)
    vectors = normalize_rows(rng.normal(size=(1000, dimension)))

    def compute_collision_rate(others):
        matches = [
            set(zip(*(array.tolist() for array in filters.decode(side))))
            for side in (vectors, others)
        ]
        return len({row for row, _ in matches[0] & matches[1]}) / len(vectors)

    assert compute_collision_rate(make_vectors_at_cosine(vectors, 0.95, rng)) >= 0.995
    assert (
        dimension < 64
        or compute_collision_rate(normalize_rows(rng.normal(size=vectors.shape)))
        <= 0.002
    )


def test_recall_holds_for_axis_aligned_vectors():
    filters = design_filters(64, 10, 0.95, 0.9999, seed=42)
    axes = np.eye(64)
    first, second = np.nonzero(axes == 0)
    sides = axes[first], 0.95 * axes[first] + math.sqrt(1 - 0.95**2) * axes[second]
    matches = [
        set(zip(*(array.tolist() for array in filters.decode(side)))) for side in sides
    ]
    assert len({row for row, _ in matches[0] & matches[1]}) >= 0.999 * len(first)


def test_decoding_high_dimensional_vectors_at_scale_uses_bounded_memory():
    filters = CapFilters(dimension=768, words=1170, height=0.2135, codes=80, seed=7)
    vectors = normalize_rows(
        np.random.default_rng(0).normal(size=(embedding_dedup._DECODE_ROWS, 768))
    )
    tracemalloc.start()
    rows, _ = filters.decode(vectors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(np.unique(rows)) == len(vectors) and peak_bytes < 100 << 20


@pytest.mark.parametrize("tile_rows", [1024, 16], ids=["whole filters", "tiled"])
def test_synthetic_pairs_chains_and_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(120, 64)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = make_vectors_at_cosine(np.repeat(base[1:2], 60, axis=0), 0.975, rng)
    near = make_vectors_at_cosine(base[2:50], 0.9501, rng)
    far = make_vectors_at_cosine(base[50:100], 0.9499, rng)
    vectors = np.vstack(
        [base, *chain[1:], cluster, 7 * near, far, np.repeat(cluster[:2], 40, axis=0)]
    )
    ids = rng.permutation(len(vectors)).tolist()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        result = group_similar_embeddings(
            embeddings(spark, zip(ids, vectors.tolist())), tile_rows=tile_rows
        ).collect()
    assert to_sorted_tuples(result) == brute_force_groups(ids, vectors)


def test_near_duplicate_cluster_is_not_shuffled_to_every_matching_filter(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    tile_dfs = []
    make_tiles = embedding_dedup._tiles
    cluster = make_vectors_at_cosine(
        np.repeat(normalize_rows(rng.normal(size=(1, 64))), 1000, axis=0), 0.995, rng
    )
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(make_tiles(*args)) or tile_dfs[-1],
    )
    result = group_similar_embeddings(
        embeddings(spark, enumerate(cluster.tolist())), tile_rows=250
    ).collect()
    assert to_sorted_tuples(result) == brute_force_groups(list(range(1000)), cluster)
    assert tile_dfs[0].count() <= 4 * len(cluster)


@pytest.mark.parametrize("element", ["FLOAT", "DOUBLE"])
def test_invalid_vectors_are_singletons_and_duplicates_are_grouped(spark, element):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e30, 1e28]),
        (None, [1e-30, -0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *valid_rows,
        (30, [2.0]),
        (31, [5.0]),
        (32, [-2.0]),
    ]
    result_df = group_similar_embeddings(
        with_conflicting_columns(embeddings(spark, rows, element))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 32)]
    grouped = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        [*singletons, *grouped, (30, 1, 30, True), (31, 1, 30, False)]
    )


def test_groups_full_table_and_handles_empty_input(spark, data):
    table = pd.read_parquet(f"{data}/embeddings.parquet")
    expected = brute_force_groups(table.vec_id.tolist(), np.stack(table.embedding))
    assert (
        to_sorted_tuples(queries.embedding_duplicates(spark, data).collect())
        == expected
    )
    assert group_similar_embeddings(embeddings(spark, [])).isEmpty()


def test_rejects_threshold_that_requires_all_pairs_comparison():
    with pytest.raises(ValueError, match="from chance"):
        design_filters(64, 1_000, 0.05, 0.9999, seed=0)
