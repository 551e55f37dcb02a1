"""Test hard negative mining against brute force, plus Hilbert curve locality and zone map pruning."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from thumbcast.frames import create_local_df
from thumbcast.llm import queries
from thumbcast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from thumbcast.llm.hilbert import hilbert_keys
from thumbcast.llm.zone_blocks import CandidateBlocks, WindowSearch

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def brute_force_triplets(rows, anchor_step=100):
    valid_rows = [
        (vec_id, label, [math.floor(256 * value) for value in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and abs(value) < 1e9 for value in vector)
    ]
    triplets = []
    for anchor, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % anchor_step == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, positive, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[0] <= 90 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, row[1], pos_score, row[0])
                for rank, row in enumerate(negatives[:10], start=1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_query_matches_brute_force(spark, large_data):
    expected = brute_force_triplets(
        spark.read.parquet(f"{large_data}/embeddings.parquet").collect()
    )
    assert (
        sorted(queries.build_hard_negatives(spark, large_data).collect()) == expected
        and len(expected) == 1000
    )


def test_edge_cases_ties_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i - 50, (rng.integers(-3, 4, 3) / 4).tolist(), i % 4) for i in range(300)]
    rows += [(1000 + i, [0.5, 0.25, 0.0], i % 3) for i in range(150)]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [0.5],
        [0.5] * 5,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [3e38],
        [2e6, 1.0],
        [1e6, 2e6],
    ]
    rows += [(2000 + 10 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        (3001, [7e5, 3.0], 2),
        (None, [1.0], 1),
        (4000, [1.0], None),
        (4010, [1.0], 9),
        rows[50],
        rows[51],
    ]
    df = create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    config = MiningConfig(block_rows=16, batch_windows=64)
    triplets_df = mine_hard_negatives(
        with_conflicting_columns(df), col("vec_id") % 10 == 0, config
    )
    assert sorted(triplets_df.collect()) == brute_force_triplets(df.collect(), 10)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0], 0)], [(0, None, 0)]],
    ids=["empty", "no anchor", "no vector"],
)
def test_returns_no_triplets_without_anchors(spark, rows):
    assert queries.build_hard_negatives(
        spark, {"embeddings": create_local_df(spark, rows, EMBEDDINGS_SCHEMA)}
    ).isEmpty()


def test_zone_maps_prune_most_blocks_for_low_dimensional_vectors(spark):
    vectors = np.random.default_rng(1).integers(-999, 999, (20_000, 3))
    rows = [(i, i % 2, vector) for i, vector in enumerate(vectors.tolist())]
    blocks = CandidateBlocks.write(
        create_local_df(spark, rows, "id BIGINT, label BIGINT, vector ARRAY<INT>"), 50
    )
    window = {
        "id": [-1],
        "label": [0],
        "vector": [[700, -200, 300]],
        "low": [300_000],
        "high": [800_000],
    }
    search = WindowSearch(pa.table(window), 3, 10, same_label=False)
    for path in blocks.paths:
        search.search_file(path)
    scores = vectors[1::2] @ window["vector"][0]
    assert (
        list(search.scores[0]) == sorted(scores[scores <= 800_000], reverse=True)[:10]
    )
    assert (
        search.blocks_read
        < 100
        < 400
        <= sum(pq.read_metadata(path).num_row_groups for path in blocks.paths)
    )
