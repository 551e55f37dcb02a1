"""Tests for SimHash grouping and connected components against a brute-force reference."""

import random
from itertools import combinations

import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    prose,
    reference_component_ids,
    split_words,
)
from tests.support import session_settings
from thumbcast.frames import create_local_df
from thumbcast.llm import queries
from thumbcast.llm.graph import connected_components
from thumbcast.llm.simhash import group_fingerprints, group_by_simhash

TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def plain_fingerprint(text):
    words = split_words((text or "").translate(TO_LOWER))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bits = "".join(
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * bits[bit_index::64].count("1") > len(shingles)))
            for bit_index in range(64)
        ),
        2,
    )


def reference_components(ids, fingerprints, max_distance=4):
    pairs = combinations(range(len(ids)), 2)
    return reference_component_ids(
        ids,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def reference_result(ids, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    return to_sorted_tuples(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            reference_components(ids, fingerprints),
        )
    )


def test_full_table_matches_brute_force(spark, data):
    docs = pd.read_parquet(f"{data}/documents.parquet")
    result = queries.simhash_duplicates(spark, data).collect()
    assert to_sorted_tuples(result) == reference_result(docs.doc_id.tolist(), docs.text)
    assert any(row.doc_id != row.component_id for row in result)


def test_edge_case_documents_match_brute_force(spark, odd_docs, no_docs):
    ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS)
    result = queries.simhash_duplicates(spark, {"documents": odd_docs})
    assert to_sorted_tuples(result.collect()) == reference_result(ids, texts)
    assert queries.simhash_duplicates(spark, {"documents": no_docs}).isEmpty()


@pytest.mark.parametrize(
    ("max_distance", "max_variants"),
    [(4, 2_000_000), (4, 9_000), (3, 2_000_000), (0, 100)],
)
def test_grouping_is_exact_regardless_of_variant_partitioning(
    spark, max_distance, max_variants
):
    rng = random.Random(max_distance)
    fingerprints = []
    for n_mutations in [1] * 150 + [25] * 4:
        fingerprints.append(rng.getrandbits(64))
        for _ in range(n_mutations):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
            )
    ids = rng.sample(range(10_000), len(fingerprints))
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    df = create_local_df(spark, zip(ids, signed), "doc_id BIGINT, fingerprint BIGINT")
    expected = zip(ids, signed, reference_components(ids, fingerprints, max_distance))
    assert to_sorted_tuples(
        group_fingerprints(df, max_distance, max_variants).collect()
    ) == to_sorted_tuples(expected)


def test_groups_exact_and_near_duplicates_with_original(spark):
    original = prose("original", 3000)
    duplicates = [(doc_id, original) for doc_id in range(10, 210)]
    near_duplicates = [
        (doc_id, f"{original} edit{doc_id}") for doc_id in range(300, 320)
    ]
    unrelated = [(doc_id, prose(doc_id)) for doc_id in range(5)]
    groups = group_by_simhash(
        documents(spark, [*duplicates, *near_duplicates, *unrelated])
    )
    assert dict(groups.groupBy("component_id").count().collect()) == {
        10: 220,
        **dict.fromkeys(range(5), 1),
    }


def test_connected_components_handles_path_and_star_graphs_across_partitions(spark):
    order = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(order[:300], order[1:300]),
        *((order[300], leaf) for leaf in order[301:550]),
        (order[599],) * 2,
    ]
    vertices = spark.range(600).selectExpr("id AS vertex", "1000 - id AS id")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        result = connected_components(
            vertices, create_local_df(spark, edges, "a BIGINT, b BIGINT").repartition(8)
        )
        actual = [row.component_id for row in result.orderBy("vertex").collect()]
    assert actual == reference_component_ids(
        [1000 - vertex for vertex in range(600)], edges
    )
