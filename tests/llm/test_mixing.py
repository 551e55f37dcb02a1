"""Test source mixing: hand-computed targets, exact quotas, and the distribution produced by the splitting tree."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from thumbcast.frames import create_local_df
from thumbcast.llm import queries
from thumbcast.llm.mixing import (
    compute_capped_targets,
    assign_blocks_to_shards,
    draw_hypergeometric,
    mix_sources,
    compute_source_sizes,
)

TARGETS = {"hot": 9_000.4, "small": 5_000, None: 700, "absent": 50}


def make_docs_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, source STRING, size BIGINT")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["small"] * 70 + [None] * 60 + ["unwanted"] * 5
    return make_docs_df(
        spark,
        [(doc_id, source, rng.randint(1, 60)) for doc_id, source in enumerate(sources)],
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 150, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        None: 0,
    }
    assert compute_capped_targets(sizes, weights, 110, 2) == pytest.approx(
        {"a": 20, "b": 60, "c": 30, None: 0}
    )
    assert compute_capped_targets(sizes, {"a": 1}, 300, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        None: 0,
    }


def test_assigns_each_block_once_with_hypergeometric_counts(spark):
    quotas, n_shards = [9_000, 4_000, 0, 2_001], 300
    blocks = assign_blocks_to_shards(spark, quotas, n_shards, seed=1).toPandas()
    expected_slots = [
        (source, slot) for source, quota in enumerate(quotas) for slot in range(quota)
    ]
    assert sorted(zip(blocks.source_index, blocks.slot)) == expected_slots
    assert Counter(blocks.groupby("shard").size()) == {50: 299, 51: 1}
    first_source_counts = blocks[blocks.source_index == 0].groupby("shard").size()
    assert first_source_counts.var() == pytest.approx(50 * 0.6 * 0.4, rel=0.25)


def test_sources_meet_exact_targets_and_complete_epochs_in_order(corpus):
    options = {"block_size": 40, "shard_blocks": 20, "whole_documents": False}
    mixed_df = mix_sources(corpus, TARGETS, **options)
    assert dict(mixed_df.groupBy("source").sum("taken").collect()) == {
        "hot": 9_000,
        "small": 5_000,
        None: 700,
    }
    samples = mixed_df.toPandas()
    assert not samples.duplicated(["doc_id", "epoch"]).any()
    assert set(samples[samples.source == "small"].groupby("doc_id").size()) == {2, 3}
    assert samples[samples.source == "small"].doc_id.nunique() == 70 and set(
        samples[samples.source == "hot"].epoch
    ) == {0}

    for _, shard in samples.groupby("shard"):
        assert sorted(shard.position) == list(range(len(shard)))
        assert shard.source.nunique() == 2 and 500 < shard.taken.sum() < 1100
    rerun_df = mix_sources(corpus.repartition(5), TARGETS, **options)
    assert to_sorted_tuples(rerun_df.collect()) == to_sorted_tuples(mixed_df.collect())


def test_whole_document_sampling_is_within_half_a_document_of_target(corpus):
    first_df, second_df = (
        mix_sources(corpus, TARGETS, seed=seed).join(corpus.drop("source"), "doc_id")
        for seed in (1, 2)
    )
    assert first_df.where("taken != size").isEmpty()
    assert all(
        abs(taken - TARGETS[source]) <= 31
        for source, taken in first_df.groupBy("source").sum("taken").collect()
    )
    assert not first_df.select("doc_id").subtract(second_df.select("doc_id")).isEmpty()


def test_skips_null_and_non_positive_sizes_and_samples_each_duplicate(spark):
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (3, "a", -5),
        (4, "a", 6),
        (4, "a", 6),
        (None, "a", 3),
        (5, "b", 0),
    ]
    df = with_conflicting_columns(make_docs_df(spark, rows))
    assert compute_source_sizes(df) == {"a": 15, "b": 0}
    samples = mix_sources(df, {"a": 15, "b": 4}).select("doc_id", "taken").collect()
    assert to_sorted_tuples(samples) == to_sorted_tuples([(4, 6), (4, 6), (None, 3)])


def test_standard_mix_meets_targets_on_full_table(spark, data):
    mix = queries.source_mix(spark, data).toPandas()
    sources = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert mix.doc_id.is_unique and mix.taken.between(0, 2 * mix["size"]).all()
    assert (
        sources["size"].equals(sources.source_size)
        and (sources.taken - sources.target).abs().max() <= 0.5
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    target_per_weight = sources.target / ([5, 2, 1] * len(sources))[: len(sources)]
    below_cap = sources.target < 2 * sources.source_size
    assert list(target_per_weight[below_cap]) == pytest.approx(
        [target_per_weight.max()] * below_cap.sum()
    )


def test_standard_mix_handles_edge_case_documents(spark, odd_docs, no_docs):
    mix = queries.source_mix(spark, {"documents": odd_docs}).collect()
    expected = {
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source in EDGE_CASE_DOCUMENTS
    }
    assert to_sorted_tuples(
        (row.doc_id, row.source, row.size) for row in mix
    ) == to_sorted_tuples(expected)
    for source, target in {(row.source, row.target) for row in mix}:
        assert sum(row.taken for row in mix if row.source == source) == round(target)
    assert queries.source_mix(spark, {"documents": no_docs}).isEmpty()


def test_hypergeometric_samples_match_exact_distribution():
    rng = np.random.default_rng(0)
    items = [0] * 5 + [1] * 3 + [3] * 2
    subset_counts = Counter(
        tuple(np.bincount(subset, minlength=4)) for subset in combinations(items, 4)
    )
    sample_counts = Counter(
        tuple(draw_hypergeometric(rng, np.bincount(items), 4)) for _ in range(20_000)
    )
    assert {
        outcome: count / 20_000 for outcome, count in sample_counts.items()
    } == pytest.approx(
        {outcome: count / math.comb(10, 4) for outcome, count in subset_counts.items()},
        abs=0.01,
    )


@pytest.mark.parametrize("total", [10**4, 8 * 10**8, 10**9, 10**13])
def test_hypergeometric_moments_hold_below_and_above_one_billion_blocks(total):
    rng = np.random.default_rng(0)
    quotas = np.array([1, 3, 6]) * (total // 10)
    samples = np.array(
        [draw_hypergeometric(rng, quotas, total // 2) for _ in range(2_000)]
    )
    z_scores = (samples - quotas / 2) / np.sqrt(quotas * (1 - quotas / total) / 4)
    assert (samples.sum(axis=1) == total // 2).all()
    assert z_scores.mean(axis=0) == pytest.approx(0, abs=0.1) and z_scores.std(
        axis=0
    ) == pytest.approx(1, abs=0.06)


def test_sampling_matches_sequential_scan_of_each_shuffled_source(corpus):
    ranked = corpus.selectExpr("*", "explode(sequence(0, 9)) AS epoch")
    ranked, expected = (
        ranked.selectExpr("*", "xxhash64(42, epoch, doc_id, size) AS rank").collect(),
        [],
    )
    for source, target in TARGETS.items():
        rows, remaining = [row for row in ranked if row.source == source], round(target)
        for row in sorted(
            rows,
            key=lambda row: (
                row.epoch,
                row.rank % math.isqrt(len(rows) // 10),
                row.rank,
            ),
        ):
            if remaining > 0:
                expected.append(
                    (row.doc_id, source, row.epoch, min(row.size, remaining))
                )
            remaining -= row.size
    mixed_df = mix_sources(
        corpus, TARGETS, block_size=100, shard_blocks=8, whole_documents=False
    )
    assert to_sorted_tuples(
        mixed_df.drop("shard", "position").collect()
    ) == to_sorted_tuples(expected)
