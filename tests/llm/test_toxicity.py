"""Tests for toxicity scoring: k-NN search against brute force, and held-out accuracy. The insults are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
)
from thumbcast.frames import SMALL_TABLE_ROWS, create_local_df
from thumbcast.llm import queries
from thumbcast.llm.block_max import BlockMaxIndex
from thumbcast.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity

INSULTS = ("zrog", "blarx", "snerk", "grimph")


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, toxic INT")


def random_unit_vectors(rng, count, n_terms):
    dense = rng.integers(1, 4, (count, n_terms)) * (rng.random((count, n_terms)) < 0.04)
    dense[np.arange(count), rng.integers(n_terms, size=count)] = 9
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def planted(spark):
    """Return document and label tables with two insults injected into every fifth document."""
    rng = random.Random(0)
    texts = [
        " ".join([prose(doc_id, 60), *rng.sample(INSULTS, 2 * (doc_id % 5 == 0))])
        for doc_id in range(400)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return {
        "documents": documents(spark, enumerate(texts)),
        "labels": labels(spark, label_rows),
    }


def test_index_prunes_blocks_and_returns_exact_neighbours(monkeypatch):
    examples, query_vectors = (
        random_unit_vectors(np.random.default_rng(seed), count, 40)
        for seed, count in ((0, 2000), (1, 100))
    )
    rows, terms = np.nonzero(examples)
    index = BlockMaxIndex(np.bincount(rows), terms, examples[rows, terms], 40, block=16)
    captured = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: captured.append(original_score(*args)) or captured[-1],
    )
    for query in query_vectors:
        dot_products = (examples @ query).round(12)
        neighbours, cosines = index.search(np.flatnonzero(query), query[query > 0], 7)
        assert list(neighbours) == list(np.argsort(-dot_products, kind="stable")[:7])
        assert list(cosines) == pytest.approx(list(dot_products[neighbours]))
    assert sum(len(scored) for scored, _ in captured) < 0.4 * np.count_nonzero(
        examples @ query_vectors.T
    )


@pytest.mark.parametrize(
    "shard_postings",
    [ToxicitySettings.shard_postings, 40],
    ids=["default", "many shards"],
)
def test_default_settings_match_brute_force_knn_over_selected_terms(
    spark, shard_postings
):
    rng = random.Random(1)
    insults = [*INSULTS, "vex", "呆" * 200]
    texts = [
        " ".join([prose(n, 40), *rng.choices(insults, k=n % 7 * (n % 4 == 0))])
        for n in range(600)
    ]
    toxic = [doc_id % 4 == 0 and doc_id % 100 > 0 for doc_id in range(500)]
    docs = documents(spark, enumerate(texts))
    labels_df = labels(spark, enumerate(map(int, toxic)))
    model = fit_toxicity(
        docs, labels_df, ToxicitySettings(shard_postings=shard_postings)
    )
    assert {row.term % 2**64 for row in model.terms.collect()} == {
        xxh64_intdigest(word, 42) for word in insults
    }
    assert (model.index.n_shards > 4) == (shard_postings == 40)

    counts = np.array(
        [[len(re.findall(rf"\b{word}\b", text)) for word in insults] for text in texts]
    )
    vectors = np.where(counts, 1 + np.log(np.maximum(counts, 1)), 0) * (
        1 + np.log(601 / (1 + (counts > 0).sum(0)))
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in score_toxicity(docs, model).collect():
        cosines = (vectors[:500] @ vectors[row.doc_id]).round(12)
        nearest = [
            doc_id
            for doc_id in np.argsort(-cosines, kind="stable")[:15]
            if cosines[doc_id]
        ]
        assert [(neighbour.doc_id, neighbour.label) for neighbour in row.evidence] == [
            (n, toxic[n]) for n in nearest
        ]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            list(cosines[nearest])
        )


def test_rows_collected_to_driver_are_bounded_for_long_examples(spark, monkeypatch):
    texts = [
        (doc_id, " ".join(f"w{doc_id}x{position}" for position in range(80_000)))
        for doc_id in range(4)
    ]
    docs, collected = documents(spark, texts), []
    to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    settings = ToxicitySettings(min_evidence=0, min_lift=0, shard_postings=100_000)
    model = fit_toxicity(
        docs, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(4)]), settings
    )
    assert (
        model.terms.count() == 320_000
        and max(map(len, collected)) <= SMALL_TABLE_ROWS + 1
    )
    (row,) = score_toxicity(documents(spark, [(9, "w3x79999")]), model).collect()
    assert [neighbour.doc_id for neighbour in row.evidence] == [3]


def test_evidence_matches_brute_force_tf_idf_knn_over_all_training_terms(spark):
    texts = [prose(doc_id, 25) for doc_id in range(80)]
    docs = documents(spark, enumerate(texts))
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(50)])
    model = fit_toxicity(
        docs, labels_df, ToxicitySettings(neighbours=3, min_evidence=0, min_lift=0)
    )

    counts = [Counter(text.split()) for text in texts]
    doc_frequencies = Counter(word for count in counts for word in count)
    idf = {
        word: 1 + math.log(81 / (1 + doc_frequencies[word]))
        for count in counts[:50]
        for word in count
    }
    vectors = np.array(
        [
            [count[w] and (1 + math.log(count[w])) * idf[w] for w in idf]
            for count in counts
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in score_toxicity(docs, model).collect():
        cosines = vectors[:50] @ vectors[row.doc_id]
        nearest = np.argsort(-cosines)[:3]
        assert [(neighbour.doc_id, neighbour.label) for neighbour in row.evidence] == [
            (n, n % 2) for n in nearest
        ]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            list(cosines[nearest])
        )
        assert row.vote == pytest.approx(
            cosines[nearest] ** 2 @ (nearest % 2) / (1 + sum(cosines[nearest] ** 2))
        )


def test_detects_injected_insults_without_leaking_held_out_labels(spark, planted):
    scores = queries.toxicity_scores(spark, planted)
    assert scores.where("predicted != int(doc_id % 5 = 0)").isEmpty()
    flipped = (
        planted["labels"]
        .join(scores, "doc_id")
        .selectExpr("doc_id", "if(held_out, 1 - toxic, toxic) AS toxic")
    )
    rescored = queries.toxicity_scores(
        spark, {**planted, "labels": labels(spark, flipped.collect())}
    )
    assert to_sorted_tuples(rescored.collect()) == to_sorted_tuples(scores.collect())


def test_score_depends_only_on_full_document_text(spark, planted):
    model = fit_toxicity(*planted.values(), ToxicitySettings(max_examples=300))
    docs = documents(
        spark,
        [
            (1, f"{LONG_TEXT} Zrog, blarx!"),
            (2, "zrog blarx"),
            (3, LONG_TEXT),
            (4, None),
            (5, ""),
        ],
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert scores[1] == scores[2] > 0.9 and scores[3] == scores[4] == scores[5] < 0.1
    assert model.index.n_examples < 80


def test_scores_every_document_with_edge_case_texts_and_labels(
    spark, odd_docs, no_docs
):
    rows = [(1, 1), (1, 0), (2, 0), (3, 1), (6, None), (7, 5), (None, 1), (99, 1)]
    edge_case_labels = with_conflicting_columns(labels(spark, rows))
    for labels_df in (edge_case_labels, labels(spark, [])):
        scores = queries.toxicity_scores(
            spark, {"documents": odd_docs, "labels": labels_df}
        ).collect()
        assert Counter(row.doc_id for row in scores) == Counter(
            row[0] for row in EDGE_CASE_DOCUMENTS
        )
        assert all(0 <= row.score <= 1 and row.held_out is not None for row in scores)
    assert queries.toxicity_scores(
        spark, {"documents": no_docs, "labels": edge_case_labels}
    ).isEmpty()


def test_held_out_scores_are_accurate_and_calibrated(spark, large_data):
    scores = (
        queries.toxicity_scores(spark, large_data)
        .where(col("held_out"))
        .drop("evidence")
        .toPandas()
    )
    labelled = scores.merge(
        pd.read_parquet(f"{large_data}/labels.parquet"), on="doc_id"
    )
    assert (
        labelled.toxic[labelled.predicted == 1].mean() > 0.95
        and labelled.predicted[labelled.toxic == 1].mean() > 0.85
    )
    assert labelled.score.mean() == pytest.approx(labelled.toxic.mean(), abs=0.02)
