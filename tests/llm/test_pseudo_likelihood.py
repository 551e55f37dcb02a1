"""Tests for the masked token model: normalization, gradients, and held-out scores on a synthetic grammar."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose
from thumbcast.llm import queries
from thumbcast.llm.open_vocabulary import OpenVocabulary
from thumbcast.llm.pseudo_likelihood import (
    LanguageModel,
    TrainingConfig,
    fit_and_score,
    score_documents,
    word_counts,
)
from thumbcast.llm.tables import read_table
from thumbcast.llm.window_network import NetworkShape, WindowNetwork, build_token_stream

TINY_SHAPE = NetworkShape(radius=2, embedding=4, hidden=5, radices=(4, 3, 2))
TRAINING = TrainingConfig(steps=2, batch=64)


def make_random_network(perturbation=0):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 50, TINY_SHAPE.n_ids)
    weights = rng.normal(0, 0.5, len(TINY_SHAPE.initial_weights(0)))
    return WindowNetwork(TINY_SHAPE, counts, weights + perturbation)


def make_paired_text(seed, n_pairs=100):
    """Generate random word pairs in which each word uniquely determines the other."""
    return " ".join(
        f"open{pair_id} close{pair_id}"
        for pair_id in random.Random(seed).choices(range(7), k=n_pairs)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(doc_id, make_paired_text(doc_id)) for doc_id in range(200)]
    )


@pytest.fixture(scope="module")
def model(corpus, tokenizer):
    return fit_and_score(corpus, tokenizer, TRAINING)[0]


def reference_encode(vocabulary, words, tokenize):
    by_word = dict(zip(vocabulary.words.to_pylist(), zip(vocabulary.word_ids)))
    return [
        int(token)
        for word in words
        for token in by_word.get(word) or vocabulary.piece_ids[tokenize(f" {word}")]
    ]


def reference_log_probability(model, context_ids, token):
    """Compute one token's log probability with a naive forward pass, using exact exponentials and uncached priors."""
    parts = np.split(
        model.weights.astype(float),
        np.cumsum([math.prod(layer) for layer in model.shape.layers])[:-1],
    )
    embeddings, hidden_weights, bias, output_weights = map(
        np.reshape, parts, model.shape.layers
    )
    hidden = np.maximum(
        hidden_weights @ embeddings[context_ids].ravel() + bias[:, 0], 0
    )
    ids = np.arange(model.shape.n_ids)
    stride = 1
    total = 0.0
    for logits in np.split(
        output_weights @ np.append(hidden, 1), np.cumsum(model.shape.radices)[:-1]
    ):
        digits = ids // stride % len(logits)
        target = token // stride % len(logits)
        odds = np.exp(logits) * np.bincount(digits, model.counts[ids] + 1e-3)
        ids = ids[digits == target]
        stride = stride * len(logits)
        total = total + math.log(odds[target] / odds.sum())
    return total


def test_token_probabilities_sum_to_one():
    ids = np.array([[3, 9, token, 20, 1] for token in range(TINY_SHAPE.n_ids)])
    stream, positions = build_token_stream(
        np.full(len(ids), 5), ids.ravel(), TINY_SHAPE.radius
    )
    assert np.exp(
        make_random_network().log_probabilities(stream, positions[2::5])
    ).sum() == pytest.approx(1, abs=1e-5)


def test_untrained_network_matches_unigram_model():
    counts = np.arange(1, TINY_SHAPE.n_ids + 1)
    inputs = build_token_stream(
        np.array([TINY_SHAPE.n_ids]), np.arange(TINY_SHAPE.n_ids), TINY_SHAPE.radius
    )
    probs = np.exp(
        WindowNetwork(
            TINY_SHAPE, counts, TINY_SHAPE.initial_weights(0)
        ).log_probabilities(*inputs)
    )
    assert probs == pytest.approx(counts / counts.sum(), rel=2e-3)


def test_scores_and_gradients_are_finite_with_large_weights():
    inputs = build_token_stream(
        np.array([TINY_SHAPE.n_ids]), np.arange(TINY_SHAPE.n_ids), TINY_SHAPE.radius
    )
    network = make_random_network()
    network.weights *= 100
    assert all(
        np.isfinite(values).all()
        for values in (network.log_probabilities(*inputs), *network.gradients(*inputs))
    )


def test_gradients_match_finite_differences():
    inputs = build_token_stream(
        np.array([4, 3]), np.array([5, 23, 5, 1, 7, 8, 12]), TINY_SHAPE.radius
    )
    network = make_random_network()
    context_ids, context_grads, dense_grads = network.gradients(*inputs)
    embedding_grads = np.zeros(TINY_SHAPE.layers[0])
    np.add.at(embedding_grads, context_ids, context_grads)

    def loss(perturbation):
        return -make_random_network(perturbation).log_probabilities(*inputs).sum()

    numerical_grads = [
        (loss(step) - loss(-step)) / 2e-3
        for step in np.eye(len(network.weights)) * 1e-3
    ]
    assert list(np.r_[embedding_grads.ravel(), dense_grads]) == pytest.approx(
        numerical_grads, abs=0.01
    )


def test_softmax_weights_do_not_drift_towards_underflow_in_long_training():
    ids = np.random.default_rng(0).zipf(1.3, 100_000) % TINY_SHAPE.n_ids
    network = WindowNetwork(TINY_SHAPE, np.bincount(ids), TINY_SHAPE.initial_weights(0))
    network.train(
        *build_token_stream(np.array([len(ids)]), ids, TINY_SHAPE.radius),
        batch=32,
        rate=0.01,
    )
    output_weights = network.weights[-math.prod(TINY_SHAPE.layers[-1]) :].reshape(
        TINY_SHAPE.layers[-1]
    )
    for softmax_weights in np.split(output_weights, np.cumsum(TINY_SHAPE.radices)[:-1]):
        assert np.abs(softmax_weights.mean(axis=0)).max() < 0.05


def test_long_training_outperforms_unigram_model_with_bounded_weights():
    shape = NetworkShape(radices=(16, 8))
    ids = np.random.default_rng(0).zipf(1.3, 600_000) % shape.n_ids
    ids[1::2] = ids[::2] % 5
    inputs = build_token_stream(np.array([len(ids)]), ids, shape.radius)
    network = WindowNetwork(shape, np.bincount(ids), shape.initial_weights(0))
    baseline = network.log_probabilities(*inputs).mean()
    network.train(*inputs, batch=128, rate=0.02)
    assert (
        network.log_probabilities(*inputs).mean() > baseline
        and np.abs(network.weights).max() < 50
    )


def test_predicts_held_out_words_from_bidirectional_context(spark, model):
    words = make_paired_text("held out").split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        "never seen before",
    ]
    fluent, shuffled, unknown = (
        score_documents(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    # A unidirectional model could not predict half of the words, so its perplexity would be at least 7 ** 0.5.
    assert (
        fluent.perplexity < 1.2
        and shuffled.perplexity > 14
        and unknown.perplexity > 1000
    )
    assert math.exp(-fluent.unigram_log_likelihood / fluent.n_tokens) == pytest.approx(
        14, rel=0.02
    )


def test_score_is_sum_of_masked_token_log_probabilities(
    spark, model, tokenizer, plain_ids, output
):
    model.save(spark, output)
    docs = documents(spark, [(1, "Open3, close3 oddlyspelt open1.")])
    (row,) = score_documents(
        docs, LanguageModel.load(spark, output, tokenizer)
    ).collect()
    ids = reference_encode(
        model.vocabulary, ["open3", "close3", "oddlyspelt", "open1"], plain_ids
    )
    windows = np.lib.stride_tricks.sliding_window_view([0, 0, *ids, 0, 0], 5)
    log_probs = [
        reference_log_probability(model, np.delete(window, 2), window[2])
        for window in windows
    ]
    assert (row.n_words, row.n_tokens) == (4, len(ids)) and len(ids) > 4
    assert row.log_likelihood == pytest.approx(sum(log_probs), rel=1e-3)
    unigram_probs = (model.counts + 1e-3) / (model.counts + 1e-3).sum()
    assert row.unigram_log_likelihood == pytest.approx(np.log(unigram_probs[ids]).sum())
    with pytest.raises(ValueError, match="was trained with"):
        LanguageModel.load(spark, output, replace(tokenizer, definition="{}"))


def test_rare_words_are_encoded_as_subwords_and_fully_counted(
    spark, tokenizer, plain_ids
):
    texts = [*(prose(i, 30 + i) for i in range(40)), "长句" * 50 + " " + "x" * 500]
    counts = Counter(" ".join(texts).split())
    docs = documents(spark, [(None, text) for text in texts])
    fitted, scores = fit_and_score(
        docs, tokenizer, TrainingConfig(NetworkShape(radices=(120, 419)), steps=1)
    )
    assert (
        dict(word_counts(docs).collect()) == counts
        and len(counts) > 10 * len(fitted.vocabulary.words) > 0
    )

    expected_ids = [
        reference_encode(fitted.vocabulary, text.split(), plain_ids) for text in texts
    ]
    encoded = fitted.vocabulary.encode(pa.array(texts)).field("ids").to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == expected_ids
    assert len(
        {
            tuple(reference_encode(fitted.vocabulary, [word], plain_ids))
            for word in counts
        }
    ) == len(counts)
    assert (
        fitted.counts
        == np.bincount(np.concatenate(expected_ids), minlength=fitted.shape.n_ids)
    ).all()
    assert sorted(row.n_tokens for row in scores.collect()) == sorted(
        map(len, expected_ids)
    )


def test_rejects_network_too_small_for_subword_vocabulary(corpus, tokenizer):
    with pytest.raises(ValueError, match="cannot hold"):
        OpenVocabulary.of(word_counts(corpus), tokenizer, TINY_SHAPE)


def test_model_counts_every_word_and_is_independent_of_partitioning(
    corpus, model, tokenizer
):
    assert model.counts.sum() == 200 * 200
    assert (
        np.abs(
            fit_and_score(corpus.repartition(5), tokenizer, TRAINING)[0].weights
            - model.weights
        ).max()
        < 1e-5
    )


def test_scores_every_edge_case_document(spark, odd_docs, no_docs):
    scores = queries.language_model_scores(spark, {"documents": odd_docs}).collect()
    by_id = {row.doc_id: row for row in scores}
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and by_id[6].n_tokens == 150_000
    assert all(by_id[doc_id][1:] == (0, 0, 0, 0, None, None) for doc_id in (3, 4, 5))
    assert by_id[1].log_likelihood == pytest.approx(by_id[7].log_likelihood)
    assert all(1 < row.perplexity < math.inf for row in scores if row.n_tokens)
    assert queries.language_model_scores(spark, {"documents": no_docs}).isEmpty()


def test_outperforms_unigram_model_and_ranks_held_out_text_above_shuffled_text(
    spark, data, tokenizer
):
    docs = read_table(spark, data)
    fitted, _ = fit_and_score(docs.where("crc32(text) % 5 != 0"), tokenizer)
    held_out = docs.where("crc32(text) % 5 = 0")
    scores = (
        score_documents(held_out, fitted).toPandas().set_index("doc_id").sort_index()
    )
    assert (
        scores.log_likelihood - scores.unigram_log_likelihood
    ).sum() > 0.1 * scores.n_tokens.sum()

    words_by_id = {row.doc_id: row.text.split() for row in held_out.collect()}
    shuffled = documents(
        spark,
        [
            (doc_id, " ".join(random.Random(0).sample(words, len(words))))
            for doc_id, words in words_by_id.items()
        ],
    )
    shuffled_scores = (
        score_documents(shuffled, fitted).toPandas().set_index("doc_id").sort_index()
    )
    ranked_correctly = (scores.log_likelihood > shuffled_scores.log_likelihood)[
        scores.n_words >= 20
    ]
    # A model that ignores word order has an accuracy of 0.5, with a standard error of 0.5 / sqrt(n).
    assert ranked_correctly.mean() > 0.5 + 5 * 0.5 / math.sqrt(len(ranked_correctly))
