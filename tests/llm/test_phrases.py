"""Test phrase fingerprints against a trie-based parser and exact Jaccard similarity."""

import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_sorted_tuples, prose
from thumbcast.frames import create_local_df
from thumbcast.llm import queries
from thumbcast.llm.phrases import (
    fingerprint_to_hex,
    estimate_jaccard,
    parse_phrases,
    with_fingerprints,
)


def trie_phrases(text):
    root = node = {}
    phrases, start = set(), 0
    for end, character in enumerate(text or "", start=1):
        if character in node:
            node = node[character]
        else:
            node[character] = {}
            phrases.add(text[start:end])
            node, start = root, end
    return phrases


def reference_fingerprint(text):
    return sorted(
        {
            (xxh3_64_intdigest(phrase.encode()) + 2**31) % 2**32 - 2**31
            for phrase in trie_phrases(text)
        }
    )[:128]


def test_parses_shortest_unseen_phrases():
    assert parse_phrases("abababa😀ab") == {"a", "b", "ab", "aba", "😀"}


def test_edge_case_fingerprints_match_full_text_reference(spark, odd_docs, no_docs):
    expected = [(row[0], reference_fingerprint(row[1])) for row in EDGE_CASE_DOCUMENTS]
    fingerprints_df = queries.compute_document_fingerprints(
        spark, {"documents": odd_docs}
    )
    assert to_sorted_tuples(fingerprints_df.collect()) == to_sorted_tuples(expected)
    assert queries.compute_document_fingerprints(
        spark, {"documents": no_docs}
    ).isEmpty()
    result = with_fingerprints(odd_docs, {"fingerprint": "text"}).toArrow()
    assert sorted(result.column_names) == sorted(odd_docs.columns)


def test_jaccard_estimate_approximates_exact_phrase_similarity(spark):
    short_pairs = [
        ("abcabd", "abxab"),
        (None, ""),
        ("", "a"),
        ("ab", "cd"),
        (prose(0, 12), prose(1, 12)),
    ]
    long_pairs = [
        (prose(0, 2000), f"{prose(0, overlap)} {prose(1, 2000 - overlap)}".strip())
        for overlap in (0, 700, 1400, 2000)
    ]
    df = with_fingerprints(
        create_local_df(spark, short_pairs + long_pairs, "x STRING, y STRING"),
        {"of_x": "x", "of_y": "y"},
    )
    for x, y, estimate, x_hex in df.select(
        "x", "y", estimate_jaccard("of_x", "of_y"), fingerprint_to_hex("of_x")
    ).collect():
        x_phrases = trie_phrases(x)
        y_phrases = trie_phrases(y)
        exact = (
            len(x_phrases & y_phrases) / len(x_phrases | y_phrases)
            if x_phrases | y_phrases
            else 1.0
        )
        assert estimate == pytest.approx(
            exact, abs=0 if (x, y) in short_pairs or x == y else 0.12
        )
        assert x_hex == "".join(
            f"{value + 2**31:08x}" for value in reference_fingerprint(x)
        )
