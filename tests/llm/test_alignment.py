"""Test cross-tokenizer alignment against a reference that encodes full texts and compares all byte ranges."""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)
from thumbcast.llm import alignment, queries
from thumbcast.llm.alignment import Alignment
from thumbcast.llm.pieces import PieceModel
from thumbcast.llm.token_links import Vocabularies

EDGE_CASE_TEXTS = [
    " ",
    "a ",
    "a  ",
    "  two   gaps\t\n",
    "mark ▁ inside",
    "<s> </s> <unk> <0x41>",
    "aaaaaaa",
    "=" * 99,
]


@pytest.fixture(scope="module")
def pieces():
    return PieceModel.read()


@pytest.fixture(scope="module")
def plain_pieces(pieces):
    return SentencePieceProcessor(model_proto=pieces.definition)


@pytest.fixture(scope="module")
def align(tokenizer, plain_ids, plain_pieces):
    """Return a function that computes both tokenizers' ids, the alignment groups and the linked id pairs for a text."""
    a_model = Tokenizer.from_str(tokenizer.definition)
    b_model = plain_pieces

    def piece_to_bytes(piece):
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes([int(piece[3:5], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = b_model.encode(text or "")
        b_bytes = [piece_to_bytes(b_model.id_to_piece(b_id)) for b_id in b_ids]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return [], [], [], []
        a_ids = plain_ids(f" {text}")
        a_ends, b_ends = (
            list(accumulate(map(len, tokens)))
            for tokens in (map(a_model.id_to_token, a_ids), b_bytes)
        )

        def format_span_ids(ids, ends, start, end):
            return ",".join(
                map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)])
            )

        spans = pairwise([0, *sorted(set(a_ends) & set(b_ends))])
        groups = [
            f"{format_span_ids(a_ids, a_ends, *span)}|{format_span_ids(b_ids, b_ends, *span)}"
            for span in spans
        ]
        links = [
            (a_id, b_id)
            for a_id, (start, end) in zip(a_ids, pairwise([0, *a_ends]))
            for b_id in b_ids[
                bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1
            ]
        ]
        return a_ids, b_ids, groups, links

    return align_text


def brute_force_alignment(align, rows):
    aligned = [(row[0], *align(row[1])) for row in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    doc_stats = [
        (doc_id, *map(len, (a, b, groups, links)))
        + (
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(map(counts.get, links)),
            ";".join(groups),
        )
        for doc_id, a, b, groups, links in aligned
    ]
    return counts, doc_stats


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(st.sampled_from(list("the  an\n\t.é日😀\x00")), max_size=20), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(pieces, plain_pieces, texts):
    assert pieces.encode(pa.array(texts, pa.string())).to_pylist() == [
        plain_pieces.encode(text) for text in texts
    ]


def test_edge_cases_match_brute_force_for_any_broadcast_limit(
    spark, align, tokenizer, pieces
):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(EDGE_CASE_TEXTS, start=100)]
    expected_counts, expected = brute_force_alignment(align, rows)
    aligned = Alignment(
        with_conflicting_columns(documents(spark, rows)), tokenizer, pieces
    )
    counts_df = aligned.pair_counts()
    assert to_sorted_tuples(counts_df.collect()) == to_sorted_tuples(
        (*pair, count) for pair, count in expected_counts.items()
    )
    for broadcast_limit in (0, 300, alignment.MAX_FREQUENT_PAIRS):
        stats_df = aligned.documents(
            counts_df, "groups", frequent_pairs=broadcast_limit
        )
        assert to_sorted_tuples(stats_df.collect()) == to_sorted_tuples(expected)


def test_query_returns_stats_and_group_hashes_for_full_corpus(spark, align, small_data):
    rows = list(
        pd.read_parquet(f"{small_data}/documents.parquet")[
            ["doc_id", "text"]
        ].itertuples(index=False)
    )
    _, doc_stats = brute_force_alignment(align, rows)
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in doc_stats
    ]
    assert to_sorted_tuples(
        queries.compute_token_alignment(spark, small_data).collect()
    ) == to_sorted_tuples(expected)


def test_one_to_one_groups_are_counted_in_dense_vector(tokenizer, pieces):
    vocabularies = Vocabularies.of(tokenizer, pieces)
    encoded = vocabularies.encode(
        pa.array(["the cat and the dog", "the end"]), tokenizer, pieces
    )
    counts = pa.Table.from_batches(
        alignment._count_links(
            [pa.RecordBatch.from_struct_array(encoded)], vocabularies
        )
    )
    (vector,) = counts["twins"].to_pylist()
    assert len(vector) == len(vocabularies.twins) and sorted(filter(None, vector)) == [
        1,
        1,
        1,
        1,
        2,
    ]


def test_empty_table_returns_no_rows_and_null_text_returns_zeros(spark, no_docs):
    assert queries.compute_token_alignment(spark, {"documents": no_docs}).isEmpty()
    (row,) = queries.compute_token_alignment(
        spark, {"documents": documents(spark, [(1, None)])}
    ).collect()
    assert row == (1, 0, 0, 0, 0, 0, 0, "")
