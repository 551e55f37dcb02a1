"""Test best-fit packing with hand-computed placements, a reference implementation and an exact token round trip."""

import random

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    with_conflicting_columns,
)
from thumbcast.frames import create_local_df
from thumbcast.llm import queries
from thumbcast.llm.packing import (
    SequenceLengths,
    pack_best_fit,
    fill_sequences,
    pack_sequences,
)

# Length 8 has the lowest cost per token; lengths 4 and 16 cost the same.
SHORT_SEQUENCE_LENGTHS = SequenceLengths((4, 8, 16), overhead=2, attention_scale=32)


def make_docs_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, n_tokens BIGINT")


def assert_valid_packing(pieces, lengths):
    """Assert that pieces are contiguous in each document and sequence, and sequences use the shortest valid length."""
    by_document = pieces.sort_values(["item", "piece"])
    assert (
        by_document.groupby("item").n_tokens.cumsum() - by_document.n_tokens
        == by_document.start
    ).all()
    by_sequence = pieces.sort_values(["sequence_id", "offset"])
    assert (
        by_sequence.groupby("sequence_id").n_tokens.cumsum() - by_sequence.n_tokens
        == by_sequence.offset
    ).all()
    for (_, length), used_tokens in (
        by_sequence.groupby(["sequence_id", "sequence_length"]).n_tokens.sum().items()
    ):
        assert length == min(
            permitted for permitted in lengths.permitted if permitted >= used_tokens
        )


def test_sequences_open_at_lowest_cost_length_then_shrink_to_fit():
    sequences, offsets, lengths = pack_best_fit(
        [13, 6, 4, 2, 1], SHORT_SEQUENCE_LENGTHS
    )
    assert (sequences, offsets, lengths) == (
        [0, 1, 2, 1, 0],
        [0, 0, 0, 6, 13],
        [16, 8, 4],
    )
    assert pack_best_fit([3] * 5, SHORT_SEQUENCE_LENGTHS)[2] == [8, 8, 4]
    assert pack_best_fit([3] * 5, SequenceLengths((4, 8, 16), overhead=50))[2] == [16]


def test_placements_match_linear_scan_of_open_sequences():
    sizes = sorted(random.Random(1).choices(range(1, 17), k=300), reverse=True)
    capacities, expected = [], []
    for size in sizes:
        if not any(capacity >= size for capacity in capacities):
            capacities.append(8 if size <= 8 else 16)
        expected.append(
            capacities.index(
                min(capacity for capacity in capacities if capacity >= size)
            )
        )
        capacities[expected[-1]] -= size
    assert pack_best_fit(sizes, SHORT_SEQUENCE_LENGTHS)[0] == expected


def test_packs_each_token_once_regardless_of_partitioning(spark):
    sizes = dict(
        enumerate(random.Random(2).choices([1, 3, 3, 5, 8, 9, 16, 17, 50], k=200))
    )
    df = make_docs_df(spark, sizes.items())
    pieces_df = pack_sequences(df, SHORT_SEQUENCE_LENGTHS, group_rows=30)
    assert_valid_packing(pieces_df.toPandas(), SHORT_SEQUENCE_LENGTHS)
    assert sorted(pieces_df.collect()) == sorted(
        pack_sequences(
            df.repartition(7), SHORT_SEQUENCE_LENGTHS, group_rows=30
        ).collect()
    )

    tokens_df = df.select(
        "doc_id",
        expr("sequence(int(doc_id * 100 + 1), int(doc_id * 100 + n_tokens))").alias(
            "ids"
        ),
    )
    sequences = fill_sequences(pieces_df, tokens_df).collect()
    assert {len(row.ids) for row in sequences} <= set(SHORT_SEQUENCE_LENGTHS.permitted)
    expected = [
        doc_id * 100 + position
        for doc_id, size in sizes.items()
        for position in range(1, size + 1)
    ]
    assert sorted(token for row in sequences for token in row.ids if token) == expected


def test_skips_rows_without_tokens_and_packs_duplicates_separately(spark):
    rows = [(1, None), (2, 0), (3, -4), (4, 5), (4, 5), (None, 33)]
    pieces_df = pack_sequences(
        with_conflicting_columns(make_docs_df(spark, rows)), SHORT_SEQUENCE_LENGTHS
    )
    expected = [(4, 5), (4, 5), (None, 16), (None, 16), (None, 1)]
    assert to_sorted_tuples(
        pieces_df.select("doc_id", "n_tokens").collect()
    ) == to_sorted_tuples(expected)
    assert_valid_packing(pieces_df.toPandas(), SHORT_SEQUENCE_LENGTHS)
    with pytest.raises(ValueError, match="ascending"):
        SequenceLengths((8, 4))


def test_packs_all_tokens_of_edge_case_documents(spark, odd_docs, no_docs, plain_ids):
    totals_df = (
        queries.packed_sequences(spark, {"documents": odd_docs})
        .groupBy("item", "doc_id")
        .sum("n_tokens")
    )
    expected = [
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert to_sorted_tuples(totals_df.drop("item").collect()) == to_sorted_tuples(
        expected
    )
    assert queries.packed_sequences(spark, {"documents": no_docs}).isEmpty()


def test_full_table_packs_into_multiple_lengths_with_high_utilization(spark, data):
    pieces = queries.packed_sequences(spark, data).toPandas()
    assert_valid_packing(pieces, SequenceLengths())
    assert (
        pieces.n_tokens.sum()
        > 0.98 * pieces.groupby("sequence_id").sequence_length.max().sum()
    )
    assert pieces.sequence_length.nunique() >= 3
