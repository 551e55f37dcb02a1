"""Test each stage of the corpus pipeline. The secret token used here is fake."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    prose,
    split_words,
)
from tests.support import get_physical_plan, session_settings
from thumbcast.llm.rows import fetch_rows, with_row_key
from thumbcast.llm.tables import read_table
from thumbcast.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, plain_ids):
    original = prose("original", 3000)
    secret_text = f'{prose("leak")} token = "made-up-0001" end'
    clean_rows = [
        (doc_id, prose(doc_id), "en", f"source{doc_id % 3}") for doc_id in range(10, 70)
    ]
    dirty_rows = [
        (1, original),
        (2, original),
        (3, f"{original} more"),
        (4, "too short"),
        (5, "spam " * 99),
        (6, secret_text),
    ]
    results = [documents(spark, [*clean_rows, *dirty_rows])]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, deduped, masked, mixed, packed = (
        result.collect() for result in results
    )

    assert sorted(row.doc_id for row in filtered) == [1, 2, 3, 6, *range(10, 70)]
    assert sorted(row.doc_id for row in deduped) == [1, 6, *range(10, 70)]
    (redacted,) = set(masked) - set(deduped)
    assert (redacted.text, redacted.n_chars) == (
        secret_text.replace("made-up-0001", "[REDACTED]"),
        len(secret_text) - 2,
    )

    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (masked, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= (3000 + 3 * 120) / 2
    token_counts, expected = Counter(), Counter()
    for piece in packed:
        token_counts[piece.doc_id] += piece.n_tokens
    for row in mixed:
        expected[row.doc_id] += len(plain_ids(row.text)) + 1
    assert token_counts == expected


def test_all_stages_handle_edge_case_documents(spark, odd_docs):
    filtered_df, deduped_df, masked_df, mixed_df, packed_df = (
        stage(spark, odd_docs, "") for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        df.columns == odd_docs.columns
        for df in (filtered_df, deduped_df, masked_df, mixed_df)
    )
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [1, 2, 2, 6, 7, None]
    )
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [-8, 1, 2, 3, 6, 2**62, None]
    )
    assert to_sorted_tuples(masked_df.collect()) == to_sorted_tuples(odd_docs.collect())
    counts = Counter(row.doc_id for row in mixed_df.collect())
    assert all(counts[doc_id] == 2 for doc_id in (-8, 1, 7, None)) and not any(
        counts[doc_id] for doc_id in (3, 4, 5)
    )
    assert packed_df.select("item").distinct().count() == len(EDGE_CASE_DOCUMENTS)


def test_deduplication_shuffles_texts_once(spark, small_data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        keyed_df = with_row_key(read_table(spark, small_data))
        plan = get_physical_plan(
            fetch_rows(keyed_df, materialize(keyed_df.select("key"), "keys"))
        )
    assert plan.count("Exchange") == 2


def test_empty_input_returns_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_is_deterministic(spark, small_data):
    first, second = (
        sorted(corpus_pipeline.run(spark, small_data).collect()) for _ in range(2)
    )
    assert first and first == second
