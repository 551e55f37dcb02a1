"""Tests for the token ledger, comparing incremental totals with a full recompute after each batch."""

import os
import random
from collections import Counter

import pandas as pd
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, to_sorted_tuples
from tests.support import get_physical_plan
from thumbcast import files
from thumbcast.frames import create_local_df
from thumbcast.llm import queries, token_ledger
from thumbcast.llm.batches import map_texts
from thumbcast.llm.token_ledger import TokenLedger


def counts(spark, rows):
    return create_local_df(
        spark,
        rows,
        "doc_id BIGINT, source STRING, lang STRING, tokenizer STRING, n_tokens BIGINT",
    )


def reference_token_totals(rows):
    n_documents, n_tokens = Counter(), Counter()
    for _, *group, tokens in rows:
        n_documents[tuple(group)] += 1
        n_tokens[tuple(group)] += tokens or 0
    return to_sorted_tuples(
        (*group, count, n_tokens[group]) for group, count in n_documents.items()
    )


def test_totals_match_full_recompute_after_each_batch(spark, output):
    ledger, rng, stored, ids = (
        TokenLedger(spark, output, fold_every=2),
        random.Random(0),
        [],
        [None, *range(12)],
    )
    column_values = (
        ids,
        ["web", "books", None],
        ["en", None],
        ["v1", "v2"],
        [None, 0, 5, 70],
    )
    for batch in range(5):
        upserts, deleted = [
            tuple(map(rng.choice, column_values)) for _ in range(12)
        ], rng.choices([*ids, 99], k=3)
        upsert_keys = {(row[0], row[3]) for row in upserts}
        stored = [
            row
            for row in stored
            if row[0] not in deleted and (row[0], row[3]) not in upsert_keys
        ] + upserts
        assert ledger.commit(
            batch * 10,
            counts(spark, upserts),
            create_local_df(spark, zip(deleted), "doc_id BIGINT"),
        )
        assert to_sorted_tuples(ledger.totals().collect()) == reference_token_totals(
            stored
        )


def test_commits_are_idempotent_and_atomic(spark, output, monkeypatch):
    ledger = TokenLedger(spark, output)
    initial, updated = (
        counts(spark, [(1, "web", "en", "v1", tokens)]) for tokens in (10, 25)
    )
    assert ledger.totals().isEmpty() and ledger.commit(0, initial)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *args: 1 / 0)
        ledger.commit(1, updated)
    assert ledger.totals().first().n_tokens == 10

    assert [
        ledger.commit(1, updated),
        ledger.commit(1, updated),
        ledger.commit(0, initial),
    ] == [True, False, False]
    assert ledger.commit(2) and TokenLedger(spark, output).totals().collect() == [
        ("web", "en", "v1", 1, 25)
    ]
    assert (
        ledger.commit(3, deleted=initial)
        and ledger.totals().isEmpty()
        and ledger.next_batch_id() == 4
    )


def test_commit_reads_only_affected_id_ranges(spark, output, monkeypatch):
    ledger = TokenLedger(spark, output)
    captured = []
    original_fn = token_ledger._signed_entries
    ledger.commit(
        0,
        counts(
            spark,
            [
                (doc_id, "web", "en", "v1", 1)
                for doc_id in (*range(5000), -(2**63), 2**63 - 1)
            ],
        ),
    )
    monkeypatch.setattr(
        token_ledger,
        "_signed_entries",
        lambda *args: captured.append(args[0]) or original_fn(*args),
    )
    updated = counts(
        spark, [(doc_id, "web", "en", "v1", 11) for doc_id in (10, 11, 4000)]
    )
    ledger.commit(1, updated, create_local_df(spark, [(2500,)], "doc_id INT"))
    assert sorted(row.doc_id for row in captured[0].collect()) == [10, 11, 2500, 4000]
    assert "PushedFilters: [Or(" in get_physical_plan(captured[0])

    ledger.commit(
        2, deleted=create_local_df(spark, [(-(2**63),), (2**63 - 1,)], "doc_id BIGINT")
    )
    assert ledger.totals().collect() == [("web", "en", "v1", 4999, 5029)]


def test_ledger_tracks_corpus_changes_across_two_tokenizers(
    spark, odd_docs, no_docs, plain_ids, output
):
    totals = queries.token_totals(spark, {"documents": odd_docs}, output).where(
        "level = 'source_lang'"
    )
    expected = reference_token_totals(
        (doc_id, source, lang, len(plain_ids(text)))
        for doc_id, text, lang, source in EDGE_CASE_DOCUMENTS
    )
    assert to_sorted_tuples(totals.drop("tokenizer", "level").collect()) == expected

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tables = {"documents": documents(spark, [EDGE_CASE_DOCUMENTS[0], (50, "a b c")])}
    overall = (
        queries.token_totals(spark, tables, output, tokenizer=tokenizer_path)
        .where("level = 'all'")
        .collect()
    )
    per_tokenizer = {
        row.tokenizer.partition("@")[0]: row.n_documents for row in overall
    }
    assert per_tokenizer == {"byte_bpe_50k": 1, "word_bpe_49k": 2}
    assert queries.token_totals(spark, {"documents": no_docs}, output).isEmpty()


def test_retokenizes_only_changed_documents(
    spark, tokenizer, plain_ids, output, monkeypatch
):
    ledger = TokenLedger(spark, output)
    rows = [(doc_id, f"text {doc_id}", "en", "web") for doc_id in range(20)]
    ledger.synchronize(
        0, documents(spark, [*rows, rows[3], (4, "a namesake", "en", "web")]), tokenizer
    )
    updated = [
        (1, "edited", "en", "web"),
        (2, "text 2", "en", None),
        *rows[3:5],
        (None, None, None, None),
    ]

    def fake_token_count(text, _):
        return map_texts(text, lambda texts: [1000] * len(texts), "long")

    monkeypatch.setattr(token_ledger, "token_count", fake_token_count)
    assert ledger.synchronize(1, documents(spark, [*updated, *rows[5:]]), tokenizer)
    expected = [
        *((row[0], 1000) for row in updated),
        *((row[0], len(plain_ids(row[1]))) for row in rows[5:]),
    ]
    assert to_sorted_tuples(
        ledger.documents().select("doc_id", "n_tokens").collect()
    ) == to_sorted_tuples(expected)
    assert not ledger.synchronize(1, documents(spark, rows), tokenizer)


def test_full_table_totals_reconcile_at_every_aggregation_level(spark, data, plain_ids):
    docs = pd.read_parquet(f"{data}/documents.parquet")
    docs["n_tokens"] = [len(plain_ids(text)) for text in docs.text]
    totals = queries.token_totals(spark, data).toPandas()
    assert set(totals.groupby("level").n_tokens.sum()) == {docs.n_tokens.sum()}
    for level in ("source", "lang"):
        actual = totals[totals.level == level].set_index(level).n_tokens
        assert actual.to_dict() == docs.groupby(level).n_tokens.sum().to_dict()
