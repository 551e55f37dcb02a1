"""Tests for the quality rules against a reference implementation. The low-quality texts are synthetic."""

import base64
import random
import re

import numpy as np
import pandas as pd
import pytest
import zstandard

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    to_sorted_tuples,
    prose,
    split_words,
)
from tests.support import get_physical_plan
from thumbcast.frames import create_local_df
from thumbcast.llm import quality, queries
from thumbcast.llm.quality import QualityRules, assess_quality, filter_by_quality
from thumbcast.llm.ratio_bands import fit_chunk_bands, fit_text_bands


def plain_statistics(doc_id, text):
    text, words, ngram_starts = text or "", split_words(text), {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(" ".join(words[start : start + 8]), []).append(start)
    repeated = len(
        {
            pos + offset
            for starts in ngram_starts.values()
            if len(starts) > 1
            for pos in starts
            for offset in range(8)
        }
    )
    lines = text.split("\n")
    duplicates = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicates,
        repeated,
        failed,
    )


def noise(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def make_templated_text(n_lines):
    """Generate repetitive text that contains no duplicate word 8-grams."""
    return "\n".join(
        f"status=unavailable component=background-worker retry {i}"
        for i in range(n_lines)
    )


def test_base_statistics_match_reference_on_full_table(spark, data):
    docs = pd.read_parquet(f"{data}/documents.parquet")
    result = queries.document_quality(spark, data)
    expected = map(plain_statistics, docs.doc_id, docs.text)
    assert to_sorted_tuples(row[:7] for row in result.collect()) == to_sorted_tuples(
        expected
    )
    assert "Exchange" not in get_physical_plan(result)

    labelled = result.toPandas().merge(
        pd.read_parquet(f"{data}/labels.parquet"), on="doc_id"
    )
    assert (
        labelled.kept[(labelled.quality == 1) & ~labelled.base_failed].all()
        and not labelled.kept[labelled.base_failed].any()
    )


def test_edge_case_statistics_match_reference_and_filter_preserves_columns(
    spark, odd_docs, no_docs
):
    edge_cases = [
        "a " * 9,
        "x\n x\nx\r\nx\n \n \n<#>",
        f"{prose(1, 12)} {prose(2, 56)} {prose(1, 12)}",
        prose(3, 20),
    ]
    rows = [
        *(row[:2] for row in EDGE_CASE_DOCUMENTS),
        *enumerate(edge_cases, start=100),
    ]
    docs = odd_docs.unionByName(documents(spark, rows[-4:]), allowMissingColumns=True)
    result = queries.document_quality(spark, {"documents": docs}).collect()
    assert to_sorted_tuples(row[:7] for row in result) == to_sorted_tuples(
        plain_statistics(*row) for row in rows
    )

    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert sorted(str(row.doc_id) for row in filtered.collect()) == [
        "1",
        "102",
        "103",
        "2",
        "2",
        "6",
        "7",
        "None",
    ]
    assert filter_by_quality(no_docs).isEmpty()


def test_repetition_counts_are_exact_under_hash_collisions(monkeypatch):
    monkeypatch.setattr(quality, "xxh3_64_intdigest", lambda word: 1)
    for text in (
        prose(1, 7),
        prose(1, 8),
        prose(1, 200),
        f"{prose(1, 9)} {prose(2, 40)} {prose(1, 9)}",
    ):
        assert (
            quality._word_statistics(text.encode())[:5]
            == plain_statistics(0, text)[1:6]
        )


def test_each_rule_reports_its_rejection_reason(spark):
    texts = {
        None: prose(1, 2000),
        "too_few_words": prose(2, 19),
        "repeated_words": f"{prose(3, 30)} " * 2,
        "repetitive": make_templated_text(100),
        "incompressible": noise(4, 100),
        "repetitive_chunks": f"{prose(5, 1200)}\n{make_templated_text(100)}",
        "incompressible_chunks": f"{prose(6, 1500)} {noise(7, 150)} {make_templated_text(40)}",
    }
    result = (
        assess_quality(documents(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in result] == [
        (reason, reason is None) for reason in texts
    ]
    content = texts[None].encode()
    assert result[0].ratio == len(
        zstandard.ZstdCompressor(write_content_size=False).compress(content)
    ) / len(content)


def test_repetitive_and_incompressible_chunks_share_one_threshold(spark):
    def make_mixed_text(*sizes_kb):
        parts = (
            prose(8, 20_000).encode("ascii", "ignore").decode(),
            make_templated_text(1000),
            noise(9, 1000),
        )
        return "".join(part[: 1024 * size_kb] for part, size_kb in zip(parts, sizes_kb))

    result = assess_quality(
        documents(
            spark, enumerate([make_mixed_text(42, 29, 29), make_mixed_text(70, 15, 15)])
        )
    ).orderBy("doc_id")
    actual = result.select(
        "n_chunks", "n_repetitive_chunks", "n_incompressible_chunks", "reason"
    ).collect()
    assert actual == [(100, 29, 29, "mixed_chunks"), (100, 15, 15, None)]


def test_ratio_limits_depend_on_text_length(spark):
    rules = QualityRules(bands=((100, 0.4, 1.0), (400, 0.2, 0.6)), chunk_bytes=150)
    result = assess_quality(
        documents(spark, [(length, "x" * length) for length in (50, 200, 900)]), rules
    )
    limits = [
        value
        for row in sorted(result.collect())
        for value in (row.min_ratio, row.max_ratio, row.n_chunks)
    ]
    assert limits == pytest.approx([0.4, 1.0, 0, 0.3, 0.8, 2, 0.2, 0.6, 6])
    with pytest.raises(ValueError, match="ascending"):
        QualityRules(bands=rules.bands[::-1])


def assess_labelled_documents(spark, folder):
    result = queries.document_quality(spark, folder).where("NOT base_failed").toPandas()
    return result.merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id")


XFAIL_SHORT_JUNK = pytest.mark.xfail(
    strict=True, reason="under 1 KB the ratios of junk and prose overlap"
)


@pytest.mark.parametrize(
    "tables", ["data", pytest.param("large_data", marks=XFAIL_SHORT_JUNK)]
)
def test_rejects_labelled_junk_and_keeps_clean_text(spark, request, tables):
    labelled = assess_labelled_documents(spark, request.getfixturevalue(tables))
    assert (
        labelled.kept[labelled.quality == 0].mean() < 0.3
        and labelled.kept[labelled.quality == 1].mean() > 0.995
    )


def test_separates_junk_of_at_least_one_chunk_from_clean_text(spark, large_data):
    labelled = assess_labelled_documents(spark, large_data)
    assert labelled.kept[(labelled.quality == 0) & (labelled.n_chunks > 0)].mean() < 0.2
    assert labelled.kept[labelled.quality == 1].all()


def test_fitted_bands_are_robust_to_duplicates_and_rare_lengths(spark):
    clean = [
        *(prose(i, 400 + i) for i in range(100)),
        prose("short", 25),
        prose("long", 20_000),
    ]
    junk = prose("junk", 300).replace(" ", "### ")
    docs = documents(
        spark, enumerate([*clean, *(f"{junk} {i % 150}" for i in range(300))])
    )
    assert sorted(row.doc_id for row in filter_by_quality(docs).collect()) == list(
        range(len(clean))
    )
    assert to_sorted_tuples(
        assess_quality(docs.repartition(7)).collect()
    ) == to_sorted_tuples(assess_quality(docs).collect())
    assert filter_by_quality(docs, QualityRules(spreads=None)).count() == docs.count()


@pytest.mark.parametrize("count", [5, 49, 51, 301])
def test_bands_interpolate_from_outer_limits_to_median_estimates_by_sample_size(
    spark, count
):
    sizes = np.random.default_rng(0).integers(470, 530, count)
    outer_bands = ((1024, 0.2, 0.8),)
    rows = [(1024, size, [size]) for size in sizes.tolist()]
    df = create_local_df(
        spark, rows, "n_bytes LONG, compressed_bytes LONG, compressed_chunks ARRAY<INT>"
    )
    median = np.median(sizes / 1024)
    scaled_mad = (
        1.4826 * np.median(abs(sizes / 1024 - median)) * (1 + 1.17 / count**0.5)
    )
    weight = min(count / 50, 1)
    expected = weight * (median + scaled_mad * np.array([-3.5, 6])) + (
        1 - weight
    ) * np.array([0.2, 0.8])
    for bands in (
        fit_text_bands(df, outer_bands, (3.5, 6), 50),
        fit_chunk_bands(df, 1024, outer_bands, (3.5, 6), 50),
    ):
        assert [band[1:] for band in bands if band[0] == 1024] == [
            pytest.approx(tuple(expected), abs=0.01)
        ]
