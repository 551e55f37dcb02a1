"""Tests for sentiment analysis, language detection and text classification. All sentences are synthetic."""

import math
import re

import pytest
from pyspark.sql.functions import avg, col
from tests.support import table
from thumbcast.frames import create_local_df
from thumbcast.operators import language
from thumbcast.sources.tables import load

LEXICON = [
    ("good", "word", 2.0),
    ("bad", "word", -1.0),
    ("very", "booster", None),
    ("not", "negation", None),
]


def texts(spark, values):
    return create_local_df(spark, list(enumerate(values)), "place INT, text STRING")


def test_language_detection_accuracy_on_held_out_samples(spark, data):
    samples_df = load(spark, data, "language_samples").dropna()
    profiles = language.fit_language_profiles(
        samples_df.filter(col("sample_id") <= 300)
    )
    predictions_df = language.detect_language(
        samples_df.filter(col("sample_id") > 300), "text", profiles
    ).dropna()
    assert (
        predictions_df.agg(avg((col("lang") == col("desc_lang")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


@pytest.mark.parametrize("broadcast_limit", [10_000, 0], ids=["broadcast", "joined"])
def test_unseen_words_are_classified_by_case_insensitive_character_features(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(language, "SMALL_TABLE_ROWS", broadcast_limit)
    samples_df = table(
        spark,
        "language_samples",
        (1, "en", "the weather they think with"),
        (2, "de", "schöne straße schlecht"),
    )
    cases = {
        "thither": "en",
        "SCHÖNSTE": "de",
        "STRASSE": "de",
        "the " + "straße " * 2: "de",
        "日本": "en",
        "12 !": None,
    }
    predictions_df = language.detect_language(
        texts(spark, cases), "text", language.fit_language_profiles(samples_df)
    )
    assert [row.desc_lang for row in sorted(predictions_df.collect())] == list(
        cases.values()
    )
