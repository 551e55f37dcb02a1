"""Tests for the approval classifier on synthetic signals and for evaluating a saved model."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import table
from thumbcast.frames import create_local_df
from thumbcast.operators.class_rates import ClassRates
from thumbcast.sources.tables import load


def test_out_of_fold_encoding_prevents_target_leakage(spark):
    df = create_local_df(
        spark,
        [(key, f"c{key}", key % 2) for key in range(20)],
        "key INT, channel STRING, label INT",
    )
    rates = ClassRates.fit(df, "channel", "label", "key")
    assert set(rates.encode_out_of_fold(df, "key").select(rates.names).collect()) == {
        (0.5, 0.5)
    }
    assert rates.encode(df).filter("key = 1").select(
        rates.names
    ).first() == pytest.approx((1 / 3, 2 / 3))
