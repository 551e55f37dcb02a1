"""Tests for column expressions on boundary values and edge cases."""

import math
from datetime import UTC, datetime
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, hour, lit, timestamp_micros, unix_micros

from tests.support import evaluate_expression, session_settings
from thumbcast.functions import dates, numbers, text
from thumbcast.functions.distributions import correlation_p_value, normal_quantile

KEY = "abcDEF123_-"


def assert_expression_cases(spark, expression, cases, data_type="STRING"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases), data_type)))
        == cases
    )


def to_epoch_micros(*fields):
    return int(datetime(*fields, tzinfo=UTC).timestamp()) * 1_000_000


def test_whitespace_matches_unicode_property(spark):
    characters = "".join(map(chr, range(0x3100)))
    (matches,) = evaluate_expression(
        spark, text.find_all("value", r"\p{IsWhite_Space}"), [characters]
    )
    assert sorted(matches) == sorted(text.WHITE_SPACE)


def test_normalize_social_text_masks_mentions_and_urls(spark):
    cases = {"@sam  see\nhttpx @": "@user see http @", None: "", "a@b Http": "a@b Http"}
    assert_expression_cases(spark, text.normalize_social_text("value"), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(spark, ansi):
    invalid_cases = dict.fromkeys(
        ["#NUM!", "inf", "NaN", "245d", "4:05", "", ".", "1e999", "0x10", "1_0", None]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_cases(
            spark,
            numbers.parse_double("value"),
            {**invalid_cases, "\xa0245 ": 245.0, "2.45E+02": 245.0, "-.5": -0.5},
        )
        integer_cases = {
            "397.9": 397,
            "-397.9": -397,
            "1.5e2": 150,
            "9007199254740993.0": 9_007_199_254_740_993,
            "1e30": None,
        }
        assert_expression_cases(
            spark, numbers.parse_long("value"), {**invalid_cases, **integer_cases}
        )


def test_ceil_and_floor_fraction_round_exactly(spark):
    assert_expression_cases(
        spark, numbers.ceil_fraction(col("value"), 0.1), {0: 0, 30: 3, 31: 4}, "BIGINT"
    )
    assert_expression_cases(
        spark, numbers.floor_fraction(col("value"), 0.29), {100: 29, 99: 28}, "BIGINT"
    )


def test_bucket_boundaries_respect_closed_side(spark):
    assert_expression_cases(
        spark,
        numbers.SIZE_CLASSES.number("value"),
        {0: 1, 100: 2, 10_000: 5, None: None},
        "BIGINT",
    )
    assert_expression_cases(
        spark,
        numbers.SIZE_RANGES.number("value"),
        {0: None, 100: 1, 10_000: 5, 10_001: 6},
        "BIGINT",
    )
    with pytest.raises(ValueError, match="ascend"):
        numbers.Buckets((2, 1), "left")


def test_timestamp_parsing_ignores_session_time_zone(spark):
    invalid_cases = dict.fromkeys(
        [
            "2021",
            "2021-02-30",
            "2021-02-03T25:00",
            "2021-02-03T07:05:60",
            "2021-02-03T",
            "junk",
            None,
        ]
    )
    iso_cases = {
        "2021-02-03": to_epoch_micros(2021, 2, 3),
        "2021-02-03T07:05": to_epoch_micros(2021, 2, 3, 7, 5),
        "2021-03-14 02:30:00": to_epoch_micros(2021, 3, 14, 2, 30),
        "2021-02-03T07:05:09.1234567Z": to_epoch_micros(2021, 2, 3, 7, 5, 9) + 123_456,
        "2021-02-03T07:05:09+05:30": to_epoch_micros(2021, 2, 3, 1, 35, 9),
        "20210203T070509-0800": to_epoch_micros(2021, 2, 3, 15, 5, 9),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_expression_cases(
            spark,
            unix_micros(dates.parse_iso_timestamp("value")),
            {**invalid_cases, **iso_cases},
        )
        day_first_cases = {
            "14/3/2021 2:30": to_epoch_micros(2021, 3, 14, 2, 30),
            "31/04/2021 10:00": None,
            "1/1/0000 0:00": None,
        }
        assert_expression_cases(
            spark,
            unix_micros(dates.parse_day_first_timestamp("value")),
            {**invalid_cases, **day_first_cases},
        )
        assert_expression_cases(
            spark,
            hour(dates.parse_day_first_timestamp_ntz("value")),
            {"14/3/2021 2:30": 2},
        )


def test_age_days_truncates_toward_zero(spark):
    age = dates.age_days(
        dates.parse_iso_timestamp("value"),
        timestamp_micros(lit(to_epoch_micros(2021, 3, 1))),
    )
    cases = {
        "2021-02-27T19:57:04-08:00": 0,
        "2021-02-28": 1,
        "2021-03-01T23:00": 0,
        "2021-03-03T01:00": -2,
        "junk": 0,
    }
    assert_expression_cases(spark, age, cases)


def test_normal_quantile_matches_the_standard_library(spark):
    probabilities = [1e-300, 1e-12, 1e-4, 0.074, 0.076, 0.5, 0.8, 0.999]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    actual = evaluate_expression(
        spark, normal_quantile(col("value")), probabilities, "DOUBLE"
    )
    assert actual == pytest.approx(expected, rel=1e-13)


@pytest.mark.parametrize(
    ("r", "n"),
    [(0.5, 3), (-0.9, 4), (0.3, 30), (0.001, 2_500), (0.035, 2_500), (0.3, 2_500)],
)
def test_correlation_p_value_matches_numerical_integration(r, n):
    def integrate_tail(lower_bound):
        angles = np.linspace(lower_bound, math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (n - 3), angles)

    assert correlation_p_value(r, n) == pytest.approx(
        integrate_tail(math.asin(abs(r))) / integrate_tail(0), rel=1e-6, abs=0
    )


@pytest.mark.parametrize("z", [0.1, 1.7, 1.75, 6.0])
def test_correlation_p_value_approaches_the_normal_tail(z):
    n = 10**9
    assert correlation_p_value(z / math.sqrt(n), n) == pytest.approx(
        math.erfc(z / math.sqrt(2)), rel=1e-5
    )
