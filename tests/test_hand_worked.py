"""Test jobs on small inputs against hand-calculated results. The comments and responses are synthetic test data."""

import json
import math
from statistics import NormalDist

import numpy as np
import pytest

from tests.support import table
from thumbcast.frames import create_local_df
from thumbcast.operators.drift import compute_feature_drift
from thumbcast.operators.oversampling import median_distances
from thumbcast.plans import engagement, evaluation, preparation, profiling

# Weights of eleven men (Shapiro and Wilk 1965), a sample with a published omnibus test statistic.
WEIGHTS = (148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236)
WEIGHTS_K2 = 13.034263


def make_inputs(spark, name, columns, *rows):
    return {
        name: table(
            spark, name, *(dict(zip(columns.split(), row, strict=True)) for row in rows)
        )
    }


def predictions(spark, *rows):
    """Build prediction inputs from (dataset, actual, predicted) tuples, with identical raw and log values."""
    columns = "prediction_id model_name dataset actual_raw predicted_raw actual_log predicted_log"
    indexed_rows = (
        (index, "m", dataset, *map(float, values * 2))
        for index, (dataset, *values) in enumerate(rows)
    )
    return make_inputs(spark, "past_predictions", columns, *indexed_rows)


def collect_by_key(df, *keys):
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in df.collect()
    }


def test_prediction_intervals_use_only_validation_residuals(spark):
    validation = [("validation", 10 + error, 10) for error in range(-5, 6)]
    inputs = predictions(
        spark,
        *validation,
        ("train", 99, 0),
        ("test", 5, 1),
        ("test", 6, 1),
        ("test", math.nan, 2),
    )
    result = (
        evaluation.calibrate_prediction_intervals(spark, inputs)
        .orderBy("prediction_id")
        .collect()
    )
    assert [(row.covered, row.coverage, row.calibration_rows) for row in result] == [
        (covered, 0.5, 11) for covered in (True, False, None)
    ]
    assert (result[0].lower_dislikes, result[0].upper_dislikes) == pytest.approx(
        (math.expm1(-3), math.expm1(5))
    )
    (uncalibrated,) = evaluation.calibrate_prediction_intervals(
        spark, predictions(spark, ("test", 1, 1))
    ).collect()
    assert uncalibrated[4:] == (0, None, None, None, None)


def test_channel_features_use_strictly_earlier_videos(spark):
    inputs = make_inputs(
        spark,
        "training_videos",
        "row_no channel_id published_at likes dislikes",
        (1, "c", "1/2/2020 9:00", 9, 1),
        (2, "c", "01/02/2020 09:00", -1, 3),
        (3, "c", "2/2/2020 9:00", 5, None),
        (4, "c", "3/2/2020 9:00", 0, 50),
        (5, "c", "31/2/2020 9:00", 1, 1),
        (6, "", "1/1/2020 9:00", 1, 1),
        (7, "", "2/1/2020 9:00", 1, 1),
    )
    result = collect_by_key(preparation.build_channel_features(spark, inputs), "row_no")
    assert all(
        result[row_no][3:] == (0, None, None, None) for row_no in (1, 2, 5, 6, 7)
    )
    assert result[3][3:] == result[4][3:] == pytest.approx((2, 2, math.log(8) / 2, 0.9))


def test_drift_is_max_difference_between_distributions(spark):
    schema = "x DOUBLE, genre BIGINT, unknown DOUBLE"
    train_df = create_local_df(
        spark, [(1.0, 0, 1.0), (2.0, 1, 1.0), (3.0, 1, 1.0), (4.0, 2, 1.0)], schema
    )
    serving_df = create_local_df(
        spark,
        [(3.0 + 1e-12, 0, None), (4.0, 2, None), (math.inf, None, math.nan)],
        schema,
    )
    result = collect_by_key(
        compute_feature_drift(train_df, serving_df, train_df.columns, ["genre"]),
        "feature",
    )
    assert result["x"][1:] == pytest.approx((4, 2, 0, 100 / 3, 2.5, 3.5, 0.5, True))
    assert result["genre"].distance == 0.5 and result["unknown"][1:] == (
        4,
        0,
        0,
        100,
        1,
        None,
        None,
        False,
    )


def test_target_and_residual_normality_match_published_example(spark):
    rows = ((row_no, weight, 1.0) for row_no, weight in enumerate(WEIGHTS))
    inputs = make_inputs(
        spark, "training_videos", "row_no dislikes log_dislikes", *rows
    )
    result = collect_by_key(
        profiling.target_normality(spark, inputs), "target", "value_rank"
    )
    max_row = result["dislikes", 11]
    assert (max_row.target_value, max_row.k2, max_row.is_normal) == pytest.approx(
        (236, WEIGHTS_K2, False)
    )
    assert max_row.normal_quantile == pytest.approx(
        NormalDist().inv_cdf(0.5 ** (1 / 11))
    )
    quantiles = [result["dislikes", rank].normal_quantile for rank in range(1, 12)]
    assert quantiles[5] == 0 and (max_row.slope, max_row.intercept) == pytest.approx(
        tuple(np.polyfit(quantiles, WEIGHTS, 1))
    )
    assert result["log_dislikes", 1][-3:] == (None, None, None)

    normality_df = evaluation.residual_normality(
        spark, predictions(spark, *(("test", weight, 0) for weight in WEIGHTS))
    )
    assert [row.k2 for row in normality_df.collect()] == pytest.approx([WEIGHTS_K2] * 2)


def test_percentage_histograms_use_equal_width_bins(spark):
    inputs = make_inputs(
        spark,
        "training_videos",
        "likes dislikes",
        (1, 0),
        (3, 1),
        (1, 1),
        (0, 1),
        (0, 0),
    )
    result = (
        profiling.percentage_histograms(spark, inputs, bins=2)
        .filter("measure = 'percentage'")
        .orderBy("bin")
    )
    assert [row[2:] for row in result.collect()] == [(0, 50, 2), (50, 50, 2)]


def test_errors_are_aggregated_by_threshold_and_size_class(spark):
    inputs = predictions(
        spark,
        ("test", 50, 150),
        ("test", 99, 99),
        ("test", 100, 400),
        ("test", 10_000, 7_000),
    )
    accuracy = collect_by_key(
        evaluation.accuracy_within(spark, inputs).filter("series = 'list'"), "threshold"
    )
    assert [
        accuracy[threshold].within_pct for threshold in (100, 500, 2_500, 5_000)
    ] == [50, 75, 75, 100]
    size_metrics = collect_by_key(
        evaluation.metrics_by_size(spark, inputs), "size_class"
    )
    assert {name: (row.n, row.abs_mean) for name, row in size_metrics.items()} == {
        "tiny": (2, 50),
        "small": (1, 300),
        "huge": (1, 3_000),
    }


def test_tail_metrics_use_bottom_and_top_dislike_deciles(spark):
    inputs = predictions(
        spark,
        *(("test", actual, actual + (1 if actual < 10 else 3)) for actual in range(25)),
    )
    tails = collect_by_key(evaluation.tail_metrics(spark, inputs), "tail")
    assert {name: (row.tail_rows, row.rmse) for name, row in tails.items()} == {
        "low": (2, 1),
        "high": (2, 3),
    }


def test_overfit_report_measures_train_validation_gap(spark):
    inputs = predictions(
        spark,
        ("train", 0, 0),
        ("train", 4, 4),
        ("validation", 0, 1),
        ("validation", 4, 3),
    )
    gaps = collect_by_key(evaluation.overfit_report(spark, inputs), "metric")
    assert (
        gaps["r2_log"].difference,
        gaps["r2_log"].verdict,
        gaps["rmse_raw"].difference,
    ) == (0.25, "significant", -1)


def test_sentiment_extremes_break_ties_by_earliest_comment(spark):
    rows = [
        (1, "v", -0.5, " first "),
        (2, "v", -0.5, "second"),
        (3, "v", 0.9, "best"),
        (4, "w", math.nan, "none"),
    ]
    inputs = make_inputs(
        spark, "scored_comments", "line_id video_id compound text", *rows
    )
    result = engagement.sentiment_extremes(spark, inputs)
    assert sorted(result.collect()) == [
        ("v", -0.5, "first", 0.9, "best"),
        ("w", 1, "", -1, ""),
    ]


def test_comment_coverage_spans_first_to_last_crawled_video(spark):
    inputs = make_inputs(
        spark, "videos", "row_index video_id", *enumerate("abcdeb", start=1)
    )
    inputs |= make_inputs(
        spark, "scored_comments", "line_id video_id", (1, "b"), (2, "b"), (3, "d")
    )
    assert sorted(
        row.file_line
        for row in engagement.comment_coverage_bounds(spark, inputs).collect()
    ) == [3, 5]
    assert [
        row.video_id
        for row in engagement.comment_coverage_gaps(spark, inputs).collect()
    ] == ["c"]


@pytest.mark.parametrize("count", [5, 600])
def test_median_distance_is_computed_per_seed_within_its_group(spark, count):
    points_df = spark.range(1, count + 1).selectExpr(
        "id AS seed_no", "array(double(id)) AS point"
    )
    medians = dict(median_distances(points_df, count, partners=4).collect())
    num_groups = count // 5
    assert len(medians) == count
    assert (medians[1], medians[1 + 2 * num_groups]) == pytest.approx(
        (2.5 * num_groups, 1.5 * num_groups)
    )
