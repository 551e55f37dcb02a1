"""Tests for data cleaning, derived features and table job options."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_expression, table
from thumbcast.columns import FEATURE_TIERS
from thumbcast.frames import create_local_df
from thumbcast.operators import cleaning, features, ingestion, preparation
from thumbcast.operators.engagement import join_metadata
from thumbcast.operators.profile import distinct_counts, null_profile
from thumbcast.plans import engagement, profiling
from thumbcast.sources.runs import find_latest_run


def collect_tuples(df):
    return list(map(tuple, df.collect()))


def test_columns_are_resolved_by_name_then_by_keyword(spark):
    df = create_local_df(
        spark,
        [("k", "t", 1, 2)],
        "`my.video.id` STRING, Body STRING, dislike_total INT, thumbs INT",
    )
    conformed_df = cleaning.conform_columns(
        df, {"video_id": None, "text": None, "target": None, "likes": "thumbs"}
    )
    assert conformed_df.first().asDict() == {
        "video_id": "k",
        "text": "t",
        "target": 1,
        "likes": 2,
    }
    with pytest.raises(ValueError, match="no duration column"):
        cleaning.conform_columns(df, {"duration": None})


def test_categories_are_trimmed_then_html_unescaped_once(spark):
    values = [
        " Film &amp; Animation ",
        "&amp;amp;",
        "None",
        "none",
        "R&D",
        "&#32;",
        None,
    ]
    cleaned_df = cleaning.clean_category(
        create_local_df(spark, [(value,) for value in values], "genre STRING"), "genre"
    )
    assert [row.genre for row in cleaned_df.collect()] == [
        "Film & Animation",
        "&amp;",
        None,
        "none",
        "R&D",
        " ",
        None,
    ]


def test_numbers_are_coerced_with_a_default(spark):
    df = create_local_df(
        spark,
        [("#NUM!", math.inf), ("397.9", -2.7), (None, math.nan)],
        "a STRING, b DOUBLE",
    )
    assert collect_tuples(cleaning.coerce_numeric(df, ["a", "b"], 0, integer=True)) == [
        (0, 0),
        (397, -2),
        (0, 0),
    ]


def test_align_features_adds_missing_columns_and_preserves_nulls(spark):
    df = create_local_df(spark, [(1, None, "x")], "key INT, b DOUBLE, extra STRING")
    assert cleaning.align_features(df, ["a", "b"], keep=["key"]).first().asDict() == {
        "key": 1,
        "a": 0,
        "b": None,
    }


def test_union_tagged_matches_columns_by_name(spark):
    dfs_by_tag = {
        "one": create_local_df(spark, [(1, 2)], "a INT, b INT"),
        "two": create_local_df(spark, [(3,)], "b INT"),
    }
    assert collect_tuples(cleaning.union_tagged(dfs_by_tag, "tag")) == [
        (1, 2, "one"),
        (None, 3, "two"),
    ]


def test_approval_class_boundaries(spark):
    assert evaluate_expression(
        spark, features.approval_class("value"), [0.329, 0.33, 0.67, 0.671], "DOUBLE"
    ) == [-1, 0, 0, 1]
    df = create_local_df(
        spark,
        [(percentage,) for percentage in (-5.0, 20.0, 20.1, 80.0, 140.0, None)],
        "like_percentage DOUBLE",
    )
    assert [row.approval_class for row in features.add_approval_bins(df).collect()] == [
        0,
        0,
        1,
        3,
        4,
        None,
    ]


def test_log_features_and_smoothed_ratios(spark):
    df = table(
        spark,
        "videos",
        {
            "view_count": 1_355_784,
            "likes": 23_342,
            "dislikes": 955,
            "comment_count": 2_086,
        },
    )
    features_df = features.add_log_features(
        features.add_engagement_ratios(df, "add_one"), ["likes", "view_like_ratio"]
    )
    row = features.add_log_features(features_df, ["comment_count"], "log10").first()
    actual = (
        row.log_likes,
        row.view_like_ratio,
        row.log_view_like_ratio,
        row.log_comment_count,
    )
    assert actual == pytest.approx((10.05805243, 58.08096646, 4.078908816, 3.319314304))


@pytest.mark.parametrize(
    ("strategy", "fills"),
    [
        ("median", (2, 2, 0)),
        ("mean", (3, 3, 0)),
        ("mixed", (2, 0, 0)),
        (-1, (-1, -1, -1)),
    ],
)
def test_imputation_strategies(spark, strategy, fills):
    df = create_local_df(
        spark,
        [(x, x, None) for x in (1.0, 2.0, 6.0, math.inf)],
        "a DOUBLE, log_a DOUBLE, empty DOUBLE",
    )
    assert (
        collect_tuples(
            preparation.impute(
                df, preparation.fit_fill_values(df, df.columns, strategy)
            )
        )[-1]
        == fills
    )


def test_constant_columns_use_unit_scale_and_all_null_columns_stay_null(spark):
    df = create_local_df(spark, [(0.1, None)] * 7, "constant DOUBLE, empty DOUBLE")
    scaling = preparation.fit_scaling(df, df.columns)
    assert scaling == {"constant": (0.1, 1.0)}
    assert set(collect_tuples(preparation.standardize(df, df.columns, scaling))) == {
        (0.0, None)
    }


def test_training_categories_get_distinct_indices_and_unseen_categories_share_one(
    spark,
):
    def make_channels_df(*values):
        return create_local_df(
            spark, [(value, 1.0) for value in values], "channel STRING, x DOUBLE"
        )

    train_df = make_channels_df("b", "b", "a", "a", None, None, "c")
    fitted = preparation.Preparation.fit(train_df, ["x"], categories=["channel"])
    indexed_df = make_channels_df("a", "b", None, "c", "new", "other").select(
        fitted.inputs["channel"]
    )
    assert collect_tuples(indexed_df) == [(0,), (1,), (3,), (2,), (4,), (4,)]
    assert (
        len(
            preparation.Preparation.fit(
                spark.range(1500), [], indicators=["id"]
            ).input_names
        )
        == 1500
    )


def test_distinct_counts_and_null_profile(spark):
    df = create_local_df(spark, [(0.0,), (-0.0,), (math.nan,), (None,)], "x DOUBLE")
    assert (
        distinct_counts(df, ["x"]),
        distinct_counts(df, ["x"], count_null=True),
    ) == ({"x": 2}, {"x": 3})
    assert collect_tuples(null_profile(df, ["x", "y"])) == [
        ("x", True, "double", 2, 4, 50.0),
        ("y", False, None, None, 4, None),
    ]


def test_work_list_applies_row_range_and_limit(spark):
    videos_df = table(
        spark,
        "videos",
        *(
            {"row_index": index, "video_id": letter * 11}
            for index, letter in enumerate("abacd", 1)
        ),
    )
    assert collect_tuples(
        ingestion.build_work_list(videos_df, start=2, end=5, limit=2)
    ) == [("b" * 11, 2, "video_id"), ("a" * 11, 3, "video_id")]


def test_join_metadata_resolves_column_aliases_and_keeps_duplicate_matches(spark):
    videos_df = create_local_df(spark, [("k",), ("",), (None,), ("lost",)], "ID STRING")
    metadata_df = create_local_df(
        spark,
        [("k", 5.0), ("k", 5.0), ("", 1.0), (None, 1.0)],
        "`Video ID` STRING, Length DOUBLE",
    )
    assert collect_tuples(join_metadata(videos_df, metadata_df)) == [
        ("k", 5.0),
        ("k", 5.0),
    ]
    with pytest.raises(ValueError, match="no duration or genre column"):
        join_metadata(videos_df, videos_df)


def test_feature_table_supports_tiers_and_reports_target_leakage(
    spark, small_data, output
):
    options = {
        "tier": "tier3_linear",
        "extra_features": ["dislike_like_ratio"],
        "as_of": datetime(2034, 1, 1),
    }
    features_df = engagement.build_feature_table(spark, small_data, output, **options)
    assert features_df.columns[6:] == [
        *FEATURE_TIERS["tier3_linear"],
        "dislike_like_ratio",
    ]
    assert features_df.agg(F.max("age")).first()[0] > 3_650
    assert find_latest_run(spark, output).figures["leaking_features"] == [
        "dislike_like_ratio"
    ]
    with pytest.raises(ValueError, match="unknown feature tier"):
        engagement.build_feature_table(spark, small_data, tier="tier4")


def test_check_training_table_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="log_dislikes, likes"):
        profiling.check_training_table(
            spark,
            {
                "training_videos": table(spark, "training_videos").drop(
                    "likes", "log_dislikes"
                )
            },
        )
