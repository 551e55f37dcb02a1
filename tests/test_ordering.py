"""Test row numbering, quantiles, salted joins and splits across many partitions against brute-force results."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tests.support import assert_same_rows, session_settings
from thumbcast.frames import create_local_df
from thumbcast.operators import skew, splits
from thumbcast.operators.ordering import (
    filter_row_range,
    sample_n,
    top_k,
    with_ordinal,
    with_running_totals,
)
from thumbcast.operators.quantiles import exact_quantiles
from thumbcast.operators.skew import skew_join
from thumbcast.plans import preparation


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs behave like large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def sizes(df, column):
    return dict(df.groupBy(column).count().collect())


def max_partition_fraction(df):
    partition_sizes = sizes(df.withColumn("task", spark_partition_id()), "task")
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_skewed_group_is_numbered_across_partitions(spark):
    rows = [
        (key, [None, "hot", "hot", f"g{key % 7}"][key % 4], key * 37 % 11)
        for key in range(2_000)
    ]
    numbered_df = with_ordinal(
        create_local_df(spark, rows, "key INT, name STRING, value INT"),
        [desc("value"), "key"],
        ["name"],
    )

    running_counts = Counter()
    group_sizes = Counter(name for _, name, _ in rows)
    expected = []
    for key, name, value in sorted(rows, key=lambda row: (-row[2], row[0])):
        running_counts[name] += 1
        expected.append((key, name, value, running_counts[name], group_sizes[name]))
    assert sorted(map(tuple, numbered_df.collect())) == sorted(expected)
    assert max_partition_fraction(numbered_df) < 0.25


def test_empty_input_returns_no_ordinals_or_quantiles(spark):
    empty_df = create_local_df(spark, [], "value DOUBLE")
    assert with_ordinal(empty_df, ["value"]).isEmpty()
    assert exact_quantiles(empty_df, "value", {"median": 0.5}).isEmpty()


@pytest.mark.parametrize(
    "max_cells", [200_000, 3_000, 10], ids=["fine cells", "coarse cells", "sorted"]
)
def test_quantiles_are_exact(spark, max_cells):
    rng = np.random.default_rng(0)
    samples = {
        "long tail": rng.lognormal(3, 3, 3_000) * rng.choice([-1, 1], 3_000),
        "one third tied": np.r_[np.full(1_000, 2.5), rng.normal(2.5, 1, 2_000)],
        "adjacent doubles": 1 + np.r_[np.arange(999) * 2.0**-52, 0.01],
        "extremes": np.array([-1e300, -5e-324, 0.0, 5e-324, 1e300]),
        None: np.array([7.0]),
    }
    rows = [
        (name, float(value))
        for name, values in samples.items()
        for value in [*values, np.nan, np.inf]
    ]
    df = create_local_df(
        spark, [*rows, ("nothing finite", None)], "name STRING, value DOUBLE"
    ).repartition(5)
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 1]
    actual = exact_quantiles(
        df,
        "value",
        {f"q{index}": p for index, p in enumerate(probabilities)},
        ["name"],
        max_cells,
    )

    actual = {row[0]: row[1:] for row in actual.collect()}
    assert actual.keys() == samples.keys()
    for name, values in samples.items():
        assert actual[name] == pytest.approx(
            (len(values), *np.quantile(values, probabilities)), rel=1e-11, abs=0
        )
    assert actual["adjacent doubles"][4] == np.median(samples["adjacent doubles"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    left = spark.range(6_000, numPartitions=16).withColumn("key", join_key)
    right = spark.range(300).selectExpr("id AS key", "-id AS v")
    assert_same_rows(
        skew_join(left, right, "key", how, hot_rows=100), left.join(right, "key", how)
    )


def test_salting_distributes_hot_key_on_either_join_side(spark):
    skewed_df = spark.range(8_000, numPartitions=32).selectExpr(
        "id", "if(id % 4 = 0, id, 0) AS key"
    )
    uniform_df = spark.range(500).selectExpr("id % 250 AS key", "id AS v")
    assert max_partition_fraction(skewed_df.join(uniform_df, "key")) > 0.9
    for left, right in ((skewed_df, uniform_df), (uniform_df, skewed_df)):
        salted_df = skew_join(
            left, right, "key", "inner", many_to_many=True, hot_rows=100
        )
        assert max_partition_fraction(salted_df) < 0.35
        assert_same_rows(salted_df, left.join(right, "key"))


def test_key_is_salted_by_join_output_size_even_in_single_partition(spark):
    df = spark.range(2_400, numPartitions=8).where("id < 300")
    left, right = (
        df.selectExpr(f"id AS {name}", "if(id < 200, 0, id) AS key") for name in "ab"
    )
    salted_df = skew_join(left, right, "key", "inner", many_to_many=True, hot_rows=500)
    assert max_partition_fraction(salted_df) < 0.35
    assert salted_df.count() == salted_df.distinct().count() == 200 * 200 + 100

    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            max_partition_fraction(
                skew_join(
                    left, right.select("key").distinct(), "key", "left", hot_rows=10
                )
            )
            < 0.35
        )


def test_salt_count_scales_with_row_count_for_thousands_of_hot_keys(spark):
    left = spark.range(30_000).selectExpr(
        "id", "if(id < 25000, id % 2500, if(id < 29000, -1, id)) AS key"
    )
    _, replicated_df, _ = skew._salt(
        left, left.select("key").distinct(), "key", hot_rows=10
    )
    salt_counts = dict(replicated_df.groupBy("key").count().collect())
    assert salt_counts == {-1: 800} | dict.fromkeys(range(2_500), 2) | dict.fromkeys(
        range(29_000, 30_000), 1
    )


def test_running_totals_of_skewed_group_span_partitions(spark):
    rows = [
        (key, [None, "hot", "hot", f"g{key % 7}"][key % 4], key % 5 or None)
        for key in range(400)
    ]
    df = create_local_df(spark, rows, "key INT, name STRING, v BIGINT")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = {
            row.key: row.v_before
            for row in with_running_totals(df, ["v"], ["key"], ["name"]).collect()
        }
    assert actual == {
        key: sum(v or 0 for _, group, v in rows[:key] if group == name) or None
        for key, name, _ in rows
    }


@pytest.mark.parametrize("threshold", ["1000", "1"], ids=["cut per task", "numbered"])
def test_top_k_breaks_ties_by_key(spark, threshold):
    df = create_local_df(
        spark,
        [(1, "a", -5.0), (2, "a", 5.0), (3, "a", 1.0), (4, "b", None)],
        "key INT, name STRING, v DOUBLE",
    )
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = top_k(df, "v", 2, "key", ["name"], absolute=True)
        assert {row.key: row["rank"] for row in top_df.collect()} == {1: 1, 2: 2, 4: 1}


def test_row_range_bounds_are_inclusive_and_validated(spark):
    assert [
        row.id for row in filter_row_range(spark.range(1, 9), "id", 3, 4).collect()
    ] == [3, 4]
    for start, end in ((0, 4), (5, 4), (None, 0)):
        with pytest.raises(ValueError, match="range"):
            filter_row_range(spark.range(9), "id", start, end)


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    def sample_ids(df, seed):
        return {row.id for row in sample_n(df, 2_000, "id", seed).collect()}

    sample = sample_ids(spark.range(40_000), 42)
    assert len(sample) == 2_000
    assert all(
        400 < count < 600 for count in Counter(key // 10_000 for key in sample).values()
    )
    assert (
        sample
        == sample_ids(spark.range(40_000).repartition(3), 42)
        != sample_ids(spark.range(40_000), 43)
    )
    assert sample_ids(spark.range(5), 42) == set(range(5))


@pytest.mark.parametrize(
    ("rule", "n", "expected"),
    [
        (splits.NestedHoldout(), 30_867, (23_150, 3_086, 4_631)),
        (splits.SequentialHoldout(), 29_071, (21_802, 2_908, 4_361)),
        (splits.TrainValidationFractions(), 19, (14, 1, 4)),
        (splits.TrainValidationFractions(cumulative=True), 19, (14, 2, 3)),
        (splits.SPLIT_70_15_15, 19, (13, 3, 3)),
    ],
)
def test_split_sizes_are_exact(spark, rule, n, expected):
    actual = sizes(splits.split_random(spark.range(n), "id", rule), "split")
    assert (actual["train"], actual["validation"], actual["test"]) == expected


def test_random_split_is_independent_of_partitioning_and_key_order(spark):
    def run_split(df):
        result = preparation.split_random_with_folds(spark, {"training_videos": df})
        return result.toPandas().set_index("row_no").sort_index()

    input_df = spark.range(1_003).toDF("row_no")
    result = run_split(input_df)
    pd.testing.assert_frame_equal(
        result, run_split(input_df.repartition(5).sortWithinPartitions(desc("row_no")))
    )
    assert result.fold.value_counts().sort_index().tolist() == [151, 151, 150, 150, 150]
    assert result.fold.notna().equals(result.split == "train")
    assert abs(np.corrcoef(result.index, result.split == "train")[0, 1]) < 0.1


@pytest.mark.parametrize("n", [3, 13])
def test_contiguous_folds_assign_extra_rows_to_first_folds(spark, n):
    folds = [
        row.fold
        for row in sorted(
            splits.assign_folds(spark.range(n), "id", 5, shuffle=False).collect()
        )
    ]
    assert folds == [
        fold
        for fold, indices in enumerate(np.array_split(range(n), 5))
        for _ in indices
    ]


def test_stratified_folds_distribute_each_stratum_evenly(spark):
    folds_df = splits.assign_folds(
        spark.range(100).withColumn("rare", col("id") < 9), "id", 3, strata="rare"
    )
    assert sizes(folds_df.where("rare"), "fold") == {0: 3, 1: 3, 2: 3}


def test_stratified_split_preserves_decile_proportions(spark, odd_data):
    result = preparation.split_stratified(spark, odd_data).toPandas()

    def assign_deciles(pdf):
        edges = np.unique(np.quantile(pdf.pct, np.arange(1, 10) / 10))
        return np.searchsorted(edges[edges > pdf.pct.min()], pdf.pct, side="left")

    assert result.row_no.is_unique
    assert (result.decile == assign_deciles(result)).all()
    for pdf, split_name, fraction in (
        (result, "test", 0.15),
        (result[result.split != "test"], "validation", 0.1764),
    ):
        split_mask = pdf.split == split_name
        assert split_mask.sum() == np.ceil(fraction * len(pdf))
        per_decile = split_mask.groupby(assign_deciles(pdf))
        assert (abs(per_decile.sum() - per_decile.size() * split_mask.mean()) < 1).all()
