"""Check that query plans scale to large tables: column pruning, partial aggregation before shuffles and parallelism."""

import re

import pytest

from tests.support import get_physical_plan
from thumbcast.models.partitions import partition_for_training
from thumbcast.operators import ingestion
from thumbcast.operators.moments import masked_moments
from thumbcast.plans import engagement, evaluation, preparation
from thumbcast.sources.tables import load


def test_sentiment_rollup_prunes_text_column_and_shuffles_only_partial_aggregates(
    spark, small_data
):
    plan = get_physical_plan(engagement.video_sentiment(spark, small_data))
    assert "text" not in re.search(r"ReadSchema: (.*)", plan)[1]
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_avg"
    )


def test_payloads_are_parsed_once_and_aggregated_before_shuffle(spark, small_data):
    plan = get_physical_plan(
        ingestion.get_latest_metadata(load(spark, small_data, "metadata_fetches"))
    )
    assert plan.count("from_json") == 1 and plan.index("Exchange") < plan.index(
        "partial_max_by"
    )


def test_top_k_limit_is_applied_before_shuffle(spark, small_data):
    plan = get_physical_plan(evaluation.largest_errors(spark, small_data))
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


@pytest.mark.parametrize(
    "job", [preparation.split_chronological, evaluation.residual_qq]
)
def test_plan_avoids_single_partition_and_cross_joins(spark, small_data, job):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian",
        get_physical_plan(job(spark, small_data)),
    )


def test_correlations_generate_one_row_per_column_not_per_pair(spark):
    moments_df = masked_moments(
        spark.range(9).selectExpr("array(double(id), 1D, 2D, NULL) AS row"), 4
    )
    assert (
        get_physical_plan(moments_df).count("Generate") == 1 and moments_df.count() == 3
    )


@pytest.mark.parametrize("rows", [10, 2_500, 2_501, 100_000])
def test_iterative_training_uses_multiple_partitions_at_every_size(spark, rows):
    assert (
        partition_for_training(spark.range(rows), "id", rows).rdd.getNumPartitions() > 1
    )
