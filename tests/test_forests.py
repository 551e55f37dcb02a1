"""Test random forests against exhaustive split search on each bootstrap sample, and for partition independence."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows
from thumbcast.models import forest_growth, trees
from thumbcast.models.scoring import load_model
from thumbcast.models.trees import ForestSettings, fit_forest
from thumbcast.operators.preparation import Preparation

SETTINGS = ForestSettings(trees=3, depth=6, min_leaf_rows=2)
PREPARATION = Preparation(
    {"a": 0.0, "b": 0.0}, categories={"genre": [0, 1, 2, 3, None]}
)


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(600).selectExpr(
        "id AS key", "sin(id) AS a", "cos(7 * id) AS b", "nullif(id % 5, 4) AS genre"
    )
    return df.withColumn(
        "y", expr("pmod(hash(genre), 3) * (1 + a) + b * b + sin(11 * key) / 4 - 2")
    )


def test_each_node_uses_best_split_for_its_bootstrap_sample(table, monkeypatch):
    captured = {}

    def capture_forest_and_interrupt(spark, blocks, count, n_trees, rules, task_bytes):
        forest = forest_growth.grow_forest(
            spark, blocks, count, n_trees, rules, task_bytes
        )
        captured.update(blocks=blocks.collect(), rules=rules, grown=forest)
        raise InterruptedError

    monkeypatch.setattr(trees, "grow_forest", capture_forest_and_interrupt)
    with pytest.raises(InterruptedError):
        fit_forest(table, PREPARATION, "y", "key", SETTINGS)

    def compute_gain(mask, left_mask):
        child_labels = y[mask & left_mask], y[mask & ~left_mask]
        if min(map(len, child_labels)) < SETTINGS.min_leaf_rows:
            return 0
        return y[mask].var() * mask.sum() - sum(
            labels.var() * len(labels) for labels in child_labels
        )

    assert len({tree.rows[0] for tree in captured["grown"]}) > 1
    for tree_index, tree in enumerate(captured["grown"]):
        samples = [
            captured["rules"].sample(tree_index, block) for block in captured["blocks"]
        ]
        bins, y, bootstrap_counts = (
            np.concatenate(fields, axis=-1) for fields in zip(*samples)
        )
        assert 330 < len(y) < 430 and 520 < bootstrap_counts.sum() < 680
        bins, y = np.repeat(bins, bootstrap_counts, axis=1), np.repeat(
            y, bootstrap_counts
        )
        splits = [
            feature_bins <= edge for feature_bins in bins[:2] for edge in range(64)
        ]
        splits += [
            np.isin(bins[2], subset)
            for size in (1, 2)
            for subset in combinations(range(5), size)
        ]
        node_masks = {1: np.ones(len(y), bool)}
        for path, row_count, value, feature_index, threshold, actual_gain in zip(
            *tree[:6]
        ):
            mask = node_masks.pop(path)
            best_gain = (
                max(compute_gain(mask, split) for split in splits)
                if path < 2**SETTINGS.depth
                else 0
            )
            assert (row_count, value, actual_gain) == pytest.approx(
                (mask.sum(), y[mask].mean(), best_gain), abs=1e-8
            )
            if feature_index >= 0:
                left_levels = tree.left_levels[tree.left_levels >> 32 == path] % 2**32
                left_mask = (
                    np.isin(bins[feature_index], left_levels)
                    if feature_index == 2
                    else bins[feature_index] <= threshold
                )
                node_masks[2 * path], node_masks[2 * path + 1] = (
                    mask & left_mask,
                    mask & ~left_mask,
                )
                assert compute_gain(mask, left_mask) == pytest.approx(
                    best_gain, abs=1e-8
                )
        assert not node_masks


def test_local_subtree_growth_skips_passes_and_matches_distributed_growth(
    table, monkeypatch
):
    passes = []
    run_pass = forest_growth._split_large_leaves
    monkeypatch.setattr(
        forest_growth,
        "_split_large_leaves",
        lambda *args: passes.append(1) or run_pass(*args),
    )
    settings = replace(SETTINGS, depth=10, column_share=0.6)
    local_model = fit_forest(table, PREPARATION, "y", "key", settings)
    assert (
        2 <= len(passes) <= 6
        and max(tree.path[-1] for tree in local_model.trees) >= 2**10
    )
    distributed_model = fit_forest(
        table.repartition(3), PREPARATION, "y", "key", replace(settings, memory_mb=0)
    )
    for local_tree, distributed_tree in zip(
        local_model.trees, distributed_model.trees, strict=True
    ):
        np.testing.assert_array_equal(local_tree[:6], distributed_tree[:6])
        assert sorted(local_tree.left_levels) == sorted(distributed_tree.left_levels)


def test_outlier_label_causes_no_precision_loss_and_model_round_trips(
    spark, table, output
):
    outlier_df = table.withColumn("y", expr("if(key = 0, 1e18, y)"))
    model = fit_forest(outlier_df, PREPARATION, "y", "key", ForestSettings(trees=20))
    assert (
        model.predict(outlier_df).selectExpr("median(abs(prediction - y))").first()[0]
        < 0.2
    )
    model.save(spark, output)
    assert_same_rows(
        load_model(spark, output).predict(table), model.predict(table), tolerance=0
    )


def test_single_training_row_gives_constant_predictions(table):
    model = fit_forest(
        table.filter("key = 0"), PREPARATION, "y", "key", ForestSettings(trees=10)
    )
    assert {row.prediction for row in model.predict(table).collect()} == {
        table.first().y
    }
    assert set(model.importances().values()) == {0}
