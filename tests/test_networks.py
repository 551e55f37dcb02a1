"""Test neural network gradients against finite differences, and held-out accuracy after distributed training."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from tests.support import r_squared
from thumbcast.models import backprop, partitions
from thumbcast.models.network import Network, NetworkTrainer, sample_network_configs
from thumbcast.sources.tables import load


@pytest.mark.parametrize("dropout", [0.0, 0.4])
def test_gradient_matches_finite_differences(dropout):
    rng = np.random.default_rng(0)
    widths = (3, 5, 4, 1)
    flat_params = rng.normal(size=backprop.initialize_state(widths, rng).shape[1])
    x, y = rng.normal(size=(7, 3)), rng.normal(size=7)

    def loss_and_grad(params):
        return backprop.loss_gradient(
            params, widths, x, y, dropout, np.random.default_rng(1)
        )

    numerical_grad = [
        (loss_and_grad(flat_params + step)[0] - loss_and_grad(flat_params - step)[0])
        / 2e-6
        for step in np.eye(len(flat_params)) * 1e-6
    ]
    assert loss_and_grad(flat_params)[1] == pytest.approx(numerical_grad, abs=1e-5)


def test_sampled_configs_are_within_search_space():
    for config in sample_network_configs(200, max_epochs=1, patience=1):
        assert 1 <= len(config.units) <= 4 and all(
            units % 64 == 0 and units <= 512 for units in config.units
        )
        assert 0 <= config.dropout <= 0.5 and 1e-5 <= config.learning_rate <= 1e-2


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_batched_replicas_share_gradient_calls_and_match_individual_runs(
    dropout, monkeypatch
):
    widths = (3, 8, 4, 1)
    options = {"learning_rate": 0.01, "batch_size": 16, "dropout": dropout}
    state = backprop.initialize_state(widths, np.random.default_rng(0))
    calls = []
    original_loss_gradient = backprop.loss_gradient

    def run_replicas(*sizes):
        sizes_and_rngs = zip(sizes, map(np.random.default_rng, sizes))
        replicas = [
            backprop.Replica(
                rng.random((n, 3), "f"), rng.random(n, "f"), rng.permutation(n), rng
            )
            for n, rng in sizes_and_rngs
        ]
        return backprop.run_epoch(state, 5.0, widths, replicas, **options)

    individual_results = [run_replicas(size)[0] for size in (160, 165, 180)]
    np.testing.assert_equal(
        run_replicas(0, 160), [(state, 5.0, 0.0), individual_results[0]]
    )
    monkeypatch.setattr(
        backprop,
        "loss_gradient",
        lambda *args: calls.append(1) or original_loss_gradient(*args),
    )
    np.testing.assert_equal(run_replicas(160, 165, 180), individual_results)
    assert [steps for _, steps, _ in individual_results] == [15, 16, 17] and len(
        calls
    ) == 10 + 1 + 2


def test_smaller_core_fraction_uses_fewer_tasks_and_yields_same_model(
    spark, monkeypatch
):
    monkeypatch.setattr(partitions, "MAX_PARTITION_ROWS", 100)
    df = spark.range(600).selectExpr(
        "id", "sin(id) AS x", "3 * sin(id) AS y", "int(id % 5) AS fold"
    )
    config = Network(units=(8, 4), batch_size=16, max_epochs=2)
    fraction_per_core = 1 / spark.sparkContext.defaultParallelism
    with NetworkTrainer(df, ["x"], ["y"], "id") as trainer:
        assert [
            trainer._task_shares(
                (1, 8, 4, 1), 16, cores * fraction_per_core
            ).getNumPartitions()
            for cores in (6, 1)
        ] == [6, 2]
        (multi_core_fit,), (single_core_fit,) = (
            trainer.fit(config, [("y", 0)], cores * fraction_per_core)
            for cores in (6, 1)
        )
    assert (
        single_core_fit.history == multi_core_fit.history
        and (single_core_fit.model.weights == multi_core_fit.model.weights).all()
    )


def test_only_best_weights_are_collected_to_driver(spark, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_PARTITION_ROWS", 100)
    monkeypatch.setattr("thumbcast.models.network._FAN_IN", 2, raising=False)
    monkeypatch.setattr("thumbcast.models.network._TASK_STATE_BYTES", 1, raising=False)
    df = spark.range(300).selectExpr(
        "id", "sin(id) AS x", "3 * sin(id) AS y", "int(id % 2) AS fold"
    )
    collected_sizes = []
    original_collect = RDD.collect

    def collect_and_record_size(rdd):
        collected_sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    with NetworkTrainer(df, ["x"], ["y"], "id") as trainer:
        fits = trainer.fit(
            Network(units=(128, 128), max_epochs=3), [("y", 0), ("y", 1)]
        )
    assert sum(collected_sizes) < 1.1 * sum(fit.model.weights.nbytes for fit in fits)
    for fold, fit in enumerate(fits):
        held_out_df = fit.model.predict(df.filter(f"fold = {fold}"))
        assert held_out_df.selectExpr("avg(pow(y - prediction, 2))").first()[
            0
        ] == pytest.approx(fit.loss, rel=1e-3)
