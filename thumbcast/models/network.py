"""Data-parallel training of regression neural networks, for which MLlib has no estimator.

Each epoch is a single pass, regardless of table size. Every partition starts from the same weights and trains on its
own rows once; the results are averaged, weighted by row count, in a tree reduction (McDonald, Hall and Mann, 2010).
Between epochs the weights are stored in a checkpointed RDD, so losing an executor only requires recomputing its part of
the current epoch, and the driver collects only the losses and the best weights.
"""

import io
import math
import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, pandas_udf, struct

from thumbcast import files
from thumbcast.models import backprop
from thumbcast.models.base import Model
from thumbcast.models.partitions import (
    MAX_PARTITION_ROWS,
    MIN_PARTITIONS,
    partition_for_training,
)
from thumbcast.operators.preparation import Preparation, fit_scaling
from thumbcast.workspace import checkpoint, release_checkpoint

# Serialise backprop with the task closure, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(backprop)

# The search space for network architectures and training hyperparameters.
LAYER_COUNTS = range(1, 5)
LAYER_WIDTHS = range(64, 513, 64)
DROPOUT_RANGE = (0.0, 0.5)
LEARNING_RATE_RANGE = (1e-5, 1e-2)
BATCH_SIZES = (64, 128, 256, 512)

# Number of folds in the training data, one of which is held out for early stopping.
STOPPING_FOLDS = 10

_WEIGHTS_FILE = "weights.npy"

# Networks share a task until their states reach this size, and each reducer sums the states of _FAN_IN partitions.
_TASK_STATE_BYTES = 8 << 20
_FAN_IN = 16
# Partitions share a task as long as their combined states and activations fit in the CPU cache.
_STACKED_BYTES = 512 << 10


@dataclass(frozen=True)
class Network:
    """Hidden layer widths and hyperparameters. Training stops early after ``patience`` epochs without a lower loss."""

    units: tuple[int, ...] = (64, 32)
    dropout: float = 0.0
    learning_rate: float = 1e-3
    batch_size: int = 64
    max_epochs: int = 500
    patience: int = 10
    seed: int = 42

    @property
    def cost(self) -> int:
        """The number of weights between hidden layers, a proxy for training time per epoch."""
        return sum(inputs * outputs for inputs, outputs in pairwise(self.units))


def sample_network_configs(
    count: int, max_epochs: int, patience: int, seed: int = 42
) -> list[Network]:
    """Sample configurations from the search space with a fixed seed. The learning rate is log-uniform."""
    if count < 1:
        raise ValueError("a search needs at least one trial")
    rng = random.Random(seed)
    return [
        Network(
            units=tuple(rng.choices(LAYER_WIDTHS, k=rng.choice(LAYER_COUNTS))),
            dropout=rng.uniform(*DROPOUT_RANGE),
            learning_rate=math.exp(rng.uniform(*map(math.log, LEARNING_RATE_RANGE))),
            batch_size=rng.choice(BATCH_SIZES),
            max_epochs=max_epochs,
            patience=patience,
            seed=seed,
        )
        for _ in range(count)
    ]


@dataclass(frozen=True)
class NetworkModel(Model):
    """A trained network. ``target_scaling`` converts its standardised output back to the target's original scale."""

    kind = "network"
    widths: Sequence[int]
    target_scaling: Sequence[float]
    weights: np.ndarray

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        weights = self.weights.astype(np.float64)
        widths = self.widths

        @pandas_udf("double")
        def predict_batch(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(backprop.forward(weights, widths, inputs.to_numpy()))

        mean, scale = self.target_scaling
        return df.withColumn(
            name,
            predict_batch(struct(*self.preparation.inputs.values())) * scale + mean,
        )

    def _save_parameters(self, spark: SparkSession, path: str) -> dict[str, Any]:
        buffer = io.BytesIO()
        np.save(buffer, self.weights)
        files.write_bytes(spark, f"{path}/{_WEIGHTS_FILE}", buffer.getvalue())
        return {
            "widths": list(self.widths),
            "target_scaling": list(self.target_scaling),
        }

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        preparation: Preparation,
        parameters: dict[str, Any],
    ) -> Model:
        weights = np.load(
            io.BytesIO(files.read_bytes(spark, f"{path}/{_WEIGHTS_FILE}"))
        )
        return cls(preparation, weights=weights, **parameters)


@dataclass
class NetworkFit:
    """The model from the best epoch, its held-out mean squared error, and the per-epoch loss history."""

    model: NetworkModel | None = None
    loss: float = math.inf
    best_epoch: int = 0
    history: list[dict] = field(default_factory=list)


class NetworkTrainer:
    """A context manager that trains networks on rows cached on the executors as one matrix per partition.

    Each matrix is sorted by fold, so a fold can be held out without copying data.
    The input must have a unique ``key``, finite ``targets`` and an integer ``fold`` column.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str],
        targets: Sequence[str],
        key: str,
    ):
        self._spark = train.sparkSession
        self.count = train.count()
        if self.count < 2:
            raise ValueError("there are too few training rows")
        self.preparation = Preparation.fit(train, features).standardized_on(train)
        self._target_scaling = fit_scaling(train, targets)
        scaled_targets = [
            (col(name) - mean) / scale
            for name, (mean, scale) in self._target_scaling.items()
        ]
        partitioned_df = partition_for_training(
            train.select(key, "fold", *features, *targets), key, self.count
        )
        values = array(*self.preparation.inputs.values(), *scaled_targets, "fold").cast(
            "array<float>"
        )
        df = partitioned_df.select(values.alias("values"))
        n_columns = len(features) + len(targets) + 1

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"block": [batch[0].flatten().to_numpy().tobytes()]}
                )

        def to_matrix(
            partition: int, blocks: Iterable[Row]
        ) -> Iterator[tuple[int, np.ndarray]]:
            matrix = np.frombuffer(
                b"".join(row.block for row in blocks), np.float32
            ).reshape(-1, n_columns)
            yield partition, matrix[np.argsort(matrix[:, -1], kind="stable")]

        self._matrices = checkpoint(
            df.mapInArrow(to_blocks, "block binary")
        ).rdd.mapPartitionsWithIndex(to_matrix)

    def __enter__(self) -> "NetworkTrainer":
        self._matrices.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._matrices.unpersist()

    def fit(
        self,
        settings: Network,
        problems: Sequence[tuple[str, int]],
        core_share: float = 1.0,
    ) -> list[NetworkFit]:
        """Train one network per ``(target, held-out fold)`` pair. Active networks share one Spark job per epoch.

        Concurrent calls each pass their fraction of the cluster as ``core_share``, which does not affect the results.
        """
        widths = (len(self.preparation.input_names), *settings.units, 1)
        target_folds = (
            (widths[0] + list(self._target_scaling).index(target), fold)
            for target, fold in problems
        )
        active = dict(enumerate(target_folds))
        fits = [NetworkFit() for _ in problems]
        scalings = [self._target_scaling[target] for target, _ in problems]
        states = {0: self._initial_states(widths, settings.seed, len(problems))}
        train_losses = {}
        shards = self._task_shares(widths, settings.batch_size, core_share)
        try:
            # Each job computes the previous epoch's held-out loss before training the next epoch.
            for epoch in range(settings.max_epochs + 1):
                states[epoch + 1], metrics = self._run_epoch(
                    settings, widths, shards, active, states[epoch], epoch
                )
                for net_id, stats in metrics:
                    train_sse, n_train, held_out_sse, n_held_out = map(float, stats)
                    if not n_train or not n_held_out:
                        raise ValueError("there are too few rows to fill every fold")
                    fit, scale = fits[net_id], scalings[net_id][1]
                    if epoch:
                        loss = held_out_sse / n_held_out * scale**2
                        fit.history.append(
                            {
                                "epoch": epoch,
                                "train_loss": train_losses[net_id],
                                "held_out_loss": loss,
                            }
                        )
                        if loss < fit.loss:
                            fit.loss, fit.best_epoch = loss, epoch
                    train_losses[net_id] = train_sse / n_train * scale**2
                    if epoch - fit.best_epoch >= settings.patience:
                        del active[net_id]
                for stale_epoch in states.keys() - {
                    epoch + 1,
                    *(fit.best_epoch for fit in fits),
                }:
                    release_checkpoint(self._spark, states.pop(stale_epoch))
                if not active:
                    break
            for net_id, fit in enumerate(fits):
                if fit.best_epoch:
                    best_state = (
                        states[fit.best_epoch]
                        .filter(lambda entry, key=net_id: entry[0] == key)
                        .values()
                    )
                    (weights,) = best_state.map(lambda result: result[0][0]).collect()
                    fit.model = NetworkModel(
                        self.preparation, widths, scalings[net_id], weights
                    )
        finally:
            for state_rdd in states.values():
                release_checkpoint(self._spark, state_rdd)
        return fits

    def _initial_states(self, widths: Sequence[int], seed: int, n_networks: int) -> RDD:
        def init_state(net_id: int) -> tuple[int, tuple]:
            return net_id, (
                backprop.initialize_state(widths, np.random.default_rng(seed)),
                0.0,
            )

        _, (state, _) = init_state(0)
        n_slices = min(
            n_networks, math.ceil(n_networks * state.nbytes / _TASK_STATE_BYTES)
        )
        return self._matrices.context.parallelize(range(n_networks), n_slices).map(
            init_state
        )

    def _task_shares(
        self, widths: Sequence[int], batch_size: int, core_share: float
    ) -> RDD:
        """Coalesce the matrices when they outnumber the cores, so that each task trains on several in lockstep."""
        partitions = self._matrices.getNumPartitions()
        cores = core_share * self._matrices.context.defaultParallelism
        n_floats = 3 * sum(
            inputs * outputs for inputs, outputs in pairwise(widths)
        ) + batch_size * sum(widths)
        max_per_task = max(1, _STACKED_BYTES // (4 * n_floats))
        tasks = math.ceil(
            max(
                MIN_PARTITIONS,
                cores,
                partitions / max_per_task,
                self.count / MAX_PARTITION_ROWS,
            )
        )
        return self._matrices.coalesce(tasks) if tasks < partitions else self._matrices

    def _run_epoch(
        self,
        settings: Network,
        widths: Sequence[int],
        shards: RDD,
        active: dict[int, tuple],
        states: RDD,
        epoch: int,
    ) -> tuple[RDD, list[tuple]]:
        """Train the ``active`` networks for one epoch.

        Return their averaged states and step counts, and their training and held-out squared error sums and row counts.
        """
        seed = settings.seed
        n_slices = states.getNumPartitions()
        fan_in = _FAN_IN
        options = {
            name: getattr(settings, name)
            for name in ("learning_rate", "batch_size", "dropout")
        }

        def train_all(pairs: Iterable[tuple]) -> Iterator[tuple]:
            matrices, start_states = {}, {}
            for (partition, matrix), (net_id, start_state) in pairs:
                matrices[partition], start_states[net_id] = matrix, start_state[:2]
            for net_id in start_states.keys() & active.keys():
                yield from train(matrices, net_id, *start_states[net_id])

        def train(
            matrices: dict[int, np.ndarray],
            net_id: int,
            state: np.ndarray,
            steps: float,
        ) -> Iterator[tuple]:
            (target_index, fold), replicas, held_out = active[net_id], {}, {}
            for partition, matrix in matrices.items():
                x = matrix[:, : widths[0]]
                y = matrix[:, target_index]
                start, end = np.searchsorted(matrix[:, -1], [fold, fold + 1]).tolist()
                sse = backprop.squared_error(
                    state[0], widths, x[start:end], y[start:end]
                )
                rng = np.random.default_rng([seed, epoch, partition, fold])
                train_idx = rng.permutation(np.r_[:start, end : len(y)])
                replicas[partition], held_out[partition] = backprop.Replica(
                    x, y, train_idx, rng
                ), (sse, end - start)
            results = backprop.run_epoch(
                state, steps, widths, list(replicas.values()), **options
            )
            for partition, (state, steps, sse) in zip(replicas, results):
                n_train = len(replicas[partition].order)
                yield (net_id, partition), (
                    state * n_train,
                    steps * n_train,
                    sse,
                    n_train,
                    *held_out[partition],
                )

        def sum_groups(entries: Iterable[tuple]) -> Iterator[tuple]:
            """Sum each group in partition order, so that floating-point rounding is deterministic."""
            sorted_entries = sorted(entries, key=lambda entry: entry[0])
            for key, group in groupby(
                sorted_entries, lambda entry: (entry[0][0], entry[0][1] // fan_in)
            ):
                yield key, reduce(
                    lambda a, b: tuple(x + y for x, y in zip(a, b)),
                    (sums for _, sums in group),
                )

        def average(entry: tuple) -> tuple[int, tuple]:
            (net_id, _), (state, steps, sse, n_train, *held_out) = entry
            return net_id, (
                state / float(n_train or 1),
                steps / (n_train or 1),
                sse,
                n_train,
                *held_out,
            )

        sums, n_groups = (
            shards.cartesian(states).mapPartitions(train_all),
            self._matrices.getNumPartitions(),
        )
        while n_groups > 1:
            n_groups = math.ceil(n_groups / fan_in)
            sums = sums.partitionBy(
                n_groups * n_slices,
                lambda key: key[1] // fan_in * n_slices + key[0] % n_slices,
            )
            sums = sums.mapPartitions(sum_groups)
        averaged = sums.map(average).persist(StorageLevel.MEMORY_AND_DISK)
        averaged.checkpoint()
        metrics = averaged.mapValues(lambda result: result[2:]).collect()
        sums.cleanShuffleDependencies()
        return averaged, metrics
