"""Train multiple boosted models in shared passes over the same data.

Each pass covers every candidate, fold and class, and grows each unfinished tree by one level. A pass is one Spark job,
or two for a large table with a category.
Tasks are stateless between passes: running scores are stored in a cached and checkpointed RDD, and trees not yet
included in those scores are shipped with the job.
"""

import gc
import math
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from thumbcast.models.boosting.growth import GrowthState
from thumbcast.models.boosting.histograms import (
    BinSums,
    LevelSums,
    Splits,
    PassRequest,
    HistogramAccumulator,
    sum_open_nodes,
)
from thumbcast.models.boosting.model import BoostedModel
from thumbcast.models.boosting.objectives import objective_for
from thumbcast.models.boosting.routing import PackedTrees, build_threshold_bitmaps
from thumbcast.models.boosting.rows import BINS, BinnedRows, Block
from thumbcast.models.boosting.settings import Boosting, Fit
from thumbcast.models.partitions import (
    CONCURRENT_FITS,
    choose_histogram_partition_count,
    run_concurrently,
)
from thumbcast.operators.preparation import Preparation
from thumbcast.workspace import release_checkpoint

# Histogram size limits: what one task holds in a single pass, and what the driver may merge across all passes.
TASK_BYTES = 96 << 20
DRIVER_BYTES = 448 << 20

# Cached scores are updated every _ROUNDS_PER_CHECKPOINT rounds. Only one in every _VERSIONS_PER_FILE versions is
# checkpointed to disk; later versions can be recomputed from it.
_ROUNDS_PER_CHECKPOINT, _VERSIONS_PER_FILE = 12, 5
_FAN_IN = 32
# Minimum rows, and nodes per feature, at which it is worth precomputing threshold bitmaps for all trees in a pass.
_SIFTED_ROWS, _SIFTED_NODES = 4096, 32
# Every pass reads all cached rows, so store them uncompressed.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

ScoredBlock = tuple[Block, dict[int, np.ndarray]]
HistogramSums = BinSums | LevelSums

# Let only one group at a time run its many short NumPy calls on the driver. Otherwise the groups would contend for
# the GIL and then all wait on their Spark jobs at the same time.
_driver_lock = threading.Lock()


@dataclass(frozen=True)
class Fitted:
    """The result of a training run."""

    growth: GrowthState
    rows: BinnedRows

    @cached_property
    def model(self) -> BoostedModel:
        """The model at the last round, or at the best round when early stopping is enabled."""
        trees = self.growth.finished[: self.growth.best_round]
        return BoostedModel.of(trees, self.rows, self.growth.criterion.objective)

    def held_out_loss(self, rounds: int) -> float:
        """Return the validation loss (MSE, MAE or classification error rate) after the given number of rounds."""
        return self.growth.losses[rounds - 1][1]

    def learning_curve(self) -> list[dict]:
        """Return the training and validation RMSE for each completed round. Assumes squared loss."""
        best_idx = min(
            range(len(self.growth.losses)), key=lambda i: self.growth.losses[i][1]
        )
        return [
            {
                "round_no": i + 1,
                "train_rmse": train_mse**0.5,
                "validation_rmse": val_mse**0.5,
                "is_best": i == best_idx,
            }
            for i, (train_mse, val_mse) in enumerate(self.growth.losses)
        ]


def fit_boosted(
    train_df: DataFrame,
    preparation: Preparation,
    target: str,
    key: str,
    settings: Boosting = Boosting(),
    category: str | None = None,
    core_share: float = 1.0,
) -> BoostedModel:
    """Fit boosted trees on all rows of a DataFrame with a unique ``key`` and a finite ``target``."""
    (fitted,) = boost(
        BinnedRows.of(train_df, preparation, target, key, category=category),
        [Fit(settings)],
        core_share,
    )
    return fitted.model


def boost(
    rows: BinnedRows, fits: Sequence[Fit], core_share: float = 1.0
) -> list[Fitted]:
    """Train all fits, with results identical to training each one separately.

    Fits are split into as few groups as task memory allows, or more if cores would otherwise be idle. Fits in a group
    share their passes. Concurrent callers each specify their fraction of the cluster with ``core_share``.
    When there are enough groups to saturate the cores, the blocks are coalesced so that fewer histograms are shuffled.
    """
    if any(fit.patience is not None and fit.held_out not in rows.folds for fit in fits):
        raise ValueError("early stopping needs validation rows")
    _raise_malloc_trim_threshold()
    get_objective = cache(partial(objective_for, rows))
    states = [
        GrowthState(fit, rows, get_objective(fit.settings.loss, fit.held_out))
        for fit in fits
    ]

    cores = core_share * rows.blocks.context.defaultParallelism
    n_stored = rows.blocks.getNumPartitions()
    n_needed = choose_histogram_partition_count(
        rows.total("rows"), math.ceil(cores / min(len(fits) or 1, CONCURRENT_FITS))
    )
    blocks = (
        rows.blocks.coalesce(math.ceil(n_stored / (n_stored // n_needed)))
        if n_stored >= 2 * n_needed
        else rows.blocks
    )
    n_partitions = blocks.getNumPartitions()
    histogram_bytes = sum(
        state.most_bytes(n_partitions) * state.most_passes() for state in states
    )
    small = histogram_bytes <= core_share * DRIVER_BYTES and n_partitions <= _FAN_IN

    groups_for_memory = math.ceil(
        sum(state.task_bytes() for state in states) / TASK_BYTES
    )
    groups_for_cores = min(math.ceil(cores / n_partitions), CONCURRENT_FITS)
    n_groups = min(
        groups_for_cores * math.ceil(groups_for_memory / groups_for_cores), len(fits)
    )
    states_by_cost = sorted(
        states, key=lambda state: (state.fit.settings.depth, state.fit.settings.trees)
    )
    groups = [states_by_cost[start::n_groups] for start in range(n_groups)]
    run_concurrently(
        rows.labels.sparkSession,
        partial(_train_fit_group, rows.labels.sparkSession, blocks, small),
        groups,
    )
    return [Fitted(state, rows) for state in states]


def _train_fit_group(
    spark: SparkSession, blocks: RDD, small: bool, group: Sequence[GrowthState]
) -> None:
    base_scores = {
        fit_id: np.array(state.criterion.objective.base)[:, None]
        for fit_id, state in enumerate(group)
    }
    score_rdds = [
        blocks.map(lambda block: (block, base_scores)).persist(_STORAGE_LEVEL)
    ]
    steps = {fit_id: state.step() for fit_id, state in enumerate(group)}
    checkpoints, n_updates = [], 0
    try:
        while steps:
            results = _run_pass(score_rdds[-1], steps, small)
            update_due = (
                max(step.finished for step in steps.values()) >= _ROUNDS_PER_CHECKPOINT
            )
            with _driver_lock:
                for fit_id, result in results.items():
                    group[fit_id].advance(steps[fit_id], *result)
                active_states = {
                    fit_id: group[fit_id] for fit_id in steps if not group[fit_id].done
                }
                pending_trees = {
                    fit_id: state.take_unstored()
                    for fit_id, state in active_states.items()
                    if update_due
                }
                steps = {
                    fit_id: state.step() for fit_id, state in active_states.items()
                }
            if len(score_rdds) > 1:
                score_rdds.pop(0).unpersist()
            if len(checkpoints) > 1:
                release_checkpoint(spark, checkpoints.pop(0))
            if pending_trees:
                score_rdds.append(
                    score_rdds[-1]
                    .map(partial(_add_tree_scores, pending_trees))
                    .persist(_STORAGE_LEVEL)
                )
                if n_updates % _VERSIONS_PER_FILE == 0:
                    score_rdds[-1].checkpoint()
                    checkpoints.append(score_rdds[-1])
                n_updates += 1
    finally:
        for rdd in {*score_rdds, *checkpoints}:
            release_checkpoint(spark, rdd)


def _add_tree_scores(
    trees: Mapping[int, PackedTrees | None], scored: ScoredBlock
) -> ScoredBlock:
    block, scores = scored
    return block, {
        fit_id: (
            packed.add_values(scores[fit_id], packed.leaves(block.bins, block.level))
            if packed
            else scores[fit_id]
        )
        for fit_id, packed in trees.items()
    }


def _run_pass(
    scored: RDD, steps: Mapping[int, PassRequest], small: bool
) -> dict[int, tuple]:
    """Run one pass and return each fit's losses, open-leaf totals and best splits.

    If ``small`` is true, the partition histograms are collected and merged on the driver. Otherwise they are
    tree-reduced on the executors, which return only the splits. Sums are exact, so both paths give the same result.

    Histograms by category level would be about as large as the data. To avoid shuffling them, node totals are computed
    first so that each block can select the best of its own levels.
    """
    if not small and any(step.allowed[:, -1].any() for step in steps.values()):
        steps = _with_totals(scored, steps)
    histograms = scored.mapPartitionsWithIndex(
        partial(_compute_partition_histograms, steps)
    )
    if small:
        partials = [(key, histogram) for (key, _), histogram in histograms.collect()]
        with _driver_lock:
            results = [
                _choose_splits(steps, entry)
                for entry in _merge_histograms(partials).items()
            ]
    else:
        n_groups = scored.getNumPartitions()
        n_keys = sum(step.slices for step in steps.values())
        while n_groups > 1:
            n_groups = math.ceil(n_groups / _FAN_IN)
            n_reducers = min(n_groups * n_keys, scored.getNumPartitions())
            histograms = histograms.map(_rekey_to_parent_group).reduceByKey(
                lambda acc, x: acc.merge(x), n_reducers
            )
        results = histograms.map(
            lambda entry: _choose_splits(steps, (entry[0][0], entry[1]))
        ).collect()
        histograms.cleanShuffleDependencies()

    results_by_fit = {fit_id: [] for fit_id in steps}
    for (fit_id, _), stats, splits in sorted(results, key=lambda entry: entry[0]):
        results_by_fit[fit_id] += [*stats, splits]
    return {
        fit_id: (*parts[:2], reduce(Splits.or_better, parts[2:]))
        for fit_id, parts in results_by_fit.items()
    }


def _with_totals(
    scored: RDD, steps: Mapping[int, PassRequest]
) -> dict[int, PassRequest]:
    def compute_block_totals(entry: ScoredBlock) -> list[np.ndarray]:
        return [
            sum_open_nodes(entry[0], entry[1][fit_id], step)
            for fit_id, step in steps.items()
        ]

    n_slices = math.ceil(scored.getNumPartitions() / _FAN_IN)
    totals = scored.map(compute_block_totals).treeReduce(
        lambda *pair: list(map(np.add, *pair)), depth=min(n_slices, 2)
    )
    return {
        fit_id: step._replace(totals=fit_totals, slices=min(step.slices, n_slices))
        for (fit_id, step), fit_totals in zip(steps.items(), totals)
    }


def _compute_partition_histograms(
    steps: Mapping[int, PassRequest], partition: int, blocks: Iterable[ScoredBlock]
) -> Iterator[tuple]:
    _freeze_imported_objects()
    _raise_malloc_trim_threshold()
    accumulators = {
        fit_id: HistogramAccumulator(step) for fit_id, step in steps.items()
    }
    n_nodes = sum(len(step.trees.left) for step in steps.values())
    for block, scores in blocks:
        use_bitmaps = (
            block.level is None
            and len(block.label) >= _SIFTED_ROWS
            and n_nodes >= len(block.bins) * _SIFTED_NODES
        )
        bitmaps = build_threshold_bitmaps(block.bins, BINS) if use_bitmaps else None
        for fit_id, accumulator in accumulators.items():
            accumulator.add(block, scores[fit_id], bitmaps)
    for fit_id in steps:
        for slice_idx, histogram in enumerate(accumulators.pop(fit_id).sums()):
            yield ((fit_id, slice_idx), partition), histogram


@cache
def _freeze_imported_objects() -> None:
    """Exclude existing objects from garbage collection.

    Workers run the collector after every task, and scanning all imported modules takes longer than a small pass.
    """
    gc.freeze()


@cache
def _raise_malloc_trim_threshold() -> None:
    """Allocate and free a large array so that glibc stops returning each pass's temporary memory to the OS."""
    np.empty(30 << 20, np.uint8)


def _merge_histograms(
    partials: Iterable[tuple[tuple, HistogramSums]],
) -> dict[tuple, HistogramSums]:
    merged = {}
    for key, histogram in partials:
        merged[key] = merged[key].merge(histogram) if key in merged else histogram
    return merged


def _rekey_to_parent_group(entry: tuple) -> tuple:
    (key, group), histogram = entry
    return (key, group // _FAN_IN), histogram


def _choose_splits(
    steps: Mapping[int, PassRequest], entry: tuple[tuple, HistogramSums]
) -> tuple:
    key, sums = entry
    return (
        key,
        (sums.losses, sums.totals) if isinstance(sums, BinSums) else (),
        sums.best_splits(steps[key[0]]),
    )
