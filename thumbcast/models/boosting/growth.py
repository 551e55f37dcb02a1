"""Level-wise tree growth for one fit, one level per pass. The state size is independent of the row count."""

import math
from collections.abc import Sequence

import numpy as np

from thumbcast.models.boosting.histograms import SplitCriterion, Splits, PassRequest
from thumbcast.models.boosting.objectives import Objective
from thumbcast.models.boosting.routing import PackedTrees
from thumbcast.models.boosting.rows import BINS, BinnedRows
from thumbcast.models.boosting.settings import Fit

_SLICE_CELLS = 500_000


class Tree:
    """A tree in level order. The rows of ``tests`` are left child, input, highest left bin and right category level."""

    def __init__(
        self, number: int, criterion: SplitCriterion, n_inputs: int, has_category: bool
    ):
        rng = np.random.default_rng([criterion.settings.seed % 2**64, number])
        n_candidates = n_inputs + has_category
        n_sampled = max(
            2, math.floor(criterion.settings.column_share * n_candidates + 1e-9)
        )
        self.allowed = np.zeros(n_inputs + 1, bool)
        self.allowed[rng.permutation(n_candidates)[:n_sampled]] = True
        self.multiplier = rng.bit_generator.random_raw() | 1
        self.tests = _make_leaf_tests(np.arange(1))
        self.open = np.arange(1)
        self.value = np.zeros((len(criterion.objective.base), 1))
        self.rows = self.gain = None
        self.split_nodes: list[np.ndarray] = []
        self._criterion = criterion

    def grow(
        self,
        totals: np.ndarray,
        chosen: np.ndarray,
        tests: np.ndarray,
        child_sums: np.ndarray,
    ) -> None:
        """Split the ``chosen`` open leaves by ``tests``, given the sums of all existing leaves and the new children."""
        parents = self.open[chosen]
        children = self.tests.shape[1] + np.arange(child_sums.shape[1])
        self.tests = np.concatenate([self.tests, _make_leaf_tests(children)], axis=1)
        self.tests[0, parents], self.tests[1:, parents] = children[::2], tests
        self.split_nodes.append(parents)
        self.open = children[
            child_sums[0] >= 2 * self._criterion.settings.min_leaf_rows
        ]
        sums = np.concatenate([totals, child_sums], axis=1)
        if len(self.split_nodes) == self._criterion.settings.depth:
            sums = self._finish(sums)
        self.value = self._criterion.value(sums)

    def _finish(self, sums: np.ndarray) -> np.ndarray:
        """Recompute all gains from the last pass's sums and prune splits whose gain is now too low."""
        left, end = self.tests[0], sums.shape[1]
        for parents in reversed(self.split_nodes):
            start = end - 2 * len(parents)
            sums[:, parents], end = (
                sums[:, start:end:2] + sums[:, start + 1 : end : 2],
                start,
            )
        score = self._criterion.score(sums)
        is_internal = left != np.arange(len(left))
        gain = score[left] + score.take(left + 1, mode="clip") - score
        is_split = self._criterion.worthwhile(gain, score) & is_internal
        reachable = np.ones(len(left), bool)
        for parents in self.split_nodes if (is_split != is_internal).any() else ():
            reachable[left[parents]] = reachable[left[parents] + 1] = (
                reachable[parents] & is_split[parents]
            )

        new_indices = np.cumsum(reachable) - 1
        self.tests[0] = new_indices[left]
        self.tests = np.where(is_split, self.tests, _make_leaf_tests(new_indices))[
            :, reachable
        ]
        self.rows, self.gain, self.open = (
            sums[0, reachable],
            np.where(is_split, gain, 0)[reachable],
            self.open[:0],
        )
        return sums[:, reachable]


class GrowthState:
    """A fit's finished and growing trees, and its mean train and held-out loss after each round."""

    def __init__(self, fit: Fit, rows: BinnedRows, objective: Objective):
        self.fit = fit
        self.criterion = SplitCriterion(fit.settings, objective)
        self.finished: list[Tree] = []
        self.losses: list[tuple[float, float]] = []
        self.best_round, self.done = 0, False
        self._shape = len(rows.edges), rows.category is not None
        self._growing = [Tree(0, self.criterion, *self._shape)]
        self._stored = 0

        n_train = rows.total("rows", fit.held_out)
        depth = fit.settings.depth
        self._sizes = np.array([n_train, rows.total("rows") - n_train or math.nan])
        self._most_cells = [
            (2**depth * BINS * len(rows.edges), n_train * depth * len(rows.edges))
        ]
        self._most_cells.append((2**depth * rows.total("levels"), n_train * depth))

    def most_bytes(self, partitions: int = 1) -> int:
        """Return an upper bound, in bytes, on the histograms that this many partitions return in one pass."""
        n_cells = sum(
            min(partitions * capacity, max_nonempty)
            for capacity, max_nonempty in self._most_cells
        )
        return 8 * self.criterion.objective.n_sums * n_cells

    def task_bytes(self) -> int:
        """Return an upper bound, in bytes, on a task's histograms during one pass, including empty bins."""
        depth = self.fit.settings.depth
        return (
            8
            * self.criterion.objective.n_sums
            * min(2**depth, int(self._sizes[0]) * depth)
            * BINS
            * self._shape[0]
        )

    def most_passes(self) -> int:
        """Return an upper bound on the number of passes the fit needs."""
        settings = self.fit.settings
        return settings.trees * min(settings.stagger, settings.depth) + settings.depth

    def step(self) -> PassRequest:
        """Build the request for the next pass."""
        pending = self.finished[self._stored :]
        trees = self._packed([*pending, *self._growing])
        open_nodes = [
            tree.open + root
            for tree, root in zip(self._growing, trees.roots[len(pending) :])
        ]
        allowed = np.array([tree.allowed for tree in self._growing], bool).reshape(
            -1, self._shape[0] + 1
        )
        return PassRequest(
            self.criterion,
            self.fit.held_out,
            trees,
            len(pending),
            np.array([tree.multiplier for tree in self._growing], np.uint64),
            np.concatenate([np.arange(0), *open_nodes]),
            np.repeat(allowed, list(map(len, open_nodes)), axis=0),
            max(1, math.ceil(min(self._most_cells[-1]) / _SLICE_CELLS)),
        )

    def advance(
        self, step: PassRequest, losses: np.ndarray, totals: np.ndarray, splits: Splits
    ) -> None:
        """Record the latest finished tree's losses and, unless the fit is done, add a level to each growing tree."""
        if len(self.losses) < len(self.finished):
            self._record(*(losses / self._sizes).tolist())
        if self.done:
            return
        parent_sums = totals.take(step.open - step.first_growing, axis=1)
        score = self.criterion.score(parent_sums)
        split_mask = self.criterion.worthwhile(splits.score - score, score)
        tests = np.array([splits.input, splits.bin, splits.level])[:, split_mask]
        child_sums = np.stack([parent_sums - splits.right, splits.right], axis=2)[
            :, split_mask
        ].reshape(len(totals), -1)
        for tree, root in zip(
            self._growing, step.trees.roots[step.finished :] - step.first_growing
        ):
            tree_mask = split_mask[: len(tree.open)]
            split_mask = split_mask[len(tree.open) :]
            count = np.count_nonzero(tree_mask)
            tree.grow(
                totals[:, root : root + tree.tests.shape[1]],
                tree_mask,
                tests[:, :count],
                child_sums[:, : 2 * count],
            )
            tests = tests[:, count:]
            child_sums = child_sums[:, 2 * count :]

        settings = self.fit.settings
        n_started = len(self.finished) + len(self._growing)
        if n_started < settings.trees and len(self._growing[-1].split_nodes) == min(
            settings.stagger, settings.depth
        ):
            self._growing.append(Tree(n_started, self.criterion, *self._shape))
        if len(self._growing[0].split_nodes) == settings.depth:
            self.finished.append(self._growing.pop(0))

    def take_unstored(self) -> PackedTrees | None:
        """Return the finished trees not yet in the stored scores, excluding the latest, and mark them as stored."""
        pending = self.finished[self._stored : -1]
        self._stored += len(pending)
        return self._packed(pending) if pending else None

    def _record(self, train_loss: float, held_out_loss: float) -> None:
        self.losses.append((train_loss, held_out_loss))
        n_rounds = len(self.losses)
        patience = self.fit.patience
        if (
            patience is None
            or n_rounds == 1
            or held_out_loss < self.losses[self.best_round - 1][1]
        ):
            self.best_round = n_rounds
        self.done = (
            n_rounds == self.fit.settings.trees
            or n_rounds - self.best_round == patience
        )

    def _packed(self, trees: Sequence[Tree]) -> PackedTrees:
        node_counts = np.array([tree.tests.shape[1] for tree in trees])
        roots = np.cumsum(node_counts) - node_counts
        left, inputs, bins, levels = np.concatenate(
            [tree.tests for tree in trees], axis=1
        )
        return PackedTrees(
            roots,
            np.array([len(tree.split_nodes) for tree in trees]),
            (left + np.repeat(roots, node_counts)).astype(np.int32),
            inputs.astype(np.min_scalar_type(self._shape[0])),
            bins.astype(np.uint8),
            levels if self._shape[1] else None,
            np.concatenate([tree.value for tree in trees], axis=1),
        )


def _make_leaf_tests(node_indices: np.ndarray) -> np.ndarray:
    tests = np.zeros((4, len(node_indices)), np.int64)
    tests[0], tests[2] = node_indices, BINS
    return tests
