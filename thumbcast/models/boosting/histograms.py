"""Aggregate gradient histograms per node and bin across blocks, and find the best splits in them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, starmap, zip_longest
from typing import NamedTuple

import numpy as np

from thumbcast.models.boosting.objectives import Objective
from thumbcast.models.boosting.routing import PackedTrees
from thumbcast.models.boosting.rows import BINS, Block
from thumbcast.models.boosting.settings import Boosting

# A gain below this fraction of its node's score is rounding noise.
_NOISE_TOLERANCE = 1e-12
# Up to this many nodes, the joint histogram of two inputs fits in the CPU cache.
_PAIRED_NODES = 8

_take = partial(np.ndarray.take, mode="wrap")


@dataclass(frozen=True)
class SplitCriterion:
    """Computes node values and scores from arrays with one column of sums per node, and checks split gains."""

    settings: Boosting
    objective: Objective

    def value(self, sums: np.ndarray) -> np.ndarray:
        gradient, hessian = self._penalised(sums)
        return self.settings.learning_rate * self.objective.unit * gradient / hessian

    def score(self, sums: np.ndarray) -> np.ndarray:
        gradient, hessian = self._penalised(sums)
        scores = np.square(gradient)
        return reduce(np.add, np.divide(scores, hessian, out=scores))

    def worthwhile(self, gain: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Return whether each gain reaches ``min_gain`` and exceeds the rounding noise in its node's score."""
        return (gain >= self.settings.min_gain) & (gain > _NOISE_TOLERANCE * score)

    def _penalised(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_outputs = len(self.objective.base)
        l1 = self.settings.l1
        gradient = sums[1 : 1 + n_outputs]
        hessian = sums[1 + n_outputs :] if len(sums) > 2 else sums[:1]
        thresholded = gradient - np.clip(gradient, -l1, l1) if l1 else gradient
        return thresholded, (
            hessian + self.settings.l2
            if self.settings.l2
            else np.maximum(hessian, self.objective.grid)
        )


class PassRequest(NamedTuple):
    """The work that one fit requests from a pass over the data.

    The first ``finished`` of the ``trees`` are complete but not yet in the stored scores, and the rest are growing.
    Each growing tree samples rows with its own multiplier. The ``open`` nodes may be split on their ``allowed`` inputs,
    the last of which is the category. Its levels are partitioned into ``slices`` that are searched independently. Given
    the open nodes' global ``totals``, a block locally evaluates the levels whose rows all lie in that block.
    """

    criterion: SplitCriterion
    held_out: int | None
    trees: PackedTrees
    finished: int
    multipliers: np.ndarray
    open: np.ndarray
    allowed: np.ndarray
    slices: int
    totals: np.ndarray | None = None

    @property
    def first_growing(self) -> int:
        """The number of nodes in the finished trees. Sums of growing nodes are indexed from this offset."""
        return (
            self.trees.roots[self.finished]
            if len(self.multipliers)
            else len(self.trees.left)
        )


class Splits(NamedTuple):
    """The best split for each open node: its children's total score, its condition, and its right child's sums."""

    score: np.ndarray
    input: np.ndarray
    bin: np.ndarray
    level: np.ndarray
    right: np.ndarray

    def or_better(self, other: "Splits") -> "Splits":
        return Splits(
            *(
                np.where(other.score > self.score, new, current)
                for current, new in zip(self, other)
            )
        )


class BinSums(NamedTuple):
    """Numeric histograms, with the sums of every growing leaf and the train and held-out loss after the finished trees.

    Most bins are empty in deep nodes, so ``sums`` covers only the (open node, input, bin) cells set in the ``held``
    bitmap. Its first array, the row counts, is serialised in the smallest dtype that fits.
    """

    losses: np.ndarray
    totals: np.ndarray
    held: np.ndarray
    sums: Sequence[np.ndarray]

    def merge(self, other: "BinSums") -> "BinSums":
        bitmap = self.held | other.held
        cells = _set_bit_indices(bitmap)
        self_idx, other_idx = (
            np.flatnonzero(np.unpackbits(part.held).view(bool)[cells])
            for part in (self, other)
        )
        sums = np.zeros((len(self.sums), len(cells)))
        for merged, self_sums, other_sums in zip(sums, self.sums, other.sums):
            merged[self_idx] = self_sums.astype(float, copy=False)
            np.add.at(merged, other_idx, other_sums.astype(float))
        return BinSums(
            self.losses + other.losses, self.totals + other.totals, bitmap, sums
        )

    def best_splits(self, step: PassRequest) -> Splits:
        totals = self.totals[:, step.open - step.first_growing]
        n_inputs = step.allowed.shape[1] - 1
        bitmaps = self.held.reshape(-1, BINS // 8)
        lengths = np.bitwise_count(bitmaps.view(np.uint64)).sum(axis=1, dtype=int)
        ends = np.cumsum(lengths)
        nonempty = np.flatnonzero(lengths)
        # Each input's bins sum to the node total, so the total minus their cumulative sum gives the right child's sums.
        right = np.negative(self.sums)
        right[:, (ends - lengths)[nonempty]] += totals[:, nonempty // n_inputs]
        np.cumsum(right, axis=1, out=right)
        slots, best, splits = _select_best_splits(
            step, lengths.reshape(-1, n_inputs).sum(axis=1), right, totals
        )

        hist_idx = np.searchsorted(ends, best, side="right")
        bins = _set_bit_indices(bitmaps[hist_idx]) % BINS
        bin_idx = best - ends[hist_idx] + np.cumsum(lengths[hist_idx])
        # Place the threshold midway between adjacent non-empty bins.
        splits.input[slots], splits.bin[slots] = (
            hist_idx % n_inputs,
            (bins[bin_idx] + bins[bin_idx + 1] - 1) // 2,
        )
        return splits


class LevelSums(NamedTuple):
    """Categorical histograms for one slice of the levels: sums per open node and level, plus each node's totals."""

    totals: np.ndarray
    slots: np.ndarray
    levels: np.ndarray
    sums: np.ndarray

    def merge(self, other: "LevelSums") -> "LevelSums":
        combined = (
            np.concatenate(parts, axis=-1) for parts in zip(self[1:], other[1:])
        )
        return LevelSums(self.totals + other.totals, *_sum_by_level(*combined))

    def best_splits(self, step: PassRequest) -> Splits:
        counts = np.bincount(self.slots, minlength=len(step.open))
        slots, best, splits = _select_best_splits(step, counts, self.sums, self.totals)
        splits.level[slots] = self.levels[best]
        return splits


class HistogramAccumulator:
    """Accumulates one fit's histograms over the blocks of a partition."""

    def __init__(self, step: PassRequest):
        self._step = step
        self._objective = step.criterion.objective
        n_sums = self._objective.n_sums
        self._losses = np.zeros(2)
        self._totals = np.zeros((n_sums, len(step.trees.left) - step.first_growing))
        n_weights = len(self._weights(np.zeros((n_sums - 1, 0))))
        self._cells = np.zeros(
            (n_weights, step.allowed.shape[1] - 1, len(step.open), BINS), complex
        ).swapaxes(1, 2)
        self._levels = [(np.arange(0), np.arange(0), np.zeros((n_sums, 0)))]
        self._slot_of = np.full(len(step.trees.left), -1, np.int32)
        self._slot_of[step.open] = np.arange(len(step.open))

    def add(
        self, block: Block, scores: np.ndarray, above: np.ndarray | None = None
    ) -> None:
        """Accumulate a block, given its stored scores and optional threshold bitmaps for routing its rows."""
        step = self._step
        scores = _apply_finished_trees(block, scores, self._step, above)
        self._losses += np.bincount(
            _held_out_mask(block, step), self._objective.losses(block.label, scores), 2
        )
        levels = None if block.level is None else _index_levels(block)
        bounds = pairwise(
            [
                *np.searchsorted(step.open, step.trees.roots[step.finished :]).tolist(),
                len(step.open),
            ]
        )
        for (start, end), (sampled, leaves, prior_scores) in zip(
            bounds, _iter_tree_samples(block, scores, step, above)
        ):
            slots = _take(self._slot_of, leaves)
            if (in_closed_leaf := sampled & (slots < 0)).any():
                self._totals += _sum_by_leaf(
                    block, step, in_closed_leaf, leaves, prior_scores
                )
            if len(rows := np.flatnonzero(sampled ^ in_closed_leaf)):
                slots = _take(slots, rows)
                derivatives = _derivatives(block, step, rows, prior_scores)
                cells = self._cells[:, start:end]
                inputs = np.flatnonzero(step.allowed[start, :-1]).tolist()
                _add_by_bin(
                    cells,
                    inputs,
                    block.bins,
                    rows,
                    slots - start,
                    self._weights(derivatives),
                )
                if step.allowed[start, -1]:
                    self._levels.append(
                        _sum_block_levels(
                            step, levels, rows, slots.astype(int), derivatives
                        )
                    )

    def sums(self) -> Iterator[BinSums | LevelSums]:
        """Yield the histograms for the numeric inputs, then those for each slice of the category levels."""
        step = self._step
        nonempty = self._cells[0].real != 0
        # Every tree samples at least one numeric input, and the bins of any input sum to the node total.
        node_totals = self._cells[
            :, np.arange(len(step.open)), step.allowed.argmax(axis=1)
        ].sum(axis=2)
        self._totals[:, step.open - step.first_growing] = self._unpacked(node_totals)
        nonempty_cells = _take(
            self._cells.reshape(len(self._cells), -1), np.flatnonzero(nonempty), 1
        )
        row_counts, *derivative_sums = self._unpacked(nonempty_cells)
        row_counts = row_counts.astype(
            np.min_scalar_type(int(row_counts.max(initial=0)))
        )
        yield BinSums(
            self._losses,
            self._totals,
            np.packbits(nonempty),
            [row_counts, *derivative_sums],
        )

        if step.trees.level is not None:
            slots, levels, sums = _sum_by_level(
                *(np.concatenate(parts, axis=-1) for parts in zip(*self._levels))
            )
            # Range-partition the keys so that ties resolve to the smallest key regardless of the slice count.
            slice_ids = ((levels >> 33) + 2**30) * step.slices >> 31
            order = np.argsort(slice_ids, kind="stable")
            totals = self._totals[:, step.open - step.first_growing]
            for start, end in pairwise(
                np.searchsorted(slice_ids[order], np.arange(step.slices + 1))
            ):
                indices = order[start:end]
                yield LevelSums(
                    totals, slots[indices], levels[indices], sums[:, indices]
                )

    def _weights(self, derivatives: np.ndarray) -> list[np.ndarray]:
        """Pack pairs of arrays into complex numbers so that one scatter-add accumulates both."""
        packed = self._objective.pack(derivatives)
        return list(
            starmap(_as_complex, zip_longest(packed[::2], packed[1::2], fillvalue=0))
        )

    def _unpacked(self, weights: np.ndarray) -> list[np.ndarray]:
        return self._objective.unpack(
            [part.copy() for weight in weights for part in (weight.real, weight.imag)]
        )


def sum_open_nodes(block: Block, scores: np.ndarray, step: PassRequest) -> np.ndarray:
    """Return a block's row count and derivative sums for each open node."""
    totals = np.zeros(
        (step.criterion.objective.n_sums, len(step.trees.left) - step.first_growing)
    )
    for sample in _iter_tree_samples(
        block, _apply_finished_trees(block, scores, step), step
    ):
        totals += _sum_by_leaf(block, step, *sample)
    return totals[:, step.open - step.first_growing]


def _apply_finished_trees(
    block: Block, scores: np.ndarray, step: PassRequest, above: np.ndarray | None = None
) -> np.ndarray:
    for tree_idx in range(step.finished):
        leaves = step.trees.leaves(
            block.bins, block.level, slice(tree_idx, tree_idx + 1), above
        )
        scores = step.trees.add_values(scores, leaves)
    return np.broadcast_to(scores, (len(scores), len(block.label)))


def _held_out_mask(block: Block, step: PassRequest) -> np.ndarray:
    return block.fold == (-1 if step.held_out is None else step.held_out)


def _iter_tree_samples(
    block: Block, scores: np.ndarray, step: PassRequest, above: np.ndarray | None = None
) -> Iterator[tuple]:
    """For each growing tree, yield its row sample mask, every row's leaf, and the scores from the preceding trees."""
    train_mask = ~_held_out_mask(block, step)
    limit = round(step.criterion.settings.row_share * 2**32)
    leaves = ()
    for tree_idx, multiplier in enumerate(step.multipliers, start=step.finished):
        scores = step.trees.add_values(scores, leaves)
        leaves = step.trees.leaves(
            block.bins, block.level, slice(tree_idx, tree_idx + 1), above
        )
        sampled = (
            train_mask
            if limit == 2**32
            else (multiplier * block.draw < limit << 32) & train_mask
        )
        yield sampled, leaves[0], scores


def _derivatives(
    block: Block, step: PassRequest, rows: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    return step.criterion.objective.derivatives(
        _take(block.label, rows), _take(scores, rows, 1)
    )


def _sum_by_leaf(
    block: Block,
    step: PassRequest,
    chosen: np.ndarray,
    leaves: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Return the count and derivative sums of the ``chosen`` rows for each node of the growing trees."""
    rows = np.flatnonzero(chosen)
    n_nodes = len(step.trees.left) - step.first_growing
    return _sum_by(
        _take(leaves, rows) - step.first_growing,
        _derivatives(block, step, rows, scores),
        n_nodes,
    )


def _add_by_bin(
    cells: np.ndarray,
    inputs: list[int],
    bins: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: list,
) -> None:
    """Scatter-add each array of ``weights`` into its (slot, input, bin) ``cells``, stored in input-major order."""
    n_slots = cells.shape[1]
    flat_indices = np.empty(len(rows), np.intp)
    # Use one scatter-add for two inputs when rows far outnumber the bin pairs that must be summed afterwards.
    if n_slots <= min(_PAIRED_NODES, len(rows) // (2 * BINS**2)):
        offsets = (slots * BINS**2).astype(np.uint16)
        while len(inputs) > 1:
            input_a, input_b, *inputs = inputs
            flat_indices[:] = offsets + _take(
                bins[input_a] * np.uint16(BINS) + bins[input_b], rows
            )
            for histogram, weight in zip(cells, weights):
                joint = np.zeros((n_slots, BINS, BINS), complex)
                np.add.at(joint.reshape(-1), flat_indices, weight)
                histogram[:, input_a] += joint.sum(axis=2)
                histogram[:, input_b] += joint.sum(axis=1)
    offsets = (slots * BINS).astype(np.min_scalar_type(n_slots * BINS))
    for input_idx in inputs:
        flat_indices[:] = offsets + _take(bins[input_idx], rows)
        for histogram, weight in zip(cells, weights):
            np.add.at(histogram[:, input_idx].reshape(-1), flat_indices, weight)


def _as_complex(real: np.ndarray, imaginary: np.ndarray | float) -> np.ndarray:
    result = np.empty(len(real), complex)
    result.real, result.imag = real, imaginary
    return result


def _sum_by(group_ids: np.ndarray, derivatives: np.ndarray, count: int) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, weights, count) for weights in (None, *derivatives)],
        float,
    )


def _index_levels(block: Block) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct levels, each row's index into them, and a mask of levels entirely in this block."""
    keys, codes, counts = np.unique(
        block.level, return_inverse=True, return_counts=True
    )
    is_complete = np.zeros(len(keys), bool)
    is_complete[codes] = counts[codes] == block.level_rows
    return keys, codes, is_complete


def _sum_block_levels(
    step: PassRequest,
    levels: tuple,
    rows: np.ndarray,
    slots: np.ndarray,
    derivatives: np.ndarray,
) -> tuple:
    """Aggregate by slot and level. Given ``step.totals``, prune levels entirely in this block to the best per slot."""
    keys, codes, is_complete = levels
    cells, group_ids = np.unique(
        slots * len(keys) + _take(codes, rows), return_inverse=True
    )
    (slots, codes), sums = np.divmod(cells, len(keys)), _sum_by(
        group_ids, derivatives, len(cells)
    )
    if step.totals is None:
        return slots, keys[codes], sums
    keep_mask = ~is_complete[codes]
    candidates = np.flatnonzero(is_complete[codes])
    counts = np.bincount(slots[candidates], minlength=len(step.open))
    keep_mask[
        candidates[
            _select_best_splits(step, counts, _take(sums, candidates, 1), step.totals)[
                1
            ]
        ]
    ] = True
    return slots[keep_mask], keys[codes[keep_mask]], sums[:, keep_mask]


def _sum_by_level(
    slots: np.ndarray, levels: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate sums by slot and level, sorted by slot and then level."""
    keys, codes = np.unique(levels, return_inverse=True)
    cells, group_ids = np.unique(slots * len(keys) + codes, return_inverse=True)
    slots, codes = np.divmod(cells, max(len(keys), 1))
    return (
        slots,
        keys[codes],
        np.array(
            [np.bincount(group_ids, weights, len(cells)) for weights in sums], float
        ),
    )


def _select_best_splits(
    step: PassRequest, counts: np.ndarray, right: np.ndarray, totals: np.ndarray
) -> tuple:
    """Select the best of each open node's ``counts`` candidate splits, taking the first on ties.

    Return the slots with a valid candidate, the index of each one's best, and the splits with their conditions unset.
    """
    left = np.repeat(totals, counts, axis=1)
    n_nodes = len(counts)
    starts = np.cumsum(counts) - counts
    left -= right
    scores = step.criterion.score(left)
    scores += step.criterion.score(right)
    scores[np.minimum(left[0], right[0]) < step.criterion.settings.min_leaf_rows] = 0
    max_scores = np.zeros(n_nodes)
    max_scores[counts > 0] = np.maximum.reduceat(scores, starts[counts > 0])
    slots = np.flatnonzero(max_scores)
    max_indices = np.flatnonzero(scores == np.repeat(max_scores, counts))
    best = max_indices[np.searchsorted(max_indices, starts[slots])]
    inputs = np.zeros(n_nodes, step.trees.input.dtype)
    bins = np.full(n_nodes, BINS, np.uint8)
    splits = Splits(
        max_scores, inputs, bins, np.zeros(n_nodes, int), np.zeros_like(totals)
    )
    splits.right[:, slots] = right[:, best]
    return slots, best, splits


def _set_bit_indices(packed: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(packed).view(bool))
