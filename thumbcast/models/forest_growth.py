"""Grow random forest trees on binned data (Panda et al., 2009).

Large nodes are split using histograms aggregated across partitions, one level of every tree per pass. Deeper in the
tree, the histograms would be larger than the data, so the rows of each sufficiently small node are shuffled once and a
single task grows its whole subtree. Sums are exact, so a tree does not depend on partitioning or on where it is grown.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import SparkSession

from thumbcast.models.boosting.rows import Block

# Maximum fraction of a tree's rows assigned to one task, even for small tables.
_TASK_MEMORY_SHARE = 0.25
_WORKING_BYTES_PER_ROW = 128
# Trees are finished in waves, so that shuffle files only hold the rows of a few trees at a time.
_WAVE_BYTES = 192 << 20
_LEAST_WAVE_TREES = 8
_REDUCER_BYTES = 32 << 20

# Maps 16 random bits to a Poisson(1) count: the number of times a row appears in a bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

_take = partial(np.ndarray.take, mode="clip")

# Sparse histogram for one feature: the sorted indices of non-empty (node, bin) cells, and their sums packed as
# complex numbers (real = row count, imaginary = label sum).
Histogram = tuple[np.ndarray, np.ndarray]


class Nodes(NamedTuple):
    """Nodes of one tree, sorted by ``path``: the root is 1, and node k has children 2k and 2k + 1.

    A row goes left if its value for feature ``input`` is at most ``threshold``. For categorical splits, the threshold
    is NaN and a row goes left if ``left_levels`` contains ``path * 2**32 + level``. Leaves have an ``input`` of -1.
    Each node sums its labels in fixed point, as multiples of its ``unit``.
    """

    path: np.ndarray
    rows: np.ndarray
    value: np.ndarray
    input: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    unit: np.ndarray | None
    left_levels: np.ndarray

    @classmethod
    def leaves(
        cls,
        path: np.ndarray,
        rows: np.ndarray,
        value: np.ndarray,
        max_label_sum: np.ndarray,
    ) -> Self:
        """Create leaves whose labels are non-negative and sum to at most ``max_label_sum``."""
        count = len(path)
        unit = np.ldexp(1.0, np.frexp(max_label_sum)[1] - 52)
        return cls(
            path,
            rows,
            value,
            np.full(count, -1, "i4"),
            np.full(count, np.inf),
            np.zeros(count),
            unit,
            path[:0],
        )

    @classmethod
    def join(cls, parts: Iterable[Self]) -> Self:
        """Concatenate the nodes of all parts and sort them by path."""
        combined = cls(*map(np.concatenate, zip(*parts)))
        return combined.select(np.argsort(combined.path))

    def select(self, chosen: np.ndarray | slice) -> Self:
        """Return the nodes selected by a mask, index array or slice."""
        return Nodes(*(field[chosen] for field in self[:-1]), self.left_levels)

    def goes_right(self, inputs: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return whether each row goes right at its node in ``nodes``. ``inputs`` has shape (features, rows)."""
        values = _take(
            inputs,
            _take(self.input * np.intp(len(nodes)), nodes) + np.arange(len(nodes)),
        )
        thresholds = _take(self.threshold, nodes)
        is_right = values > thresholds
        if len(self.left_levels):
            cat_rows = np.flatnonzero(np.isnan(thresholds))
            keys = self.path[nodes[cat_rows]] << 32 | values[cat_rows].astype(int)
            left_keys = np.sort(self.left_levels)
            is_right[cat_rows] = (
                _take(left_keys, np.searchsorted(left_keys, keys)) != keys
            )
        return is_right

    def reached(self, inputs: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each row reaches. The nodes must form an entire tree."""
        left_child = np.searchsorted(
            self.path, np.where(self.input < 0, self.path, 2 * self.path)
        )
        nodes = np.zeros(inputs.shape[1], np.intp)
        for _ in range(int(self.path[-1]).bit_length() - 1):
            nodes = _take(left_child, nodes) + self.goes_right(inputs, nodes)
        return nodes


class _Sample(NamedTuple):
    bins: np.ndarray
    label: np.ndarray
    copies: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        return _Sample(*(_take(field, rows, -1) for field in self))


@dataclass(frozen=True)
class GrowthParams:
    """Tree growth parameters.

    Feature i has ``widths[i]`` bins. The first ``ordered`` features have ordered bins; the rest are categorical.
    """

    depth: int
    min_leaf_rows: int
    inputs_per_node: int
    seed: int
    widths: Sequence[int]
    ordered: int
    least: float
    greatest: float

    def copies(self, tree: int, block: Block) -> np.ndarray:
        """Return the number of times each row of the block appears in a tree's bootstrap sample."""
        return _take(
            _POISSON_LOOKUP,
            (_splitmix64(block.draw ^ self._salt(tree)) >> 48).view(np.int64),
        )

    def sample(self, tree: int, block: Block) -> _Sample:
        """Return the block's rows in a tree's bootstrap sample, with the minimum label subtracted from the labels."""
        copies = self.copies(tree, block)
        return _Sample(block.bins, block.label - self.least, copies).take(
            np.flatnonzero(copies > 0)
        )

    def allowed(self, tree: int, leaves: Nodes) -> np.ndarray:
        """Return a (leaves, features) mask of the features each leaf may split on."""
        n_features = len(self.widths)
        hashes = _splitmix64(
            (leaves.path[:, None] * n_features + np.arange(n_features)).view(np.uint64)
            ^ self._salt(tree)
        )
        return (np.argsort(hashes, axis=1) < self.inputs_per_node) & self.may_split(
            leaves
        )[:, None]

    def may_split(self, leaves: Nodes) -> np.ndarray:
        """Return a mask of the leaves that have enough rows to split and have not reached the maximum depth."""
        return (leaves.rows >= 2 * self.min_leaf_rows) & (leaves.path < 2**self.depth)

    def _salt(self, tree: int) -> np.uint64:
        return np.random.SeedSequence([self.seed % 2**64, tree]).generate_state(
            1, np.uint64
        )[0]


def grow_forest(
    spark: SparkSession,
    blocks: RDD,
    count: int,
    trees: int,
    rules: GrowthParams,
    task_bytes: int,
) -> list[Nodes]:
    """Grow a forest on the ``count`` rows in ``blocks``.

    In the returned trees, thresholds are bin indices and values are relative to the minimum label.
    """
    max_task_rows = min(
        task_bytes / (2 * len(rules.widths) + _WORKING_BYTES_PER_ROW),
        _TASK_MEMORY_SHARE * count,
    )
    roots = _initialize_roots(blocks, trees, rules)
    parts, large_leaves = [[] for _ in roots], {
        tree: root for tree, root in enumerate(roots) if root.rows[0]
    }
    while large_leaves:
        partial_trees = {
            tree: (Nodes.join([*parts[tree], leaves]), leaves)
            for tree, leaves in large_leaves.items()
        }
        splits, large_leaves = _split_large_leaves(blocks, rules, partial_trees), {}
        for tree, (finalized, children) in splits:
            is_large = rules.may_split(children) & (children.rows > max_task_rows)
            parts[tree] += [finalized, children.select(~is_large)]
            if is_large.any():
                large_leaves[tree] = children.select(is_large)

    # A bootstrap sample of a tiny table can be empty; its tree is just a root at the midpoint of the label range.
    forest = [
        Nodes.join(tree_parts or [root]) for tree_parts, root in zip(parts, roots)
    ]
    tree_bytes = count * np.mean(_POISSON_LOOKUP > 0) * (len(rules.widths) + 9)
    wave_size = min(trees, max(_LEAST_WAVE_TREES, int(_WAVE_BYTES / tree_bytes)))
    reducers = max(
        2 * blocks.context.defaultParallelism,
        math.ceil(wave_size * tree_bytes / _REDUCER_BYTES),
    )
    for wave_start in range(0, trees, wave_size):
        tops = dict(
            enumerate(forest[wave_start : wave_start + wave_size], start=wave_start)
        )
        subtrees = _grow_small_leaves(spark, blocks, rules, tops, reducers)
        for tree, top_nodes in tops.items():
            forest[tree] = Nodes.join(
                [
                    top_nodes.select(~_splittable_leaf_mask(rules, top_nodes)),
                    *subtrees.pop(tree),
                ]
            )
    return forest


def _initialize_roots(blocks: RDD, trees: int, rules: GrowthParams) -> list[Nodes]:
    """Create each tree's root leaf, with a fixed-point unit based on its sample's size and maximum label."""

    def compute_stats(block: Block) -> np.ndarray:
        copies_by_tree = (rules.copies(tree, block) for tree in range(trees))
        return np.array(
            [
                (copies.sum(), ((block.label - rules.least) * (copies > 0)).max())
                for copies in copies_by_tree
            ]
        ).T

    sizes, max_labels = blocks.map(compute_stats).reduce(
        lambda a, b: np.array([a[0] + b[0], np.maximum(a[1], b[1])])
    )
    path = np.ones(1, int)
    midpoint = np.array([(rules.greatest - rules.least) / 2])
    return [
        Nodes.leaves(path, size, midpoint, size * max_label)
        for size, max_label in zip(sizes[:, None], max_labels)
    ]


def _split_large_leaves(
    blocks: RDD, rules: GrowthParams, so_far: Mapping[int, tuple[Nodes, Nodes]]
) -> list[tuple]:
    """Split large leaves in one distributed pass.

    ``so_far`` maps each tree index to its partial tree and the leaves to split. For each tree, return those leaves with
    their chosen splits, and their children.
    """
    leaves_by_tree = {tree: leaves for tree, (_, leaves) in so_far.items()}

    def compute_histograms(block: Block) -> Iterator[tuple[int, list[Histogram]]]:
        for tree, (top_nodes, leaves) in so_far.items():
            slot_by_node = np.full(len(top_nodes.path), -1)
            slot_by_node[np.searchsorted(top_nodes.path, leaves.path)] = np.arange(
                len(leaves.path)
            )
            sample = rules.sample(tree, block)
            sample, slots = _filter_assigned_rows(
                sample, slot_by_node[top_nodes.reached(sample.bins)]
            )
            if len(slots):
                yield tree, list(_build_histograms(rules, leaves, sample, slots))

    def choose_splits(
        entry: tuple[int, list[Histogram]],
    ) -> tuple[int, tuple[Nodes, Nodes]]:
        tree, histograms = entry
        return tree, _split_leaves(rules, tree, leaves_by_tree[tree], histograms)

    sums = blocks.flatMap(compute_histograms).reduceByKey(
        _merge, min(len(so_far), blocks.context.defaultParallelism)
    )
    splits = sums.map(choose_splits).collect()
    sums.cleanShuffleDependencies()
    return splits


def _grow_small_leaves(
    spark: SparkSession,
    blocks: RDD,
    rules: GrowthParams,
    tops: Mapping[int, Nodes],
    reducers: int,
) -> dict[int, list[Nodes]]:
    """Shuffle rows by leaf and return, for each tree, the subtrees that replace its splittable leaves."""

    def group_rows_by_leaf(block: Block) -> Iterator[tuple[int, int, bytes]]:
        for tree, top_nodes in tops.items():
            sample = rules.sample(tree, block)
            splittable = _splittable_leaf_mask(rules, top_nodes)
            nodes = top_nodes.reached(sample.bins).astype(
                np.min_scalar_type(len(top_nodes.path))
            )
            order = np.argsort(nodes, kind="stable")
            for node, (start, end) in enumerate(
                pairwise([0, *np.cumsum(np.bincount(nodes))])
            ):
                if splittable[node] and end > start:
                    yield tree, node, pickle.dumps(sample.take(order[start:end]))

    def grow_leaf(chunks: pa.Table) -> pa.Table:
        tree = chunks["tree"][0].as_py()
        node = chunks["node"][0].as_py()
        samples = (pickle.loads(chunk.as_buffer()) for chunk in chunks["sample"])
        sample = _Sample(*(np.concatenate(fields, axis=-1) for fields in zip(*samples)))
        leaf = (
            tops[tree].select(slice(node, node + 1))._replace(left_levels=np.arange(0))
        )
        return pa.table(
            {
                "tree": chunks["tree"][:1],
                "nodes": [pickle.dumps(_grow_subtree(rules, tree, leaf, sample))],
            }
        )

    samples_df = spark.createDataFrame(
        blocks.flatMap(group_rows_by_leaf),
        "tree int, node int, sample binary",
        verifySchema=False,
    )
    by_leaf = samples_df.repartition(reducers, "tree", "node").groupBy("tree", "node")
    subtree_rdd = by_leaf.applyInArrow(grow_leaf, "tree int, nodes binary").rdd
    subtrees = {tree: [] for tree in tops}
    for tree, nodes in subtree_rdd.collect():
        subtrees[tree].append(pickle.loads(nodes))
    subtree_rdd.cleanShuffleDependencies()
    return subtrees


def _grow_subtree(
    rules: GrowthParams, tree: int, leaves: Nodes, sample: _Sample
) -> Nodes:
    parts = []
    slots = np.zeros(len(sample.label), np.intp)
    while len(leaves.path):
        finalized, children = _split_leaves(
            rules, tree, leaves, _build_histograms(rules, leaves, sample, slots)
        )
        splittable = rules.may_split(children)
        parts = [*parts, finalized, children.select(~splittable)]
        leaves = children.select(splittable)
        slot_by_child = np.full(2 * len(finalized.path), -1)
        slot_by_child[
            np.flatnonzero(np.repeat(finalized.input >= 0, 2))[splittable]
        ] = np.arange(len(leaves.path))
        sample, slots = _filter_assigned_rows(
            sample,
            _take(slot_by_child, 2 * slots + finalized.goes_right(sample.bins, slots)),
        )
    return Nodes.join(parts)


def _splittable_leaf_mask(rules: GrowthParams, top_nodes: Nodes) -> np.ndarray:
    return (top_nodes.input < 0) & rules.may_split(top_nodes)


def _filter_assigned_rows(
    sample: _Sample, slots: np.ndarray
) -> tuple[_Sample, np.ndarray]:
    assigned_rows = np.flatnonzero(slots >= 0)
    return (
        (sample, slots)
        if len(assigned_rows) == len(slots)
        else (sample.take(assigned_rows), slots[assigned_rows])
    )


def _build_histograms(
    rules: GrowthParams, leaves: Nodes, sample: _Sample, slots: np.ndarray
) -> Iterator[Histogram]:
    weights = np.empty(len(slots), complex)
    weights.real, weights.imag = sample.copies, sample.copies * np.rint(
        sample.label / _take(leaves.unit, slots)
    )
    offsets = {width: slots * width for width in set(rules.widths)}
    for bins, width in zip(sample.bins, rules.widths):
        yield _sum_by_cell(offsets[width] + bins, weights, len(leaves.path) * width)


def _sum_by_cell(cells: np.ndarray, weights: np.ndarray, size: int) -> Histogram:
    unique_cells = None
    if size > 16 * len(cells):
        unique_cells, cells = np.unique(cells, return_inverse=True)
    sums = np.zeros(size if unique_cells is None else len(unique_cells), complex)
    np.add.at(sums, cells, weights)
    nonempty = np.flatnonzero(sums.real > 0)
    return nonempty if unique_cells is None else unique_cells, sums[nonempty]


def _merge(first: Sequence[Histogram], second: Sequence[Histogram]) -> list[Histogram]:
    concatenated = (map(np.concatenate, zip(a, b)) for a, b in zip(first, second))
    return [_sum_by_cell(cells, sums, cells.max() + 1) for cells, sums in concatenated]


def _split_leaves(
    rules: GrowthParams, tree: int, leaves: Nodes, histograms: Iterable[Histogram]
) -> tuple[Nodes, Nodes]:
    """Choose the split that most reduces each leaf's squared error, and return the updated nodes and their children.

    Ties are broken in favor of the first candidate.
    """
    n_leaves = len(leaves.path)
    allowed = rules.allowed(tree, leaves)
    level_sets = []
    best_gain = np.zeros(n_leaves)
    inputs = leaves.input.copy()
    thresholds = leaves.threshold.copy()
    best_left = np.zeros(n_leaves, complex)
    for feature, (cells, sums) in enumerate(histograms):
        slots = cells // rules.widths[feature]
        bins, starts = cells - slots * rules.widths[feature], np.searchsorted(
            slots, np.arange(n_leaves)
        )
        if feature >= rules.ordered:
            # The optimal categorical split is a prefix of the levels sorted by mean label.
            order = np.lexsort((sums.imag / sums.real, slots))
            bins, sums = bins[order], sums[order]
        totals = np.add.reduceat(sums, starts)
        left = sums.copy()
        left[starts[1:]] -= totals[:-1]
        right = _take(totals, slots) - np.cumsum(left, out=left)
        gains = (
            left.real
            * right.real
            * np.square(left.imag / left.real - right.imag / np.maximum(right.real, 1))
        )
        gains[np.minimum(left.real, right.real) < rules.min_leaf_rows] = 0

        max_gain = np.maximum.reduceat(gains, starts)
        improved = np.flatnonzero((max_gain > best_gain) & allowed[:, feature])
        max_idx = np.flatnonzero(gains == max_gain[slots])
        best_idx = max_idx[np.searchsorted(max_idx, starts)]
        best_gain[improved], inputs[improved], best_left[improved] = (
            max_gain[improved],
            feature,
            left[best_idx[improved]],
        )
        if feature < rules.ordered:
            # Place the threshold midway between the adjacent non-empty bins, so half the empty bins go to each side.
            thresholds[improved] = (
                bins[best_idx[improved]] + bins[best_idx[improved] + 1] - 1
            ) // 2
        else:
            thresholds[improved], goes_left = (
                np.nan,
                np.arange(len(slots)) <= best_idx[slots],
            )
            level_sets.append((feature, slots[goes_left], bins[goes_left]))

    left_keys = [
        (leaves.path[slots] << 32 | bins)[inputs[slots] == feature]
        for feature, slots, bins in level_sets
    ]
    fields = (
        totals.real,
        totals.imag * leaves.unit / totals.real,
        inputs,
        thresholds,
        best_gain / totals.real * leaves.unit**2,
    )
    finalized = Nodes(
        leaves.path, *fields, leaves.unit, np.concatenate([np.arange(0), *left_keys])
    )
    parents = np.flatnonzero(inputs >= 0)
    sums = np.column_stack([best_left, totals - best_left])[parents].ravel()
    unit = np.repeat(leaves.unit[parents], 2)
    paths = (2 * leaves.path[parents, None] + np.arange(2)).ravel()
    return finalized, Nodes.leaves(
        paths, sums.real, sums.imag * unit / sums.real, (sums.imag + sums.real) * unit
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 bit-mixing steps."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    return (values ^ values >> 27) * 0x94D049BB133111EB
