"""Vectorised tree traversal that routes rows to their leaves in many trees at once."""

from functools import partial
from typing import NamedTuple

import numpy as np

# All indices are in range, and skipping the bounds check halves the run time.
_take = partial(np.ndarray.take, mode="wrap")

# Evaluating a split on all rows is far cheaper than a per-row split lookup, so it pays off for the few upper nodes.
_SWEPT_LEVELS = 6
_ROWS_PER_SWEPT_NODE = 512
# Bitmaps make each node cheaper still. A row's branch decisions over this many levels fill one byte.
_SIFTED_LEVELS = 8


def build_threshold_bitmaps(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """For each input and threshold up to ``n_bins``, build a bitmap of the rows that exceed the threshold.

    ``n_bins`` must be a power of two greater than every bin index.
    """
    above = np.empty((len(bins), n_bins + 1, -(-bins.shape[1] // 8)), np.uint8)
    above[:, n_bins - 1 :] = 0
    for input_bins, bitmaps in zip(bins, above):
        # For rows between two thresholds, the next bit of the bin index determines whether they exceed the midpoint.
        for half in (n_bins >> shift for shift in range(1, n_bins.bit_length())):
            bounds = bitmaps[2 * half - 1 : n_bins : 2 * half]
            midpoints = bitmaps[half - 1 : n_bins : 2 * half]
            midpoints[0] = bits = np.packbits(input_bins & half)
            midpoints[1:] = bounds[:-1] & bits
            midpoints |= bounds
    return above


class PackedTrees(NamedTuple):
    """The nodes of several trees concatenated into flat arrays, with one array of values per output.

    A row goes to ``left + 1`` if its ``input`` is above ``threshold`` or it matches the node's ``level``, and
    otherwise to ``left``. A leaf is its own left child, and neither condition is ever true for it.
    """

    roots: np.ndarray
    depths: np.ndarray
    left: np.ndarray
    input: np.ndarray
    threshold: np.ndarray
    level: np.ndarray | None
    value: np.ndarray

    def leaves(
        self,
        inputs: np.ndarray,
        level: np.ndarray | None,
        batch: slice = slice(None),
        above: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each row's leaf index for every tree in ``batch``. ``inputs`` has shape (n_inputs, n_rows).

        For binned inputs without a category, pass ``above`` from :func:`build_threshold_bitmaps` to speed up routing.
        """
        n_rows, roots = inputs.shape[1], self.roots[batch]
        top_depth = (
            min(_SWEPT_LEVELS, (n_rows // _ROWS_PER_SWEPT_NODE).bit_length())
            if above is None
            else _SIFTED_LEVELS
        )
        node_indices = np.empty((len(roots), n_rows), np.intp)
        remaining_depths = self.depths[batch] - top_depth
        for nodes, root, depth in zip(
            node_indices, roots.tolist(), self.depths[batch].tolist()
        ):
            if above is None:
                nodes[:] = self._sweep(inputs, level, root, root, top_depth)
                nodes += root
            else:
                _take(
                    *self._sift(above, n_rows, root, min(depth, top_depth)), out=nodes
                )
        if remaining_depths.max(initial=0) <= 0:
            return node_indices
        left = self.left.astype(np.intp)
        offsets = self.input.astype(np.intp) * n_rows
        rows = np.arange(n_rows)
        for step in range(remaining_depths.max()):
            nodes = node_indices[: np.flatnonzero(remaining_depths > step)[-1] + 1]
            goes_right = _take(inputs, _take(offsets, nodes) + rows) > _take(
                self.threshold, nodes
            )
            if self.level is not None:
                goes_right |= _take(self.level, nodes) == level
            np.add(_take(left, nodes), goes_right, out=nodes)
        return node_indices

    def add_values(self, scores: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return ``scores`` plus the leaf values, added one tree at a time so rounding never depends on batching."""
        for nodes in leaves:
            leaf_values = _take(self.value, nodes, axis=1)
            scores = np.add(scores, leaf_values, out=leaf_values)
        return scores

    def _sift(
        self, above: np.ndarray, n_rows: int, root: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend ``depth`` levels from ``root`` using bitmaps. Return the nodes and each row's index into them."""
        nodes = np.full(2**depth, root, np.intp)
        path_bits = np.zeros(n_rows, np.uint8)
        node_bitmaps = np.empty((2**depth, above.shape[2]), np.uint8)
        node_bitmaps[0] = 255
        for width in (2**step for step in range(depth)):
            parents = nodes[:width]
            left = node_bitmaps[:width]
            right = node_bitmaps[width : 2 * width]
            np.bitwise_and(
                left, above[self.input[parents], self.threshold[parents]], out=right
            )
            if 2 * width < len(nodes):
                left ^= right
            path_bits |= np.unpackbits(
                np.bitwise_or.reduce(right), count=n_rows
            ) * np.uint8(width)
            children = self.left[parents]
            nodes[width : 2 * width], nodes[:width] = (
                children + (children != parents),
                children,
            )
        return nodes, path_bits

    def _sweep(
        self,
        inputs: np.ndarray,
        level: np.ndarray | None,
        root: int,
        node: int,
        depth: int,
    ) -> np.ndarray:
        """Return each row's node ``depth`` levels below ``node``, as an offset from ``root`` in the smallest dtype."""
        left = int(self.left[node])
        if left == node or not depth:
            return np.min_scalar_type(node - root).type(node - root)
        if self.level is not None and self.level[node]:
            goes_right = level == self.level[node]
        else:
            goes_right = inputs[self.input[node]] > self.threshold[node]
        left_nodes, right_nodes = (
            self._sweep(inputs, level, root, child, depth - 1)
            for child in (left, left + 1)
        )
        return left_nodes ^ goes_right.view(np.uint8) * (left_nodes ^ right_nodes)
