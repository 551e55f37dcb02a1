"""Integer vectors stored as Hilbert-ordered Parquet blocks, and exact search with zone map pruning.

Every dimension is a column and every block a row group, so a file's footer holds each block's zone map: the min and max
per dimension. Interval arithmetic on that bounding box bounds a query's inner product with every vector in the block.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, size

from thumbcast.llm.batches import Batches, map_batches, unpack_lists
from thumbcast.llm.hilbert import hilbert_keys
from thumbcast.workspace import generate_temp_path

BLOCK_ROWS = 1024
NO_SCORE = np.iinfo(np.int64).min

_VALUES_PER_FILE = 1 << 24
_MIN_FILES = 4
_KEY_BITS = 256


@dataclass(frozen=True)
class CandidateBlocks:
    """Parquet files of candidate vectors, with ``id``, ``label`` and one column per dimension."""

    paths: Sequence[str]
    dimensions: int

    @classmethod
    def write(cls, rows: DataFrame, block_rows: int = BLOCK_ROWS) -> Self:
        """Write rows of ``id``, ``label`` and ``vector`` to the shared directory in Hilbert order.

        The partition key includes ``id`` so that identical vectors can be spread across files.
        """
        aggs = (
            F.count("*"),
            F.max(size("vector")),
            F.min(array_min("vector")),
            F.max(array_max("vector")),
        )
        count, max_length, min_value, max_value = (
            stat or 0 for stat in rows.agg(*aggs).first()
        )
        dimensions = max(max_length, 1)
        span = (min(min_value, 0), max(max_value, 0))
        add_hilbert_key = partial(
            _with_curve_position, dimensions=dimensions, span=span
        )
        keyed_df = map_batches(
            rows, add_hilbert_key, f"{rows.schema.toDDL()}, position binary"
        )

        n_files = max(_MIN_FILES, math.ceil(count * dimensions / _VALUES_PER_FILE))
        sorted_df = keyed_df.repartitionByRange(
            n_files, "position", "id"
        ).sortWithinPartitions("position", "id")
        columns = (
            f"coalesce(get(vector, {axis}), 0) AS x{axis}" for axis in range(dimensions)
        )
        wide_df = sorted_df.selectExpr("id", "label", *columns)
        path = generate_temp_path(rows.sparkSession, "candidate-blocks")
        wide_df.write.option("parquet.block.row.count.limit", block_rows).parquet(path)
        return cls(
            sorted(
                rows.sparkSession.read.schema(wide_df.schema).parquet(path).inputFiles()
            ),
            dimensions,
        )


class WindowSearch:
    """Find the top ``count`` scores between each window's ``low`` and ``high``, breaking ties by ascending id.

    ``windows`` also has the ``id``, ``label`` and ``vector`` of each window's anchor. Candidates have the anchor's
    label and a different id if ``same_label``, and otherwise a different label. Unfilled slots score ``NO_SCORE``.
    """

    def __init__(
        self, windows: pa.Table, dimensions: int, count: int, same_label: bool
    ):
        vectors = as_matrix(windows["vector"].combine_chunks(), dimensions)
        self._vectors, self._vector_of = np.unique(vectors, axis=0, return_inverse=True)
        self._ids, self._labels, self._lows, self._highs = (
            windows[name].to_numpy()[:, None] for name in ("id", "label", "low", "high")
        )
        self._same_label = same_label
        self.scores = np.full((len(windows), count), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.blocks_read = 0

    def search_file(self, path: str) -> None:
        """Search one file's blocks, highest upper bounds first, since filling a window early prunes more blocks."""
        filesystem, file_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
        with filesystem.open_input_file(file_path) as source:
            file = pq.ParquetFile(source)
            if not file.metadata.num_rows:
                return
            mins, maxs = _read_zone_maps(file.metadata)
            lower, upper = self._bounds(mins[:, 2:], maxs[:, 2:])
            if self._same_label:
                may_match = (mins[:, 1] <= self._labels) & (self._labels <= maxs[:, 1])
            else:
                may_match = (mins[:, 1] != self._labels) | (self._labels != maxs[:, 1])
            may_match &= (upper >= self._lows) & (lower <= self._highs)
            for block in np.argsort(-(upper * may_match).sum(axis=0)):
                if len(
                    active_windows := np.flatnonzero(
                        may_match[:, block] & (upper[:, block] >= self.scores[:, -1])
                    )
                ):
                    self._take_in(
                        file.read_row_group(block, use_threads=False), active_windows
                    )
                    self.blocks_read += 1

    def _bounds(
        self, mins: np.ndarray, maxs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per window and block, with a generous margin for rounding error."""
        vectors = self._vectors.astype(float)
        midpoint = (mins + maxs) / 2
        half_width = (maxs - mins) / 2
        centre = vectors @ midpoint.T
        radius = (
            np.abs(vectors) @ (half_width + 1e-9 * (half_width + np.abs(midpoint))).T
        )
        return (centre - radius)[self._vector_of], (centre + radius)[self._vector_of]

    def _take_in(self, block: pa.Table, active_windows: np.ndarray) -> None:
        ids, labels, *coordinates = (column.to_numpy() for column in block.columns)
        query_indices, inverse = np.unique(
            self._vector_of[active_windows], return_inverse=True
        )
        scores = _exact_products(self._vectors[query_indices], np.array(coordinates))[
            inverse
        ]
        cutoff_score = self.scores[active_windows, -1:]
        cutoff_id = self.ids[active_windows, -1:]
        in_range = (scores >= np.maximum(self._lows[active_windows], cutoff_score)) & (
            scores <= self._highs[active_windows]
        )
        window, row = np.nonzero(
            in_range & ((labels == self._labels[active_windows]) == self._same_label)
        )
        scores, ids = scores[window, row], ids[row]
        is_better = (scores > cutoff_score[window, 0]) | (ids < cutoff_id[window, 0])
        if self._same_label:
            is_better &= ids != self._ids[active_windows[window], 0]
        self._merge(
            active_windows[window[is_better]], scores[is_better], ids[is_better]
        )

    def _merge(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        changed = np.unique(windows)
        k = self.scores.shape[1]
        windows = np.r_[np.repeat(changed, k), windows]
        scores = np.r_[self.scores[changed].ravel(), scores]
        ids = np.r_[self.ids[changed].ravel(), ids]
        order = np.lexsort((ids, ~scores, windows))
        top_k = order[np.searchsorted(windows[order], changed)[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, padding shorter vectors with zeros."""
    lengths, values = unpack_lists(vectors)
    matrix = np.zeros((len(lengths), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return matrix


def _with_curve_position(
    batches: Batches, dimensions: int, span: tuple[int, int]
) -> Batches:
    bits = min(max(_KEY_BITS // dimensions, 2), 16)
    for batch in batches:
        cells = (as_matrix(batch["vector"], dimensions) - span[0] << bits) // (
            span[1] - span[0] + 1
        )
        yield batch.append_column(
            "position", pa.array(map(bytes, hilbert_keys(cells, bits)), pa.binary())
        )


def _read_zone_maps(metadata: pq.FileMetaData) -> np.ndarray:
    """Read the min and max statistics of every column in every row group."""
    blocks = map(metadata.row_group, range(metadata.num_row_groups))
    statistics = [
        [block.column(i).statistics for i in range(block.num_columns)]
        for block in blocks
    ]
    return np.moveaxis(
        np.array(
            [[(column.min, column.max) for column in block] for block in statistics]
        ),
        -1,
        0,
    )


def _exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer matrices exactly, using much faster floating-point arithmetic when no sum can reach 2**53."""
    if float(np.abs(left).sum(axis=1).max()) * float(np.abs(right).max()) < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left @ right.astype(np.int64)
