"""Random forests of regression trees."""

import io
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from thumbcast import files
from thumbcast.models.base import Model
from thumbcast.models.boosting.rows import BINS, BinnedRows
from thumbcast.models.forest_growth import Nodes, GrowthParams, grow_forest
from thumbcast.operators.preparation import Preparation
from thumbcast.workspace import ship_package

MAX_DEPTH = 30
TREES_FOLDER = "trees"

_STORED_FIELDS = ("path", "rows", "value", "input", "threshold", "gain")
_TREES_PER_FILE = 16


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The depth limit, at most 30, bounds the model size on large tables.

    Each node samples a ``column_share`` fraction of the inputs, rounded up. ``memory_mb`` is a task's memory budget for
    the rows of the subtree it grows; raising it reduces the number of passes without changing the trees.
    """

    trees: int = 100
    depth: int = 12
    column_share: float = 1.0
    min_leaf_rows: int = 1
    memory_mb: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.trees, self.min_leaf_rows) < 1 or not 0 <= self.depth <= MAX_DEPTH:
            raise ValueError(
                f"trees and min_leaf_rows start at 1, and depth runs from 0 to {MAX_DEPTH}"
            )
        if not 0 < self.column_share <= 1:
            raise ValueError("the column share must be above 0 and at most 1")


@dataclass(frozen=True)
class TreeModel(Model):
    """A forest that predicts the mean of its trees, clipped to ``label_range`` to guard against rounding error."""

    kind = "trees"
    trees: Sequence[Nodes]
    label_range: Sequence[float]

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        ship_package(df.sparkSession)
        trees = [tree._replace(rows=None, gain=None) for tree in self.trees]
        label_range = self.label_range

        def predict_batch(*columns: pa.Array) -> pa.Array:
            inputs = np.array([column.to_numpy() for column in columns])
            return pa.array(
                np.clip(
                    sum(tree.value[tree.reached(inputs)] for tree in trees)
                    / len(trees),
                    *label_range,
                )
            )

        return df.drop(name).withColumn(
            name, arrow_udf(predict_batch, "double")(*self.preparation.inputs.values())
        )

    def importances(self) -> dict[str, float]:
        """Return each input's fraction of a tree's variance reduction, averaged over trees with at least one split."""
        names = self.preparation.input_names
        tree_importances = []
        for tree in self.trees:
            if total_gain := tree.gain.sum():
                tree_importances.append(
                    np.bincount(np.maximum(tree.input, 0), tree.gain, len(names))
                    / total_gain
                )
        return dict(
            zip(
                names,
                np.mean(tree_importances or [np.zeros(len(names))], axis=0).tolist(),
            )
        )

    def _save_parameters(self, spark: SparkSession, path: str) -> dict[str, Any]:
        offsets = range(0, len(self.trees), _TREES_PER_FILE)
        for part, start in enumerate(offsets):
            tables = [
                _tree_to_table(*entry)
                for entry in enumerate(
                    self.trees[start : start + _TREES_PER_FILE], start
                )
            ]
            pq.write_table(
                pa.concat_tables(tables), buffer := io.BytesIO(), compression="zstd"
            )
            files.write_bytes(spark, _part_file_path(path, part), buffer.getvalue())
        return {
            "trees": len(self.trees),
            "files": len(offsets),
            "label_range": list(self.label_range),
        }

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        preparation: Preparation,
        parameters: dict[str, Any],
    ) -> Model:
        if "files" not in parameters:
            raise ValueError(
                f"the forest at {path} was saved in MLlib's format; fit it again"
            )
        trees = []
        for part in range(parameters["files"]):
            table = pq.ParquetFile(
                io.BytesIO(files.read_bytes(spark, _part_file_path(path, part)))
            ).read()
            _, offsets, node_counts = np.unique(
                table["tree"], return_index=True, return_counts=True
            )
            trees += map(_tree_from_table, map(table.slice, offsets, node_counts))
        return cls(preparation, trees, parameters["label_range"])


def fit_forest(
    train: DataFrame,
    preparation: Preparation,
    target: str,
    key: str,
    settings: ForestSettings = ForestSettings(),
) -> TreeModel:
    """Fit a seeded random forest of regression trees, each grown on a bootstrap sample.

    An unordered categorical feature has one bin per level plus one for unseen levels, and splits into any two subsets.
    """
    binned = BinnedRows.of(train, preparation, target, key, keep_levels=True)
    category_bins = [len(levels) + 1 for levels in preparation.categories.values()]
    n_ordered = len(binned.edges) - len(category_bins)
    label_range = (binned.total("least"), binned.total("greatest"))
    mtry = math.ceil(settings.column_share * len(binned.edges))
    n_bins = [BINS] * n_ordered + category_bins
    params = GrowthParams(
        settings.depth,
        settings.min_leaf_rows,
        mtry,
        settings.seed,
        n_bins,
        n_ordered,
        *label_range,
    )
    n_rows = binned.total("rows")
    task_bytes = settings.memory_mb << 20
    trees = grow_forest(
        train.sparkSession, binned.blocks, n_rows, settings.trees, params, task_bytes
    )
    for tree in trees:
        is_ordered = np.isfinite(tree.threshold)
        tree.threshold[is_ordered] = binned.edges[
            tree.input[is_ordered], tree.threshold[is_ordered].astype(int)
        ]
        tree.value[:] += params.least
    return TreeModel(
        preparation, [tree._replace(unit=None) for tree in trees], label_range
    )


def _part_file_path(path: str, part: int) -> str:
    return f"{path}/{TREES_FOLDER}/part-{part:05d}.parquet"


def _tree_to_table(number: int, tree: Nodes) -> pa.Table:
    paths, levels = np.divmod(np.sort(tree.left_levels), 2**32)
    offsets = np.append(np.searchsorted(paths, tree.path), len(paths))
    left_levels = pa.ListArray.from_arrays(
        offsets.astype(np.int32), levels.astype(np.int32)
    )
    cols = {name: getattr(tree, name) for name in _STORED_FIELDS}
    return pa.table(
        {
            "tree": np.full(len(tree.path), number, np.int32),
            **cols,
            "left_levels": left_levels,
        }
    )


def _tree_from_table(table: pa.Table) -> Nodes:
    cols = {name: table[name].to_numpy() for name in _STORED_FIELDS}
    left_levels = table["left_levels"].combine_chunks()
    paths = np.repeat(cols["path"], left_levels.value_lengths().to_numpy())
    return Nodes(
        **cols, unit=None, left_levels=paths << 32 | left_levels.flatten().to_numpy()
    )
