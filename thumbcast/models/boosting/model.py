"""A fitted gradient-boosted ensemble, stored as a table of nodes."""

import io
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from thumbcast import files
from thumbcast.models.base import Model
from thumbcast.models.boosting.growth import Tree
from thumbcast.models.boosting.objectives import Objective, softmax
from thumbcast.models.boosting.routing import PackedTrees
from thumbcast.models.boosting.rows import BINS, BinnedRows, level_key
from thumbcast.operators.preparation import Preparation
from thumbcast.workspace import ship_package

NODES_FILE = "nodes.parquet"
NODE_SCHEMA = pa.schema(
    dict.fromkeys(("tree", "node", "left", "input"), pa.int32())
    | {
        "threshold": pa.float64(),
        "level": pa.int64(),
        "rows": pa.int64(),
        "gain": pa.float64(),
    }
    | {"value": pa.list_(pa.float64()), "inputs": pa.list_(pa.int32())}
)

_TREE_BATCH_SIZE = 8


@dataclass(frozen=True)
class BoostedModel(Model):
    """An ensemble that scores a row as ``base`` plus one leaf ``value`` per tree. Classifiers have a score per class.

    In ``nodes``, each ``tree`` and its nodes are numbered from 0. A leaf's ``left`` is -1. Split nodes send a row to
    ``left`` if its ``input`` is at most ``threshold`` or, for categorical splits, if it does not match ``level``, and
    otherwise to ``left + 1``. Each node also stores its training row count in ``rows`` and its split ``gain``. Each
    root lists the ``inputs`` sampled for its tree.
    """

    kind = "boosted"
    nodes: pa.Table
    depth: int
    base: Sequence[float]
    classes: Sequence[int] = ()
    category: str | None = None

    @classmethod
    def of(cls, trees: Sequence[Tree], rows: BinnedRows, objective: Objective) -> Self:
        """Build a model from finished trees, converting bin indices to thresholds."""
        node_counts = np.array([len(tree.rows) for tree in trees])
        node_ids = np.arange(node_counts.sum()) - np.repeat(
            np.cumsum(node_counts) - node_counts, node_counts
        )
        left, inputs, bins, levels = np.concatenate(
            [tree.tests for tree in trees], axis=1
        )
        values = np.concatenate([tree.value for tree in trees], axis=1).T
        tree_ids = np.repeat(np.arange(len(trees)), node_counts)
        sampled_inputs = pa.array([np.flatnonzero(tree.allowed) for tree in trees])
        nodes = {
            "tree": tree_ids,
            "node": node_ids,
            "left": np.where(left == node_ids, -1, left),
            "input": pa.array(
                np.where(levels, len(rows.edges), inputs), mask=left == node_ids
            ),
            "threshold": pa.array(rows.edges[inputs, bins % BINS], mask=bins == BINS),
            "level": pa.array(levels, mask=levels == 0),
            "rows": np.concatenate([tree.rows for tree in trees]).astype(np.int64),
            "gain": pa.array(
                np.concatenate([tree.gain for tree in trees]), mask=left == node_ids
            ),
            "value": _to_list_array(values),
            "inputs": sampled_inputs.take(pa.array(tree_ids, mask=node_ids > 0)),
        }
        table = pa.table(nodes).cast(NODE_SCHEMA)
        depth = len(trees[0].split_nodes)
        return cls(
            rows.preparation,
            table,
            depth,
            objective.base,
            objective.classes,
            rows.category,
        )

    @property
    def features(self) -> list[str]:
        return list(
            dict.fromkeys([*self.preparation.features, *filter(None, [self.category])])
        )

    @property
    def input_names(self) -> list[str]:
        """The input names, indexed by the values of the ``input`` column."""
        return [*self.preparation.input_names, *filter(None, [self.category])]

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a column with the score or, for a classifier, the most probable class (the lowest on ties)."""
        if classes := self.classes:
            predicted_class = self._from_scores(
                df, lambda scores: np.int32(classes)[scores.argmax(axis=0)], "int"
            )
            return df.withColumn(name, predicted_class)
        return df.withColumn(
            name, self._from_scores(df, lambda scores: scores[0], "double")
        )

    def with_probabilities(
        self, df: DataFrame, name: str = "probabilities"
    ) -> DataFrame:
        """Add an array column of class probabilities, in the order of ``classes``."""
        return df.withColumn(
            name,
            self._from_scores(
                df, lambda scores: _to_list_array(softmax(scores).T), "array<double>"
            ),
        )

    def gains(self) -> dict[str, tuple[float, int]]:
        """Return the total gain and split count for each input."""
        splits = self.nodes.filter(pc.field("left") >= 0)
        names = self.input_names
        gains, counts = (
            np.bincount(splits["input"], weights, len(names))
            for weights in (splits["gain"], None)
        )
        return dict(zip(names, zip(gains.tolist(), counts.tolist())))

    def _from_scores(
        self, df: DataFrame, postprocess: Callable[[np.ndarray], Any], data_type: str
    ) -> Column:
        ship_package(df.sparkSession)
        trees = self._trees()
        base = np.array(self.base)[:, None]

        def evaluate(level: pa.Array, *columns: pa.Array) -> pa.Array:
            inputs = np.array([column.to_numpy() for column in columns])
            scores = base
            for start in range(0, len(trees.roots), _TREE_BATCH_SIZE):
                tree_batch = slice(start, start + _TREE_BATCH_SIZE)
                scores = trees.add_values(
                    scores, trees.leaves(inputs, level.to_numpy(), tree_batch)
                )
            return pa.array(postprocess(scores))

        return arrow_udf(evaluate, data_type)(
            level_key(self.category), *self.preparation.inputs.values()
        )

    def _trees(self) -> PackedTrees:
        node_ids = self.nodes["node"].to_numpy()
        left = self.nodes["left"].to_numpy()
        indices = np.arange(len(node_ids))
        roots = np.flatnonzero(node_ids == 0)
        return PackedTrees(
            roots,
            np.full(len(roots), self.depth),
            np.where(left < 0, indices, indices - node_ids + left).astype(np.int32),
            pc.if_else(
                self.nodes["threshold"].is_valid(), self.nodes["input"], 0
            ).to_numpy(),
            self.nodes["threshold"].fill_null(math.inf).to_numpy(),
            self.nodes["level"].fill_null(0).to_numpy() if self.category else None,
            pc.list_flatten(self.nodes["value"])
            .to_numpy()
            .reshape(len(node_ids), -1)
            .T.copy(),
        )

    def _save_parameters(self, spark: SparkSession, path: str) -> dict[str, Any]:
        pq.write_table(self.nodes, buffer := io.BytesIO(), compression="zstd")
        files.write_bytes(spark, f"{path}/{NODES_FILE}", buffer.getvalue())
        return {
            "depth": self.depth,
            "base": self.base,
            "classes": self.classes,
            "category": self.category,
        }

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        preparation: Preparation,
        parameters: dict[str, Any],
    ) -> Model:
        buffer = io.BytesIO(files.read_bytes(spark, f"{path}/{NODES_FILE}"))
        return cls(preparation, pq.ParquetFile(buffer).read(), **parameters)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )
