"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

import random
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, explode, min_by

from thumbcast.llm.batches import Batches, map_batches, pack_lists
from thumbcast.llm.rows import join_salted
from thumbcast.workspace import materialize

EDGES_SCHEMA = "a long, b long"

_MAX_EDGES_IN_MEMORY = 500_000
_STARS_SCHEMA = "centre long, rank long, leaves array<long>"


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component_id`` column to ``vertices`` with the minimum ``id`` in each connected component.

    ``vertices`` needs a unique long ``vertex`` and an ``id``; ``edges`` holds vertex pairs ``a`` and ``b``. Each
    iteration merges every vertex into the neighbour with the lowest random rank, which shrinks any graph by a constant
    factor. Intermediate results are materialized to the shared directory. To avoid skew, no component is collected
    under a single key: a high-degree vertex is joined once per bounded-size star, and joins on labels are salted.
    """
    labelled = vertices.join(_labels(edges), "vertex", "left").withColumn(
        "label", coalesce("label", "vertex")
    )
    labelled = materialize(labelled, "components")
    component_ids = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    return join_salted(labelled, component_ids, "label", "vertex").drop("label")


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(a, b)`` to a spanning forest that links each vertex to its component's minimum vertex."""
    vertices, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints[: len(a)], endpoints[len(a) :]
    parent = np.arange(len(vertices))
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    leaves = np.flatnonzero(parent != np.arange(len(vertices)))
    return vertices[leaves], vertices[parent[leaves]]


def _labels(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` that has an edge to a ``label``, a representative vertex of its component."""
    merges = []
    for seed in count():
        stars = map_batches(
            edges.filter(col("a") != col("b")),
            partial(_combine_edges_into_stars, seed=seed),
            _STARS_SCHEMA,
        )
        stars = materialize(stars, "stars")
        if stars.isEmpty():
            break
        candidates = stars.select(
            explode(array_append("leaves", col("centre"))).alias("vertex"),
            "centre",
            "rank",
        )
        merges.append(
            materialize(
                candidates.groupBy("vertex").agg(
                    min_by("centre", "rank").alias("label")
                ),
                "merges",
            )
        )
        star_edges = stars.join(merges[-1].toDF("centre", "b"), "centre").select(
            explode("leaves").alias("leaf"), "b"
        )
        edges = star_edges.join(merges[-1].toDF("leaf", "a"), "leaf").select("a", "b")

    labels = merges.pop() if merges else stars.drop("leaves").toDF("vertex", "label")
    for previous_labels in reversed(merges):
        joined = join_salted(
            previous_labels, labels.toDF("label", "later"), "label", "vertex"
        )
        labels = joined.select("vertex", coalesce("later", "label").alias("label"))
    return labels


def _combine_edges_into_stars(batches: Batches, seed: int) -> Batches:
    """Combine edges map-side, one bounded buffer at a time, into stars centred on their lowest-ranked vertices.

    A rank is the vertex times a random odd number modulo 2**64, so the mapping is invertible.
    """
    multiplier = random.Random(seed).getrandbits(64) | 1
    to_rank, to_vertex = np.array(
        [multiplier, pow(multiplier, -1, 2**64)], np.uint64
    ).view(np.int64)

    def build_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        leaves, centres = spanning_stars(
            edges["a"].to_numpy() * to_rank, edges["b"].to_numpy() * to_rank
        )
        ranks, sizes = np.unique(centres, return_counts=True)
        leaves_by_centre = pack_lists(
            sizes, leaves[np.argsort(centres, kind="stable")] * to_vertex
        )
        return pa.record_batch(
            {"centre": ranks * to_vertex, "rank": ranks, "leaves": leaves_by_centre}
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield build_stars(buffer)
            buffer = []
    if buffer:
        yield build_stars(buffer)
