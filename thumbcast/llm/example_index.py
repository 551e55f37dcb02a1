"""A sharded block-max index of labelled sparse vectors, built, stored and searched by the executors.

Shards are never collected to the driver. A search replicates each query to every shard, in tiles of bounded size, and
merges the per-shard nearest neighbours.
"""

import math
import pickle
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from thumbcast.llm.batches import start_offsets, unpack_lists
from thumbcast.llm.block_max import BlockMaxIndex
from thumbcast.llm.rows import repartition_for_parallelism
from thumbcast.workspace import materialize

EVIDENCE_TYPE = "array<struct<doc_id: long, label: int, cosine: double>>"

_TILE_POSTINGS = 100_000


class _Shard:
    """An index over a subset of the examples, sorted by id and using shard-local term ids."""

    def __init__(self, examples: pa.Table):
        examples = examples.sort_by("doc_id")
        self.ids = examples["doc_id"].to_numpy()
        self.labels = examples["label"].to_numpy()
        lengths, terms, weights = _unit_vectors(examples)
        self.terms, local_term_ids = np.unique(terms, return_inverse=True)
        self.index = BlockMaxIndex(lengths, local_term_ids, weights, len(self.terms))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> list[tuple[int, int, float]]:
        local_term_ids = np.searchsorted(self.terms, terms)
        in_shard = self.terms.take(local_term_ids, mode="clip") == terms
        indices, cosines = self.index.search(
            local_term_ids[in_shard], weights[in_shard], k
        )
        return list(
            zip(
                self.ids[indices].tolist(),
                self.labels[indices].tolist(),
                cosines.tolist(),
            )
        )


@dataclass(frozen=True)
class ExampleIndex:
    """An index materialized as a table with one row per shard.

    Vectors must be non-empty, with ascending ``terms`` and positive ``weights``.
    """

    shards: DataFrame
    n_shards: int
    n_examples: int

    @classmethod
    def build(cls, examples: DataFrame, shard_postings: int) -> Self:
        """Index vectors that have a ``doc_id`` and a ``label``, with about ``shard_postings`` postings per shard."""

        def build_shard(rows: pa.Table) -> pa.Table:
            return pa.table(
                {"shard": rows["shard"][:1], "content": [pickle.dumps(_Shard(rows))]}
            )

        n_examples, n_postings = examples.agg(count("*"), F.sum(size("terms"))).first()
        n_shards = max(1, math.ceil((n_postings or 0) / shard_postings))
        shard_groups = examples.withColumn(
            "shard", pmod(F.hash("doc_id"), lit(n_shards))
        ).groupBy("shard")
        shards = shard_groups.applyInArrow(build_shard, "shard int, content binary")
        return cls(materialize(shards, "example-index"), n_shards, n_examples)

    def nearest(self, queries: DataFrame, n_postings: int, k: int) -> DataFrame:
        """Return up to ``k`` nearest examples per query ``row`` as ``evidence``.

        Examples are ordered by descending cosine similarity, then ascending id. ``n_postings`` is an upper bound on
        the total number of postings in the queries.
        """
        n_slices = max(1, math.ceil(n_postings / _TILE_POSTINGS))
        evidence_type = to_arrow_type(DataType.fromDDL(EVIDENCE_TYPE))

        def search_tile(query_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
            if not (len(query_rows) and len(shard_rows)):
                return pa.table(
                    {
                        "row": query_rows["row"][:0],
                        "evidence": pa.array([], evidence_type),
                    }
                )
            shard, (lengths, terms, weights) = pickle.loads(
                shard_rows["content"][0].as_py()
            ), _unit_vectors(query_rows)

            @lru_cache(maxsize=4096)
            def search_cached(term_bytes: bytes, weight_bytes: bytes) -> list[tuple]:
                return shard.nearest(
                    np.frombuffer(term_bytes, np.int64), np.frombuffer(weight_bytes), k
                )

            vectors = zip(
                *(
                    np.split(values, start_offsets(lengths)[1:])
                    for values in (terms, weights)
                )
            )
            neighbours = [
                search_cached(terms.tobytes(), weights.tobytes())
                for terms, weights in vectors
            ]
            return pa.table(
                {
                    "row": query_rows["row"],
                    "evidence": pa.array(neighbours, evidence_type),
                }
            )

        first_tile = pmod(F.hash("row"), lit(n_slices)) * self.n_shards
        tiled_queries = queries.withColumn(
            "tile", explode(sequence(first_tile, first_tile + self.n_shards - 1))
        )
        shard_tile_ids = sequence(
            "shard", lit(n_slices * self.n_shards - 1), lit(self.n_shards)
        )
        tiled_shards = self.shards.select(
            explode(shard_tile_ids).alias("tile"), "content"
        )
        tiles = (
            repartition_for_parallelism(tiled_queries, "tile")
            .groupBy("tile")
            .cogroup(repartition_for_parallelism(tiled_shards, "tile").groupBy("tile"))
        )
        shard_results = tiles.applyInArrow(
            search_tile, f"row long, evidence {EVIDENCE_TYPE}"
        )

        merged = flatten(collect_list("evidence"))
        sortable = transform(
            merged, lambda example: struct(-example["cosine"], example.alias("example"))
        )
        return shard_results.groupBy("row").agg(
            F.slice(sort_array(sortable), 1, k)["example"].alias("evidence")
        )


def _unit_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (lengths, terms), (_, weights) = (
        unpack_lists(rows[name].combine_chunks()) for name in ("terms", "weights")
    )
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    return lengths, terms, weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
