"""Cross-tokenizer alignment: link byte-level tokens (A) to the SentencePiece tokens (B) whose bytes overlap them.

Many groups are exact matches (``twins``): one A token and one B token with identical bytes. These links are identified
by a lookup array precomputed from the two vocabularies, and each task counts them in a dense vector indexed by A token
id. Only the remaining links become rows of id pairs, which each task pre-aggregates before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    posexplode,
    zeroifnull,
)

from thumbcast.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    pack_lists,
    slices_by_weight,
)
from thumbcast.llm.pieces import PieceModel
from thumbcast.llm.token_links import Links, Vocabularies
from thumbcast.llm.tokenizer import TokenizerFile
from thumbcast.workspace import materialize

# Maximum number of pair counts to broadcast, at 16 bytes each.
MAX_FREQUENT_PAIRS = 1_000_000

# Each worker loads two tokenizers, so the word cache and slices are smaller than for a single tokenizer.
_WORD_CACHE_SIZE = 500_000
_TEXT_SLICE_BYTES = 1 << 20
_ID_SLICE_BYTES = 1 << 17
_MAX_PENDING_PAIRS = 1 << 19

_PAIR_COUNTS_SCHEMA = "a_id int, b_id int, documents long"
_STATS_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
)


class Alignment:
    """A corpus encoded once with both tokenizers and materialized in the shared folder.

    A space is prepended to A's input, because B adds one itself. Special tokens are neither added nor recognised.
    A text yields no tokens if it is null or empty, or if either encoding does not round-trip to its exact bytes.
    Duplicate rows and null ids are treated as ordinary documents, empty input gives empty results, and other columns
    are ignored. Each text is aligned without chunking, using temporary arrays of about 50 times its size.
    """

    def __init__(
        self,
        docs: DataFrame,
        a: TokenizerFile,
        b: PieceModel,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self.vocabularies = Vocabularies.of(a, b)
        encode = partial(
            _encode,
            vocabularies=self.vocabularies,
            a=replace(a, cached_words=_WORD_CACHE_SIZE),
            b=b,
        )
        ids = map_texts(text_column, encode, "struct<a_ids: binary, b_ids: binary>")
        encoded_df = docs.select(
            col(id_column).alias("doc_id"), ids.alias("ids")
        ).select("doc_id", "ids.*")
        self._encoded = materialize(encoded_df, "encoded-twice")

    def pair_counts(self) -> DataFrame:
        """Return each linked (``a_id``, ``b_id``) pair with its document frequency in ``documents``."""
        count_links = partial(_count_links, vocabularies=self.vocabularies)
        partials_df = map_batches(
            self._encoded.drop("doc_id"),
            count_links,
            f"{_PAIR_COUNTS_SCHEMA}, twins array<long>",
        )
        partials_df = materialize(partials_df, "link-counts")
        inexact_df = (
            partials_df.filter("a_id IS NOT NULL")
            .groupBy("a_id", "b_id")
            .agg(F.sum("documents").alias("documents"))
        )

        exploded_df = partials_df.select(
            posexplode("twins").alias("a_id", "documents")
        ).filter("documents > 0")
        totals = (
            exploded_df.groupBy("a_id")
            .agg(F.sum("documents").alias("documents"))
            .toArrow()
        )
        exact_counts = totals.add_column(
            1, "b_id", pa.array(self.vocabularies.twins[totals["a_id"].to_numpy()])
        )
        return materialize(
            inexact_df.union(
                partials_df.sparkSession.createDataFrame(
                    exact_counts, _PAIR_COUNTS_SCHEMA
                )
            ),
            "pair-counts",
        )

    def documents(
        self,
        counts: DataFrame,
        *columns: Column | str,
        frequent_pairs: int = MAX_FREQUENT_PAIRS,
    ) -> DataFrame:
        """Return each row's ``doc_id``, its token, group and link counts, and link frequency stats from ``counts``.

        ``count_sum`` is the sum of the counts of the document's links, and ``n_best`` is the number of links with the
        maximum count for their A id, ties included. Pairs missing from ``counts`` count as 0. Extra ``columns`` can
        select or derive from ``groups``, the full alignment formatted as ``a1,a2|b1;a3|b2,b3``.

        Counts for exact matches and at most ``frequent_pairs`` other pairs are broadcast. Links of the remaining pairs,
        none of which is frequent enough to be a hot key, are joined with ``counts``.
        """
        counts = counts.withColumn(
            "pair",
            col("a_id").cast("long") * len(self.vocabularies.b_bytes) + col("b_id"),
        )
        exact_matches = pa.table(
            {
                "a_id": np.arange(len(self.vocabularies.twins)),
                "twin": self.vocabularies.twins,
            }
        )
        max_counts_df = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
        # Both broadcast tables have at most one row per A token id.
        counts = counts.join(
            broadcast(counts.sparkSession.createDataFrame(exact_matches)), "a_id"
        )
        counts = counts.join(broadcast(max_counts_df), "a_id").withColumn(
            "best", col("documents") == col("highest")
        )

        is_exact = col("b_id") == col("twin")
        lookup = counts.filter(
            is_exact
            | (
                _frequency_bucket()
                >= _find_cutoff_bucket(counts.filter(~is_exact), frequent_pairs)
            )
        )
        lookup = lookup.select("pair", "documents", "best").toArrow().sort_by("pair")
        broadcast_lookup = counts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in lookup.columns]
        )
        compute_stats = partial(
            _compute_document_stats,
            vocabularies=self.vocabularies,
            known=broadcast_lookup,
        )
        schema = f"{self._encoded.select('doc_id').schema.toDDL()}, {_STATS_SCHEMA}, groups string, rare array<long>"
        stats_df = map_batches(self._encoded, compute_stats, schema)
        selected_df = stats_df.select(
            *stats_df.columns[:-2], *columns, col("rare").alias("_rare")
        )
        aligned_df = materialize(
            selected_df.withColumn("_row", monotonically_increasing_id()),
            "aligned-documents",
        )

        rare_pairs_df = (
            aligned_df.select("_row", explode("_rare").alias("pair"))
            .groupBy("_row", "pair")
            .count()
        )
        rare_stats_df = (
            rare_pairs_df.join(counts, "pair")
            .groupBy("_row")
            .agg(
                F.sum(col("count") * col("best").cast("long")).alias("_n_best"),
                F.sum(col("count") * col("documents")).alias("_count_sum"),
            )
        )
        totals = {
            name: col(name) + zeroifnull(f"_{name}") for name in ("n_best", "count_sum")
        }
        return (
            aligned_df.join(rare_stats_df, "_row", "left")
            .withColumns(totals)
            .drop("_rare", *rare_stats_df.columns)
        )


def _frequency_bucket() -> Column:
    return floor(8 * log2("documents"))


def _find_cutoff_bucket(counts: DataFrame, max_pairs: int) -> float:
    """Return the lowest frequency bucket with at most ``max_pairs`` pairs in or above it, or infinity if none."""
    histogram = sorted(
        counts.groupBy(_frequency_bucket()).count().collect(), reverse=True
    )
    cumulative = accumulate(n_pairs for _, n_pairs in histogram)
    return min(
        (
            bucket
            for (bucket, _), n_pairs in zip(histogram, cumulative)
            if n_pairs <= max_pairs
        ),
        default=float("inf"),
    )


def _encode(
    texts: pa.Array, vocabularies: Vocabularies, a: TokenizerFile, b: PieceModel
) -> pa.StructArray:
    slices = slices_by_weight(pc.binary_length(texts).to_numpy(), _TEXT_SLICE_BYTES)
    return pa.concat_arrays(
        [vocabularies.encode(texts[row_slice], a, b) for row_slice in slices]
    )


def _iter_linked_slices(
    batches: Batches, vocabularies: Vocabularies
) -> Iterator[tuple[pa.RecordBatch, Links]]:
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["a_ids"]).to_numpy(), _ID_SLICE_BYTES
        ):
            yield batch[row_slice], vocabularies.links(
                batch["a_ids"][row_slice], batch["b_ids"][row_slice]
            )


def _count_links(batches: Batches, vocabularies: Vocabularies) -> Batches:
    """Yield document counts for inexact pairs, then one row with the task's vector of exact-match counts.

    Tokens with identical bytes can also overlap inside a multi-token group. Those links are added to the vector too,
    so that a document is counted only once per pair.
    """
    n_a = len(vocabularies.a_bytes)
    n_b = len(vocabularies.b_bytes)
    exact_counts = np.zeros(n_a, np.int64)
    pending = []

    def flush_pending() -> pa.RecordBatch:
        pair_keys, doc_counts = np.unique(np.concatenate(pending), return_counts=True)
        pending.clear()
        a_ids, b_ids = (ids.astype(np.int32) for ids in np.divmod(pair_keys, n_b))
        null_vectors = pa.nulls(len(pair_keys), pa.list_(pa.int64()))
        return pa.record_batch(
            {
                "a_id": a_ids,
                "b_id": b_ids,
                "documents": doc_counts,
                "twins": null_vectors,
            }
        )

    for _, links in _iter_linked_slices(batches, vocabularies):
        is_exact = vocabularies.twins.take(links.a) == links.b
        doc_token_keys = links.text * n_a + links.a
        exact_counts += np.bincount(
            _distinct(doc_token_keys[is_exact]) % n_a, minlength=n_a
        )
        pending.append(
            _distinct(doc_token_keys[~is_exact] * n_b + links.b[~is_exact])
            % (n_a * n_b)
        )
        if sum(map(len, pending)) >= _MAX_PENDING_PAIRS:
            yield flush_pending()
    if pending:
        yield flush_pending()
    null_id = pa.nulls(1, pa.int32())
    yield pa.record_batch(
        {
            "a_id": null_id,
            "b_id": null_id,
            "documents": pa.nulls(1, pa.int64()),
            "twins": [exact_counts],
        }
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _compute_document_stats(
    batches: Batches, vocabularies: Vocabularies, known: Broadcast
) -> Batches:
    # Append a sentinel larger than any pair key so that searchsorted always returns a valid index.
    pair_keys, doc_counts, is_best = (
        np.append(column, sentinel)
        for column, sentinel in zip(known.value, (1 << 62, 0, False))
    )
    n_b = len(vocabularies.b_bytes)
    exact_indices = np.searchsorted(
        pair_keys, np.arange(len(vocabularies.twins)) * n_b + vocabularies.twins
    )
    for batch, links in _iter_linked_slices(batches, vocabularies):
        link_keys = links.a * n_b + links.b
        indices = exact_indices.take(links.a)
        inexact_links = np.flatnonzero(vocabularies.twins.take(links.a) != links.b)
        indices[inexact_links] = np.searchsorted(pair_keys, link_keys[inexact_links])
        found = pair_keys.take(indices) == link_keys
        sum_per_doc = partial(
            _sum_segments, np.searchsorted(links.text, np.arange(len(batch) + 1))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_a": sum_per_doc(links.ends_a),
                "n_b": sum_per_doc(links.ends_b),
                "n_groups": sum_per_doc(links.ends_group),
                "n_links": np.bincount(links.text, minlength=len(batch)),
                "n_best": sum_per_doc(is_best.take(indices) & found),
                "count_sum": sum_per_doc(doc_counts.take(indices) * found),
                "groups": vocabularies.spell_groups(links, len(batch)).cast(
                    pa.string()
                ),
                "rare": pack_lists(sum_per_doc(~found), link_keys[~found]),
            }
        )


def _sum_segments(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][bounds])
