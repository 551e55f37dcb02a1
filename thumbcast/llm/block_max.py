"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel 2011)."""

import numpy as np

from thumbcast.llm.batches import concat_ranges, start_offsets

# Inner products that are equal to this many decimal places are treated as ties.
_DECIMALS = 12


class BlockMaxIndex:
    """An inverted index of sparse vectors with non-negative weights, partitioned into blocks of examples.

    Each segment (the part of a posting list within one block) stores its maximum weight. These maxima give an upper
    bound on a query's inner product with any example in a block, so a search scores the most promising blocks first
    and prunes those that cannot enter the top k. Examples are sorted by their highest-weighted term to keep the bounds
    tight.
    """

    def __init__(
        self,
        lengths: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block: int = 64,
    ):
        """Build the index. Example ``i`` has the next ``lengths[i]`` terms and weights, and must not be empty."""
        example_ids = np.repeat(np.arange(len(lengths)), lengths)
        top_postings = np.lexsort((-weights, example_ids))[start_offsets(lengths)]
        self._example_at = np.lexsort((-weights[top_postings], terms[top_postings]))
        self._block = block
        self._n_blocks = -(-len(lengths) // block)

        positions = np.argsort(self._example_at)[example_ids]
        order = np.lexsort((positions, terms))
        self._places = positions[order].astype(np.int32)
        self._weights = weights[order]
        segment_keys = (
            terms[order].astype(np.int64) * self._n_blocks + self._places // block
        )
        _, self._starts, self._lengths = np.unique(
            segment_keys, return_index=True, return_counts=True
        )
        self._blocks = self._places[self._starts] // block
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_stretches = np.bincount(
            terms[order][self._starts], minlength=n_terms
        )
        self._term_starts = start_offsets(self._term_stretches)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to ``k`` top examples by positive inner product; lower ids win ties."""
        segments = concat_ranges(self._term_starts[terms], self._term_stretches[terms])
        query_weights = np.repeat(weights, self._term_stretches[terms])
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            in_batch = np.zeros(self._n_blocks, bool)
            in_batch[pending[:batch_size]] = True
            batch_ids, batch_scores = self._score(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_k) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._starts[segments], self._lengths[segments])
        positions, inverse = np.unique(self._places[postings], return_inverse=True)
        scores = np.bincount(
            inverse,
            np.repeat(query_weights, self._lengths[segments]) * self._weights[postings],
        )
        return self._example_at[positions], scores.round(_DECIMALS)
