"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven 2016).

A filter is a direction; a unit vector passes it when their inner product is at least the cap height. Each code applies
a random rotation, splits the dimensions into three blocks and holds a few hundred random codewords per block. Every
combination of one codeword per block is a filter, so a code has millions of filters, but those that a vector passes can
be enumerated from three short arrays of inner products. Similar vectors share many filters, while unrelated vectors
rarely collide.

Each code's rotation applies a code-specific signed permutation between the two dense rotations of a codebook. Codes
are assigned round-robin to as many codebooks as fit in a fixed memory budget, so worker memory does not grow with the
number of codes.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from thumbcast.llm.batches import concat_ranges, start_offsets

NUM_BLOCKS = 3
PASSES_PER_CODE = 2

_FEWEST_WORDS, _MOST_WORDS = 256, 4096
_FILTERS_PER_VECTOR = 16
_MAX_CODES = 160
_CODEBOOK_BYTES = 16 << 20
_MAX_RANDOM_COLLISION_RATE = 0.25
_TRIAL_CODES = 32
_TRIAL_PAIRS = 512


class _Codebook(NamedTuple):
    """The first rotation and the codewords, stored as columns in block order with the second rotation folded in."""

    rotation: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class CapFilters:
    """``codes`` differently rotated product codes, with ``words`` codewords per block and cap height ``height``."""

    dimension: int
    words: int
    height: float
    codes: int
    seed: int

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for every filter that each unit vector passes, sorted by row."""
        codebooks = _build_codebooks(self.dimension, self.words, self.codes, self.seed)
        rows = []
        filters = []
        for codebook_index, codebook in enumerate(codebooks):
            rotated = vectors.astype(np.float32) @ codebook.rotation
            for code in range(codebook_index, self.codes, len(codebooks)):
                scores = (self._permuted(rotated, code) @ codebook.words).reshape(
                    len(vectors), NUM_BLOCKS, self.words
                )
                code_rows, code_filters = _list_decode(scores, self.height)
                rows.append(code_rows)
                filters.append(code_filters + code * self.words**NUM_BLOCKS)
        rows = np.concatenate(rows)
        filters = np.concatenate(filters)
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]

    def directions(self, code: int) -> np.ndarray:
        """Return a code's codewords as columns in block order. A filter is the sum of one codeword per block."""
        codebooks = _build_codebooks(self.dimension, self.words, self.codes, self.seed)
        rotation, words = codebooks[code % len(codebooks)]
        return self._permuted(rotation, code) @ words

    def _permuted(self, vectors: np.ndarray, code: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, self.dimension, self.words, code, 1])
        size = vectors.shape[1]
        return vectors.take(rng.permutation(size), axis=1) * rng.choice(
            np.float32([-1, 1]), size
        )


def design_filters(
    dimension: int, n_vectors: int, threshold: float, recall: float, seed: int
) -> CapFilters:
    """Tune the filters so that two vectors with cosine similarity ``threshold`` collide with probability ``recall``.

    The rotations are random, so the collision probability is independent of the data and is estimated on simulated
    pairs. Each code has many more filters than there are vectors, which keeps random collisions rare. If that is too
    selective for the dimension or threshold, coarser codes are used. Raises ``ValueError`` if the recall requires
    filters that most unrelated pairs also share, since that would amount to an all-pairs comparison.
    """
    rng = np.random.default_rng([seed, dimension])
    left = normalize_rows(rng.standard_normal((_TRIAL_PAIRS, dimension)))
    right = left
    if dimension > 1:
        noise = rng.standard_normal(left.shape)
        orthogonal = normalize_rows(
            noise - left * (noise * left).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal

    words = min(
        max(
            _FEWEST_WORDS,
            math.ceil((_FILTERS_PER_VECTOR * n_vectors) ** (1 / NUM_BLOCKS)),
        ),
        _MOST_WORDS,
    )
    while words > 1:
        height = _cap_height(dimension, PASSES_PER_CODE / words**NUM_BLOCKS)
        trial = CapFilters(dimension, words, height, _TRIAL_CODES, seed)
        match_keys = [
            filters * _TRIAL_PAIRS + rows
            for rows, filters in (trial.decode(left), trial.decode(right))
        ]
        filters, pairs = np.divmod(np.intersect1d(*match_keys), _TRIAL_PAIRS)
        n_collisions = len(
            np.unique(filters // words**NUM_BLOCKS * _TRIAL_PAIRS + pairs)
        )
        collision_rate = n_collisions / (_TRIAL_CODES * _TRIAL_PAIRS + 1)
        if (
            collision_rate
            and (codes := math.ceil(math.log1p(-recall) / math.log1p(-collision_rate)))
            <= _MAX_CODES
        ):
            if (
                codes * PASSES_PER_CODE**2
                > _MAX_RANDOM_COLLISION_RATE * words**NUM_BLOCKS
            ):
                break
            return replace(trial, codes=codes)
        words //= 2
    raise ValueError(
        f"no filters tell a cosine of {threshold} from chance in {dimension} dimensions with a recall of {recall}; "
        "raise the threshold or lower the recall"
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors along the last axis, in double precision and without overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _block_width(dimension: int) -> int:
    return max(2, math.ceil(dimension / NUM_BLOCKS))


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the height of the cap that covers ``area_fraction`` of the sphere on which the filters lie."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum(
        (1 - heights**2) ** ((NUM_BLOCKS * _block_width(dimension) - 3) / 2)
    )
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


@lru_cache(maxsize=4)
def _build_codebooks(
    dimension: int, words: int, codes: int, seed: int
) -> list[_Codebook]:
    size_bytes = (
        4 * NUM_BLOCKS * _block_width(dimension) * (dimension + NUM_BLOCKS * words)
    )
    indices = range(min(codes, max(1, _CODEBOOK_BYTES // size_bytes)))
    return [
        _build_codebook(
            dimension, words, np.random.default_rng([seed, dimension, words, i])
        )
        for i in indices
    ]


def _build_codebook(dimension: int, words: int, rng: np.random.Generator) -> _Codebook:
    width = _block_width(dimension)

    def sample_rotation(n_columns: int) -> np.ndarray:
        q, r = np.linalg.qr(rng.standard_normal((NUM_BLOCKS * width, n_columns)))
        return q * np.sign(np.diag(r))

    blocks = normalize_rows(
        rng.standard_normal((NUM_BLOCKS, words, width))
    ) / math.sqrt(NUM_BLOCKS)
    rotated = (
        blocks @ sample_rotation(NUM_BLOCKS * width).reshape(NUM_BLOCKS, width, -1)
    ).reshape(NUM_BLOCKS * words, -1)
    return _Codebook(
        sample_rotation(dimension).T.astype(np.float32), rotated.T.astype(np.float32)
    )


def _list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and filter ids for all codeword combinations whose scores sum to at least ``height``.

    Candidates are extended by one codeword per block, and pruned when even the best codewords of the remaining blocks
    cannot bring them to ``height``.
    """
    n_rows, _, words = scores.shape
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=1) - height
    rows = np.flatnonzero(slack >= 0)
    filters, budget = np.zeros(len(rows), np.int64), slack[rows]
    for block in range(NUM_BLOCKS):
        row_ids, word_ids = np.divmod(
            np.flatnonzero(scores[:, block] >= (max_scores[:, block] - slack)[:, None]),
            words,
        )
        n_candidates = np.bincount(row_ids, minlength=n_rows)
        next_words = word_ids[
            concat_ranges(start_offsets(n_candidates)[rows], n_candidates[rows])
        ]
        rows, filters, budget = [
            np.repeat(values, n_candidates[rows]) for values in (rows, filters, budget)
        ]
        budget = budget - (max_scores[rows, block] - scores[rows, block, next_words])
        feasible = budget >= 0
        rows, filters, budget = (
            rows[feasible],
            (filters * words + next_words)[feasible],
            budget[feasible],
        )
    return rows, filters
