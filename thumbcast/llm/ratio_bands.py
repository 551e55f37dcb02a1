"""Estimate a corpus's typical compression ratios as a median and a robust standard deviation per text length.

Spark builds a histogram of texts by rounded length and ratio, and the medians are computed from it. The histogram does
not grow with the corpus and does not depend on its partitioning.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, log2, size

# Each band is (length in bytes, min ratio, max ratio).
Bands = tuple[tuple[float, float, float], ...]

_STEPS_PER_DOUBLING = 32
_STEPS_PER_BIN = 16
_MAX_BORROWED_BINS = 2
_TEXT_WEIGHT = 1 << 24
# Minimum standard deviation, as a fraction of the median. Long texts in one language vary so little that their bands
# would otherwise reject texts in other languages.
_MIN_SPREAD = 0.015


def fit_text_bands(
    sizes_df: DataFrame,
    outer_bands: Bands,
    spreads: tuple[float, float],
    min_texts: int,
) -> Bands:
    """Fit bounds for ``compressed_bytes / n_bytes``, using two bins per doubling of the length.

    A bin with fewer than ``min_texts`` texts is pooled with its neighbours. If there are still too few, the bounds
    widen toward ``outer_bands`` in proportion to the shortfall.
    """
    length_step = F.round(log2("n_bytes") * _STEPS_PER_DOUBLING)
    histogram_df = sizes_df.groupBy(
        length_step, F.round(col("compressed_bytes") / col("n_bytes"), 3)
    ).count()
    steps, ratios, counts = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )

    bins, bin_masks = steps // _STEPS_PER_BIN, {}
    for bin_id in np.unique(bins):
        for radius in range(_MAX_BORROWED_BINS + 1):
            if counts[mask := np.abs(bins - bin_id) <= radius].sum() >= min_texts:
                break
        bin_masks[_weighted_median(steps[mask], counts[mask])] = mask
    if not bin_masks:
        return outer_bands

    centers = sorted(bin_masks)
    medians = [
        _weighted_median(ratios[bin_masks[center]], counts[bin_masks[center]])
        for center in centers
    ]
    deviations = ratios - np.interp(steps, centers, medians)
    fitted_bands = []
    for center, median in zip(centers, medians):
        # Estimating the spread takes more samples than the median, so always pool neighbouring bins.
        # Deviations are inversely proportional to the square root of the length.
        mask = bin_masks[center] | (
            np.abs(bins - center // _STEPS_PER_BIN) <= _MAX_BORROWED_BINS
        )
        scaled = deviations[mask] * np.sqrt(
            2 ** ((steps[mask] - center) / _STEPS_PER_DOUBLING)
        )
        bounds = _compute_limits(median, scaled, counts[mask], spreads)
        fit_weight = counts[bin_masks[center]].sum() / min_texts
        fitted_bands.append(
            _blend_limits(
                2 ** (center / _STEPS_PER_DOUBLING), bounds, outer_bands, fit_weight
            )
        )
    missing_lengths = [
        2**power
        for power in range(33)
        if not any(0.5 < band[0] / 2**power < 2 for band in fitted_bands)
    ]
    return tuple(
        sorted([*fitted_bands, *_interpolate_bands(outer_bands, missing_lengths)])
    )


def fit_chunk_bands(
    sizes_df: DataFrame,
    chunk_bytes: int,
    outer_bands: Bands,
    spreads: tuple[float, float],
    min_texts: int,
) -> Bands:
    """Fit ratio bounds from ``compressed_chunks``, where each uncompressed chunk is ``chunk_bytes`` long.

    The bounds widen toward ``outer_bands`` if fewer than ``min_texts`` texts have chunks. Each text's weight is split
    across its chunks, so that one very large text cannot dominate the fit.
    """
    chunks_df = sizes_df.select(
        size("compressed_chunks").alias("n_chunks"),
        explode("compressed_chunks").alias("bytes"),
    )
    histogram_df = chunks_df.groupBy("bytes").agg(
        F.sum(ceil(_TEXT_WEIGHT / col("n_chunks")))
    )
    compressed_sizes, weights = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    ratios = compressed_sizes / chunk_bytes
    counts = weights / _TEXT_WEIGHT
    if not len(counts):
        return outer_bands
    median = _weighted_median(ratios, counts)
    return (
        _blend_limits(
            chunk_bytes,
            _compute_limits(median, ratios - median, counts, spreads),
            outer_bands,
            counts.sum() / min_texts,
        ),
    )


def _blend_limits(
    length: float, bounds: tuple[float, float], outer_bands: Bands, fit_weight: float
) -> tuple[float, float, float]:
    """Return a band interpolated from the outer bounds toward the fitted ``bounds`` by ``fit_weight``, capped at 1."""
    ((_, *outer_bounds),), weight = _interpolate_bands(outer_bands, [length]), min(
        float(fit_weight), 1.0
    )
    return length, *(
        weight * fitted + (1 - weight) * outer
        for fitted, outer in zip(bounds, outer_bounds)
    )


def _compute_limits(
    median: float, deviations: np.ndarray, counts: np.ndarray, spreads: Sequence[float]
) -> tuple[float, float]:
    """Return the bounds at ``spreads`` robust standard deviations below and above the median.

    The standard deviation is estimated from the median absolute deviation (MAD), plus one standard error.
    """
    robust_std = (
        1.4826
        * _weighted_median(np.abs(deviations), counts)
        * (1 + 1.17 / float(counts.sum()) ** 0.5)
    )
    lower_margin, upper_margin = (
        factor * max(robust_std, _MIN_SPREAD * median) for factor in spreads
    )
    return median - lower_margin, median + upper_margin


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


def _interpolate_bands(bands: Bands, lengths: list[float]) -> Bands:
    band_lengths, *bounds = zip(*bands)
    return tuple(
        zip(
            lengths,
            *(
                np.interp(np.log2(lengths), np.log2(band_lengths), bound).tolist()
                for bound in bounds
            ),
        )
    )
