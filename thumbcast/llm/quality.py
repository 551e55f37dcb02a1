"""Quality filtering based on word statistics and length-specific bands of zstandard compression ratios.

The compression ratio is compressed bytes divided by UTF-8 bytes. Repetitive text falls below the band for its length,
and encoded or random text above it. The bands are fitted to the corpus. Fixed-size chunks are also checked, to catch
documents whose good and bad sections average out.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice, pairwise
from math import log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, try_divide, when
from xxhash import xxh3_64_intdigest

from thumbcast.columns import quoted
from thumbcast.functions.core import ColumnOrName, first_match
from thumbcast.llm.batches import map_texts
from thumbcast.llm.ratio_bands import Bands, fit_chunk_bands, fit_text_bands
from thumbcast.workspace import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

# (length in bytes, min ratio, max ratio): outer bounds for prose in alphabetic scripts at compression level 3.
PROSE_BANDS = (
    (64, 0.45, 1.25),
    (128, 0.38, 1.10),
    (256, 0.33, 0.92),
    (512, 0.29, 0.78),
    (1024, 0.25, 0.70),
    (4096, 0.20, 0.60),
    (16384, 0.16, 0.55),
    (65536, 0.14, 0.52),
)

_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
    "compressed_bytes",
)
_METRICS_TYPE = f"struct<{', '.join(f'{name}: long' for name in _COUNT_FIELDS)}, compressed_chunks: array<int>, sketch: long>"
_WHITE_SPACE_AND_CONTINUATIONS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_POSITION_WEIGHTS = np.array(
    [xxh3_64_intdigest(bytes([position])) | 1 for position in range(WINDOW_WORDS)],
    np.uint64,
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` are interpolated over log length and clamped outside their range.

    Wherever at least ``min_texts`` texts have a similar length, the bands are narrowed to ``spreads`` robust standard
    deviations below and above the corpus median ratio. With fewer texts they are only partially narrowed. The upper
    margin is wider because a few names, numbers or keys raise the ratio of valid prose. Set ``spreads=None`` to use
    the bands without fitting.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: Bands = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_percent: int = 30
    level: int = 3
    spreads: tuple[float, float] | None = (3.5, 6.0)
    min_texts: int = 50

    def __post_init__(self):
        lengths = [band[0] for band in self.bands]
        if (
            not lengths
            or lengths != sorted(set(lengths))
            or min(lengths[0], self.chunk_bytes) < 1
        ):
            raise ValueError(
                "bands need positive lengths in ascending order, and chunks a positive size"
            )
        if self.min_texts < 1 or (self.spreads and min(self.spreads) <= 0):
            raise ValueError("min_texts and spreads must be positive")


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, metrics and pass/fail result, computed over its full text. No text is shuffled.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words in any 8-word window that occurs more than once.
    ``base_failed`` flags too few words or too many repeated words. ``reason`` is the first rule that the document
    fails, or null if it is ``kept``. Ratio bounds are inclusive.

    The bands are fitted to all texts that pass the word rules and the outer bounds, after removing exact duplicates and
    most near duplicates. Each result therefore depends on the rest of ``docs``, which is assumed to be mostly valid.

    Null and empty texts have counts of 0 and a null ratio, and fail the minimum word count. Duplicate rows and null ids
    are assessed like any other row, empty input returns an empty result, and other columns are ignored. A worker holds
    the words of one text in memory at a time, at about 70 bytes per word.
    """
    metrics_df = materialize(
        _compute_metrics(docs, col(id_column), text_column, rules), "quality-measures"
    )
    return _apply_rules(metrics_df, rules, *_fit_bands(metrics_df, rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns regardless of their names.

    Metrics are computed twice, to fit the bands and to apply the rules, which avoids writing the texts to disk.
    """
    metrics_df = _compute_metrics(
        docs, struct(*map(quoted, docs.columns)), text_column, rules
    )
    return (
        _apply_rules(metrics_df, rules, *_fit_bands(metrics_df, rules))
        .filter("kept")
        .select("doc_id.*")
    )


def _compute_metrics(
    docs: DataFrame, key: Column, text_column: str, rules: QualityRules
) -> DataFrame:
    metrics_df = docs.select(
        key.alias("doc_id"), _measure_text(text_column, rules).alias("measures")
    )
    return metrics_df.select("doc_id", "measures.*")


def _fit_bands(metrics_df: DataFrame, rules: QualityRules) -> tuple[Bands, Bands]:
    """Fit the compression ratio bands for full texts and for chunks."""
    if rules.spreads is None:
        return rules.bands, rules.bands
    too_short, too_repetitive = _word_rule_violations(rules)
    in_bounds = try_divide("compressed_bytes", "n_bytes").between(
        *_interpolate(col("n_bytes"), rules.bands)
    )
    # Filtering here would make Spark evaluate the metrics UDF twice per text.
    sizes = when(
        in_bounds & ~too_short & ~too_repetitive,
        struct("n_bytes", "compressed_bytes", "compressed_chunks"),
    )
    deduped_df = (
        metrics_df.groupBy("sketch")
        .agg(F.min(sizes).alias("sizes"))
        .filter(col("sizes").isNotNull())
    )
    sizes_df = materialize(deduped_df.select("sizes.*"), "quality-sizes")
    fit_args = rules.bands, rules.spreads, rules.min_texts
    return fit_text_bands(sizes_df, *fit_args), fit_chunk_bands(
        sizes_df, rules.chunk_bytes, *fit_args
    )


def _word_rule_violations(rules: QualityRules) -> tuple[Column, Column]:
    """Return boolean columns that flag too few words and too many repeated words."""
    n_words = col("n_words")
    return (
        n_words < rules.min_words,
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
    )


def _apply_rules(
    metrics_df: DataFrame, rules: QualityRules, text_bands: Bands, chunk_bands: Bands
) -> DataFrame:
    chunk_sizes = col("compressed_chunks")
    chunk_length = lit(rules.chunk_bytes)
    min_size, max_size = (
        bound * chunk_length
        for bound in _compression_ratio_bounds(chunk_length, chunk_bands, rules.bands)
    )
    min_ratio, max_ratio = _compression_ratio_bounds(
        col("n_bytes"), text_bands, rules.bands
    )
    ratios_df = metrics_df.withColumns(
        {
            "ratio": try_divide("compressed_bytes", "n_bytes"),
            "min_ratio": min_ratio,
            "max_ratio": max_ratio,
            "n_chunks": F.size(chunk_sizes),
            "n_repetitive_chunks": F.size(
                F.filter(chunk_sizes, lambda size: size < min_size)
            ),
            "n_incompressible_chunks": F.size(
                F.filter(chunk_sizes, lambda size: size > max_size)
            ),
        }
    )
    too_short, too_repetitive = _word_rule_violations(rules)
    n_bad_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    bad_chunk_threshold = col("n_chunks") * rules.max_bad_chunk_percent
    reason = first_match(
        [
            (too_short, "too_few_words"),
            (too_repetitive, "repeated_words"),
            (col("ratio") < col("min_ratio"), "repetitive"),
            (col("ratio") > col("max_ratio"), "incompressible"),
            (
                100 * col("n_repetitive_chunks") > bad_chunk_threshold,
                "repetitive_chunks",
            ),
            (
                100 * col("n_incompressible_chunks") > bad_chunk_threshold,
                "incompressible_chunks",
            ),
            (100 * n_bad_chunks > bad_chunk_threshold, "mixed_chunks"),
        ]
    )
    assessed_df = ratios_df.withColumns(
        {"base_failed": too_short | too_repetitive, "reason": reason}
    )
    return assessed_df.withColumn("kept", col("reason").isNull()).drop(
        "compressed_bytes", "compressed_chunks", "sketch"
    )


def _compression_ratio_bounds(
    length: Column, fitted_bands: Bands, outer_bands: Bands
) -> tuple[Column, Column]:
    """Return the minimum and maximum allowed ratio for a text of ``length`` bytes."""
    lower_bounds, upper_bounds = zip(
        _interpolate(length, fitted_bands), _interpolate(length, outer_bands)
    )
    return greatest(*lower_bounds), least(*upper_bounds)


def _interpolate(length: Column, bands: Bands) -> tuple[Column, Column]:
    def interpolate_bound(bound_index: int) -> Column:
        cases = [(length <= bands[0][0], float(bands[0][bound_index]))]
        for left, right in pairwise(bands):
            fraction = F.log2(length / left[0]) / log2(right[0] / left[0])
            cases.append(
                (
                    length <= right[0],
                    left[bound_index] * (1 - fraction) + right[bound_index] * fraction,
                )
            )
        return first_match(cases, float(bands[-1][bound_index]))

    return interpolate_bound(1), interpolate_bound(2)


def _measure_text(text: ColumnOrName, rules: QualityRules) -> Column:
    def compute_batch_metrics(texts: pa.Array) -> list[tuple]:
        zstd_compress = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        ).compress
        rows = []
        for content in texts.cast(pa.large_binary()).to_pylist():
            *counts, min_hash = _word_statistics(content)
            chunk_sizes = [
                len(zstd_compress(chunk))
                for chunk in _split_chunks(content, rules.chunk_bytes)
            ]
            rows.append(
                (
                    *counts,
                    len(content),
                    len(zstd_compress(content)),
                    chunk_sizes,
                    min_hash,
                )
            )
        return rows

    return map_texts(text, compute_batch_metrics, _METRICS_TYPE)


def _split_chunks(content: bytes, size: int) -> list[memoryview]:
    """Split the text into chunks of exactly ``size`` bytes, or none if it is too short. The last two may overlap."""
    view = memoryview(content)
    last_start = len(content) - size
    return [
        view[start : start + size]
        for start in (*range(0, last_start, size), last_start)
        if start >= 0
    ]


def _word_statistics(content: bytes) -> tuple[int, ...]:
    """Return the five text counts and a MinHash of the word windows, shared by exact and most near duplicates."""
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    hashes = _window_hashes(words)
    return (
        len(words),
        len(content.translate(None, _WHITE_SPACE_AND_CONTINUATIONS)),
        len(content) - len(content.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words, hashes),
        int(hashes.min()) >> 1 if len(hashes) else 0,
    )


def _window_hashes(words: list[bytes]) -> np.ndarray:
    """Hash each sliding window as a position-weighted sum of its word hashes, so each word is hashed only once."""
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.uint64)
    return np.correlate(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
        _POSITION_WEIGHTS,
    )


def _count_repeated_words(words: list[bytes], hashes: np.ndarray) -> int:
    """Count the words covered by windows that occur more than once.

    Only windows with colliding hashes are compared word by word, to avoid holding all windows of a long text in memory.
    """

    def iter_windows() -> Iterator[tuple[bytes, ...]]:
        return zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))

    sorted_hashes = np.sort(hashes)
    if not len(
        duplicate_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        return 0
    is_candidate = np.isin(hashes, duplicate_hashes)
    counts = Counter(compress(iter_windows(), is_candidate))
    starts = np.flatnonzero(is_candidate)[
        [counts[window] > 1 for window in compress(iter_windows(), is_candidate)]
    ]
    return int(np.minimum(np.diff(starts, prepend=-WINDOW_WORDS), WINDOW_WORDS).sum())
