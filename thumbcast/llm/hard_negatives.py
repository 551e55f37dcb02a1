"""Hard negative mining for contrastive training: rows with a different label that score nearly as high as a positive.

Candidates are stored in Hilbert-ordered Parquet blocks. Each task handles a batch of anchors and a stripe of the
files, and uses zone maps to skip blocks that cannot score within any of its score windows. The search never replicates
candidates through a shuffle or broadcasts vectors. The result is exact. Pruning depends on the data: most blocks are
skipped when vectors cluster or vary in few directions, and very few when they are spread evenly over many dimensions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
)

from thumbcast.functions.numbers import FractionLike, to_exact_fraction
from thumbcast.llm.zone_blocks import (
    BLOCK_ROWS,
    NO_SCORE,
    CandidateBlocks,
    WindowSearch,
)
from thumbcast.workspace import materialize

_MAX_SCORE = 2**62
_MIN_STRIPES = 4


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    A negative must score between ``band[0]`` and ``band[1]`` times its positive's score; higher-scoring rows are likely
    mislabelled. Vectors are quantized by multiplying by ``scale`` and rounding down, so scores are exact integers.
    Each task searches about ``batch_windows`` score windows at once.
    """

    positives: int = 5
    negatives: int = 10
    band: tuple[FractionLike, FractionLike] = (0.3, 0.9)
    scale: int = 256
    block_rows: int = BLOCK_ROWS
    batch_windows: int = 1024

    def __post_init__(self):
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.block_rows,
                self.batch_windows,
            )
            < 1
        ):
            raise ValueError("counts, sizes and the scale must be positive")
        if not 0 <= self.band[0] <= self.band[1] <= 1:
            raise ValueError("the band needs two ascending shares from 0 to 1")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's ``rank``.

    Rows are ranked by descending inner product with the anchor, with ties broken by ascending id. Positives are the
    top rows with the anchor's label and a different id. Negatives are the top rows with a different label within a
    positive's score band (inclusive). A positive with no negatives in its band, such as one that scores below zero,
    produces no rows.

    Ids and labels must be integers. A row is dropped if its id, label or vector is null, a component is null or not
    finite, or the vector's norm is large enough for scores to overflow 64 bits. Vectors with fewer dimensions,
    including empty ones, are zero-padded. Duplicate rows are treated as separate anchors and candidates. Empty input
    returns an empty result, and other columns are ignored. Each task keeps one batch of anchors and one block in
    memory, at 8 bytes per component, plus their scores.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * config.scale)
    df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("long").alias("label"),
        scaled.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    df = df.filter(
        isnotnull("id") & isnotnull("label") & (squared_norm < _MAX_SCORE / 2)
    )
    df = df.withColumn("vector", transform("vector", lambda x: floor(x).cast("int")))
    df = materialize(
        df.withColumn("anchor", monotonically_increasing_id()), "integer-vectors"
    )
    blocks = CandidateBlocks.write(
        df.select("id", "label", "vector"), config.block_rows
    )

    anchors = df.filter("is_anchor").drop("is_anchor")
    n_anchors = anchors.count()
    unbounded_windows = anchors.withColumns(
        {"slot": lit(0), "low": lit(-_MAX_SCORE), "high": lit(_MAX_SCORE)}
    )
    positives = _search_top_k(
        unbounded_windows, n_anchors, blocks, config, same_label=True
    ).drop("slot")
    positives = positives.withColumnsRenamed(
        {"rank": "slot", "found": "positive_id", "score": "positive_score"}
    )
    positives = materialize(anchors.join(positives, "anchor"), "positives")

    score = col("positive_score")
    bands = positives.withColumns(
        {
            "low": -_floor_scaled_score(-score, config.band[0]),
            "high": _floor_scaled_score(score, config.band[1]),
        }
    )
    negatives = _search_top_k(
        bands.filter("low <= high"),
        n_anchors * config.positives,
        blocks,
        config,
        same_label=False,
    )
    return negatives.join(positives, ["anchor", "slot"]).select(
        col("id").alias("anchor_id"),
        "positive_id",
        "rank",
        col("found").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _floor_scaled_score(score: Column, fraction: FractionLike) -> Column:
    """Compute ``floor(fraction * score)`` for a score of either sign, without overflow."""
    numerator, denominator = to_exact_fraction(fraction).as_integer_ratio()
    product = score.cast("decimal(20, 0)") * numerator
    return call_function(
        "div", product - pmod(product, lit(denominator)), lit(denominator)
    )


def _search_top_k(
    windows: DataFrame,
    n_windows: int,
    blocks: CandidateBlocks,
    config: MiningConfig,
    same_label: bool,
) -> DataFrame:
    """Return the top-k candidate ids (``found``) per ``anchor`` and ``slot``, with their ``score`` and ``rank``.

    Every stripe returns its own top k, so the stripe count only scales with the square root of the file count.
    """
    k = config.positives if same_label else config.negatives
    n_stripes = max(_MIN_STRIPES, math.isqrt(len(blocks.paths)))
    n_tasks = n_stripes * max(1, math.ceil(n_windows / config.batch_windows))

    def search_stripe(batch: pa.Table) -> pa.Table:
        top_k = WindowSearch(batch, blocks.dimensions, k, same_label)
        for path in blocks.paths[batch["task"][0].as_py() % n_stripes :: n_stripes]:
            top_k.search_file(path)
        has_match = top_k.scores != NO_SCORE
        keys = batch.select(["anchor", "slot"]).take(np.nonzero(has_match)[0])
        return keys.append_column("found", [top_k.ids[has_match]]).append_column(
            "score", [top_k.scores[has_match]]
        )

    first_task = pmod(F.hash("anchor"), lit(n_tasks // n_stripes)) * n_stripes
    task_windows = windows.withColumn(
        "task", explode(sequence(first_task, first_task + n_stripes - 1))
    ).repartitionById(n_tasks, "task")
    matches = task_windows.groupBy("task").applyInArrow(
        search_stripe, "anchor long, slot int, found long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("anchor", "slot").orderBy(desc("score"), "found")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)
