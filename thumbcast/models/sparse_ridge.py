"""Ridge regression on any number of sparse features, using the preconditioned conjugate gradient method.

Rows are cached on the executors in blocks, and the weights are stored in a DataFrame with one row per feature. Each
iteration sends a block the values of only the features it contains and sums the partial results, so neither the weight
vector nor a feature present in every row is ever collected on one node. The Chronopoulos and Gear (1989) recurrence
computes both of its inner products in that same pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    when,
)

from thumbcast.workspace import materialize, ship_package

INTERCEPT = 0

_BLOCK_ENTRIES = 1_000_000
_MAX_BLOCK_ENTRIES = 3_000_000
_MIN_BLOCKS = 4
_MAX_ITERATIONS = 5_000


def fit_sparse_ridge(
    entries: DataFrame, alpha: float, tolerance: float = 5e-5
) -> DataFrame:
    """Return the ``weight`` per ``feature`` that minimises squared error plus ``alpha`` times the squared weights.

    ``entries`` has a ``value`` for each ``row`` and ``feature``, both integers, and that row's ``target``. The
    ``INTERCEPT`` feature is not penalised. Iteration stops once the prediction vector is within a distance of about
    ``tolerance`` of the exact predictions.
    """
    if alpha <= 0:
        raise ValueError("the penalty must be positive")
    ship_package(entries.sparkSession)
    entries = materialize(entries, "sparse-entries")
    # Frequent features are replicated to every block, so once each core has a block, grow blocks before adding more.
    count = entries.count()
    cores = entries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        _MIN_BLOCKS,
        min(math.ceil(count / _BLOCK_ENTRIES), cores),
        math.ceil(count / _MAX_BLOCK_ENTRIES),
    )
    entries = entries.withColumn("block", pmod(F.hash("row"), lit(n_blocks)))
    block_schema = (
        "block int, rows array<int>, columns array<int>, values array<double>"
    )
    blocks = (
        entries.groupBy("block")
        .applyInArrow(_pack, block_schema)
        .repartition(n_blocks, "block")
        .cache()
    )

    penalty = when(col("feature") == INTERCEPT, 0.0).otherwise(float(alpha))
    state = entries.groupBy("feature").agg(
        collect_set("block").alias("blocks"),
        (F.sum(col("value") * col("value")) + penalty).alias("diagonal"),
        F.sum(col("value") * col("target")).alias("residual"),
        *(lit(0.0).alias(name) for name in ("weight", "direction", "moved", "product")),
    )
    scaled = col("residual") / col("diagonal")
    step = 0.0
    beta = 0.0
    prev_gamma = None
    terms = {
        "length": F.pow("residual", 2),
        "now": scaled * col("residual"),
        "bend": scaled * col("product"),
    }
    try:
        for _ in range(_MAX_ITERATIONS):
            state = _with_product(
                _conjugate_gradient_step(state, step, beta).withColumn(
                    "product", penalty * scaled
                ),
                blocks,
                n_blocks,
            )
            observed = state.observe(
                obs := Observation(),
                *(F.sum(term).alias(name) for name, term in terms.items()),
            )
            state = materialize(observed, "ridge-state")
            residual_norm_sq, gamma, delta = (obs.get[name] or 0.0 for name in terms)
            if residual_norm_sq <= alpha * tolerance**2:
                return state.select("feature", "weight")
            beta = gamma / prev_gamma if prev_gamma else 0.0
            step, prev_gamma = (
                gamma / (delta - beta * gamma / step if prev_gamma else delta),
                gamma,
            )
    finally:
        blocks.unpersist()
    raise RuntimeError(
        f"the fit has not converged after {_MAX_ITERATIONS} iterations; raise the penalty"
    )


def _conjugate_gradient_step(state: DataFrame, step: float, beta: float) -> DataFrame:
    """Update the search direction, weights and residual.

    ``product`` is the normal matrix times the preconditioned residual; ``moved`` is that matrix times ``direction``.
    """
    direction = col("residual") / col("diagonal") + beta * col("direction")
    matvec = col("product") + beta * col("moved")
    weight = col("weight") + step * direction
    residual = col("residual") - step * matvec
    return state.withColumns(
        {
            "direction": direction,
            "moved": matvec,
            "weight": weight,
            "residual": residual,
        }
    )


def _with_product(state: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add the Gram matrix times the preconditioned residual to ``product``.

    The residuals are co-partitioned with the blocks; any other partition count would make the join reshuffle all rows.
    """
    entry = struct("feature", (col("residual") / col("diagonal")).alias("scaled"))
    exploded = state.select(explode("blocks").alias("block"), entry.alias("entry"))
    residuals = (
        exploded.repartition(n_blocks, "block")
        .groupBy("block")
        .agg(collect_list("entry").alias("given"))
    )
    partials = blocks.join(residuals.hint("shuffle_hash"), "block").mapInArrow(
        _multiply_blocks, "feature long, product double"
    )
    passthrough_aggs = (
        F.max(name).alias(name)
        for name in state.columns
        if name not in ("feature", "product")
    )
    combined = state.unionByName(partials, allowMissingColumns=True)
    return combined.groupBy("feature").agg(
        F.sum("product").alias("product"), *passthrough_aggs
    )


def _pack(entries: pa.Table) -> pa.Table:
    """Pack a block into a single row in COO format, reindexing its rows and features in ascending order."""
    entries = entries.sort_by([("row", "ascending"), ("feature", "ascending")])
    rows, columns = (
        np.unique(entries[name], return_inverse=True)[1].astype(np.int32)
        for name in ("row", "feature")
    )
    values = entries["value"].to_numpy()
    return pa.table(
        {
            "block": entries["block"][:1],
            "rows": [rows],
            "columns": [columns],
            "values": [values],
        }
    )


def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        rows, columns, values = (
            block[name].values.to_numpy() for name in ("rows", "columns", "values")
        )
        features, scaled = (
            field.to_numpy() for field in block["given"].values.flatten()
        )
        row_products = np.bincount(rows, values * scaled[np.argsort(features)][columns])
        product = np.bincount(columns, values * row_products[rows])
        yield pa.record_batch({"feature": np.sort(features), "product": product})
