"""Feature drift detection between training and serving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from thumbcast.frames import broadcast_if_small, create_local_df
from thumbcast.functions.statistics import percent
from thumbcast.operators.cleaning import union_tagged
from thumbcast.operators.ordering import with_running_totals
from thumbcast.operators.stacking import COLUMN_INDEX, stack_columns
from thumbcast.workspace import materialize

DRIFT_THRESHOLD = 0.1
SIDES = ("training", "served")

# Round to this many decimals before comparing, since training and serving compute their logarithms independently.
_DECIMALS = 8
_TOLERANCE = 1e-9


def compute_feature_drift(
    training: DataFrame,
    served: DataFrame,
    features: Sequence[str],
    categorical_cols: Sequence[str] = (),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return each feature's ``distance`` and ``drifted`` flag, with its count, missing percentage and mean per dataset.

    The distance is the exact Kolmogorov-Smirnov statistic, or the total variation distance for ``categorical_cols``.
    It is null if either dataset has no finite values. Only counts per distinct value are shuffled and sorted.
    """
    values = union_tagged(
        {
            side: stack_columns(df, features)
            for side, df in zip(SIDES, (training, served))
        },
        "side",
    )
    counts = values.groupBy(
        COLUMN_INDEX, F.round("value", _DECIMALS).alias("rounded")
    ).agg(
        *(count_if(col("side") == side).alias(side) for side in SIDES),
        *(
            F.sum(when(col("side") == side, col("value"))).alias(f"{side}_sum")
            for side in SIDES
        ),
    )
    counts = materialize(counts, "value-counts")
    has_value = col("rounded").isNotNull()

    def count_non_null(side: str) -> Column:
        return F.sum(when(has_value, col(side)).otherwise(0))

    totals = counts.groupBy(COLUMN_INDEX).agg(
        *(count_non_null(side).alias(f"{side}_values") for side in SIDES),
        *(
            percent(F.sum(side) - count_non_null(side), F.sum(side)).alias(
                f"{side}_missing_pct"
            )
            for side in SIDES
        ),
        *(
            try_divide(F.sum(f"{side}_sum"), count_non_null(side)).alias(f"{side}_mean")
            for side in SIDES
        ),
    )
    totals = broadcast_if_small(totals)

    def abs_frequency_diff(cumulative: bool) -> Column:
        side_counts = (
            col(side) + (zeroifnull(f"{side}_before") if cumulative else 0)
            for side in SIDES
        )
        training_freq, served_freq = (
            try_divide(count, f"{side}_values")
            for count, side in zip(side_counts, SIDES)
        )
        return F.abs(training_freq - served_freq)

    running_counts = with_running_totals(
        counts.filter(has_value).select(COLUMN_INDEX, "rounded", *SIDES),
        SIDES,
        ["rounded"],
        [COLUMN_INDEX],
    )
    is_categorical = col(COLUMN_INDEX).isin(
        [features.index(name) for name in categorical_cols]
    )
    distance = when(
        is_categorical, F.sum(abs_frequency_diff(cumulative=False)) / 2
    ).otherwise(F.max(abs_frequency_diff(cumulative=True)))
    distances = (
        running_counts.join(totals, COLUMN_INDEX)
        .groupBy(COLUMN_INDEX)
        .agg(distance.alias("distance"))
    )

    feature_names = create_local_df(
        training.sparkSession,
        enumerate(features),
        f"{COLUMN_INDEX} INT, feature STRING",
    )
    report = (
        feature_names.join(totals, COLUMN_INDEX, "left")
        .join(distances, COLUMN_INDEX, "left")
        .drop(COLUMN_INDEX)
    )
    has_drifted = coalesce(col("distance") - threshold > _TOLERANCE, lit(False))
    return report.fillna(0, [f"{side}_values" for side in SIDES]).withColumn(
        "drifted", has_drifted
    )
