"""Feature selection: correlation, multicollinearity, target leakage detection and feature ranking."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    lit,
    log1p,
    try_divide,
    var_pop,
    when,
)

from thumbcast.frames import create_local_df
from thumbcast.functions.core import first_match
from thumbcast.functions.distributions import correlation_p_value
from thumbcast.functions.numbers import finite_or
from thumbcast.functions.statistics import pearson, has_variation
from thumbcast.operators.moments import (
    compute_moments,
    pairwise_correlations,
    solve_min_norm,
)
from thumbcast.operators.ordering import ORDINAL, rank_by_score, with_ordinal
from thumbcast.operators.quantiles import column_medians
from thumbcast.operators.stacking import COLUMN_INDEX, with_column_names, stack_columns

SIGNIFICANCE = 0.05
STRONG_CORRELATION = 0.3
SMALLEST_P_VALUE = 1e-100
ACCEPTABLE_VIF, LARGEST_VIF = 10, 1e10
LEAK_CORRELATION, LEAK_TOLERANCE = 0.995, 1e-6

# Ranking method -> (number of top features that earn points, weight of those points).
VOTING_RULES = {"correlation": (15, 1.0), "forest": (15, 1.2), "pca": (10, 0.8)}
FEATURES_PER_TIER, TIERS = 5, 3


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and correlation ``r`` of each ordered column pair, over rows where both are finite."""
    rows = [
        (*pair, n, r) for pair, (n, r) in pairwise_correlations(df, columns).items()
    ]
    return create_local_df(
        df.sparkSession, rows, "column_a STRING, column_b STRING, n BIGINT, r DOUBLE"
    )


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return each feature's correlation with the target, its two-sided p-value, and its rank by magnitude."""
    pair_stats = pairwise_correlations(df, [*features, target])
    correlations = {
        name: pair_stats[name, target][1] if pair_stats[name, target][0] > 2 else None
        for name in features
    }
    ranks = rank_by_score({name: r and abs(r) for name, r in correlations.items()})

    def build_row(name: str) -> tuple:
        n = pair_stats[name, target][0]
        r = correlations[name]
        if r is None:
            return name, n, None, None, False, False, ranks[name]
        p = correlation_p_value(r, n)
        reported_p = p if p >= SMALLEST_P_VALUE else 0.0
        return (
            name,
            n,
            r,
            reported_p,
            p < SIGNIFICANCE,
            abs(r) > STRONG_CORRELATION,
            ranks[name],
        )

    schema = "feature STRING, n BIGINT, r DOUBLE, p_value DOUBLE, significant BOOLEAN, strong BOOLEAN, abs_rank INT"
    return create_local_df(df.sparkSession, map(build_row, ranks), schema)


def variance_inflation(
    df: DataFrame, features: Sequence[str], *, intercept: bool = False
) -> DataFrame:
    """Compute the variance inflation factor (VIF), ``1 / (1 - R^2)``, of each feature regressed on the others.

    Missing values count as 0. Without an ``intercept``, R^2 is uncentred. Perfectly collinear features get a null VIF.
    """
    moments = compute_moments(df, {name: finite_or(name, 0) for name in features})
    gram = moments.covariance + (
        0 if intercept else np.outer(moments.mean, moments.mean)
    )
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    gram = gram / np.outer(norms, norms)

    def compute_vif(index: int) -> float | None:
        others = np.arange(len(features)) != index
        explained = gram[index, others] @ solve_min_norm(
            gram[np.ix_(others, others)], gram[others, index]
        )
        unexplained = gram[index, index] - explained
        return (
            max(float(1 / unexplained), 1.0) if unexplained >= 1 / LARGEST_VIF else None
        )

    vifs = {name: compute_vif(index) for index, name in enumerate(features)}
    rows = [
        (name, vif, vif is not None and vif < ACCEPTABLE_VIF)
        for name, vif in vifs.items()
    ]
    return create_local_df(
        df.sparkSession, rows, "feature STRING, vif DOUBLE, acceptable BOOLEAN"
    )


def detect_leakage(
    df: DataFrame,
    candidates: Sequence[str],
    target: str,
    threshold: float = LEAK_CORRELATION,
) -> DataFrame:
    """Check each candidate column for target leakage, returning a ``dropped`` flag and a ``reason``.

    Missing values count as 0. A column leaks if it equals the target, if one is ``log1p`` of the other, or if
    their absolute correlation is at least ``threshold``.
    """
    long_df = stack_columns(
        df.withColumn("y", finite_or(target, 0)), candidates, keep=["y"]
    ).fillna({"value": 0.0})
    x, y = col("value"), col("y")

    def all_close(a: Column, b: Column) -> Column:
        return bool_and(
            coalesce(
                F.abs(a - b) <= LEAK_TOLERANCE + LEAK_TOLERANCE * F.abs(b), lit(False)
            )
        )

    reason = first_match(
        [
            (bool_and(x == y), "equal"),
            (all_close(log1p(x), y), "target_is_log"),
            (all_close(log1p(y), x), "column_is_log"),
            (F.abs(pearson(x, y)) >= threshold, "correlated"),
        ]
    )
    leakage_df = long_df.groupBy(COLUMN_INDEX).agg(
        pearson(x, y).alias("r"), reason.alias("reason")
    )
    return with_column_names(leakage_df, candidates).withColumn(
        "dropped", col("reason").isNotNull()
    )


def find_leaking_columns(
    df: DataFrame, candidates: Sequence[str], target: str
) -> dict[str, str]:
    """Map each column flagged by :func:`detect_leakage` to the reason it was flagged."""
    return dict(
        detect_leakage(df, candidates, target)
        .filter("dropped")
        .select("column_name", "reason")
        .collect()
    )


def select_k_best(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    k: int = 20,
    categories: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rank median-imputed features by univariate F statistic against a finite target, and flag the top ``k``.

    ``categories`` maps a column to a label; each of its levels is scored as an indicator named ``<label>=<level>``.
    This needs only each level's row count and target mean, so no wide one-hot table is built at any cardinality.
    """
    target_stats = df.agg(
        count("*"), avg(target), when(has_variation(target), var_pop(target))
    ).first()
    n, mean, variance = (lit(stat).cast("double") for stat in target_stats)
    medians = column_medians(df, features)
    imputed_df = df.select(
        target,
        *(finite_or(name, medians.get(name, 0)).alias(name) for name in features),
    )
    pair_stats = pairwise_correlations(imputed_df, [*features, target])
    scores = [(name, (r := pair_stats[name, target][1]) and r * r) for name in features]
    r2_df = create_local_df(df.sparkSession, scores, "feature STRING, r2 DOUBLE")

    for column, label in (categories or {}).items():
        level = concat(
            lit(f"{label}="), coalesce(col(column).cast("string"), lit("missing"))
        )
        mean_diff = avg(col(target) - mean)
        level_count = count("*")
        r2 = try_divide(
            mean_diff * mean_diff * level_count, (n - level_count) * variance
        )
        r2_df = r2_df.unionByName(
            df.groupBy(level.alias("feature")).agg(r2.alias("r2"))
        )

    f_score = when(col("r2") > 1 - 1e-13, math.inf).otherwise(
        try_divide("r2", 1 - col("r2")) * (n - 2)
    )
    order = [when(n > 2, F.round("r2", 14)).desc_nulls_last(), "feature"]
    return with_ordinal(r2_df, order).select(
        "feature",
        when(n > 2, f_score).alias("f_score"),
        col(ORDINAL).cast("int").alias("f_rank"),
        (col(ORDINAL) <= k).alias("selected"),
    )


def fuse_rankings(scores: Mapping[str, Mapping[str, float | None]]) -> list[dict]:
    """Combine each method's scores for the same features into one ranking, best first, by weighted Borda count.

    Among a method's top features, the lowest ranked earns one point and each higher rank earns one more.
    """
    ranks = {
        method: rank_by_score(method_scores) for method, method_scores in scores.items()
    }

    def compute_points(method: str, feature: str) -> float:
        top_n, weight = VOTING_RULES[method]
        return weight * max(
            min(top_n, len(ranks[method])) + 1 - ranks[method][feature], 0
        )

    features = next(iter(ranks.values()))
    combined = {
        feature: round(sum(compute_points(method, feature) for method in ranks), 1)
        for feature in features
    }
    return [
        {
            "feature": feature,
            **{f"{method}_rank": ranks[method][feature] for method in ranks},
            "combined_score": combined[feature],
            "final_rank": rank,
            "tier": min(math.ceil(rank / FEATURES_PER_TIER), TIERS),
        }
        for feature, rank in rank_by_score(combined).items()
    ]
