"""Feature selection jobs: correlation, multicollinearity, target leakage and feature ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thumbcast.columns import (
    ALL_FEATURES,
    BASE_FEATURES,
    NUMERIC_COLUMNS,
    TARGET,
    filter_usable_features,
)
from thumbcast.frames import create_local_df
from thumbcast.models.trees import ForestSettings, fit_forest
from thumbcast.operators import components, selection
from thumbcast.operators.moments import compute_moments
from thumbcast.operators.preparation import Preparation
from thumbcast.plans.training import ROW_KEY, load_labelled_rows, load_training_table
from thumbcast.sources.runs import Run
from thumbcast.sources.tables import Inputs

RANKING_SCHEMA = """
    feature STRING, correlation_rank INT, pca_rank INT, forest_importance DOUBLE, forest_rank INT,
    combined_score DOUBLE, final_rank INT, tier INT"""


def correlation_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the correlation of each pair of numeric training columns over the rows where both are present."""
    return selection.correlation_matrix(
        load_training_table(spark, inputs, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def target_correlations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank features by their correlation with log dislikes and test each for significance."""
    return selection.target_correlations(
        load_labelled_rows(spark, inputs, ALL_FEATURES), ALL_FEATURES, TARGET
    )


def variance_inflation(
    spark: SparkSession, inputs: Inputs, *, intercept: bool = False
) -> DataFrame:
    """Compute each base feature's variance inflation factor (VIF); 10 or more indicates a redundant feature."""
    training_df = load_training_table(spark, inputs, BASE_FEATURES)
    return selection.variance_inflation(training_df, BASE_FEATURES, intercept=intercept)


def pca_variance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute explained variance per principal component of the base features, filling missing values with 0."""
    training_df = load_training_table(spark, inputs, BASE_FEATURES)
    return components.pca_variance(
        spark, components.fit_components(training_df, BASE_FEATURES, fill=0)
    )


def pca_projection(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Project the training rows onto the first two principal components and write the loadings of the first three."""
    training_df = load_training_table(spark, inputs, [ROW_KEY, *ALL_FEATURES])
    with Run(spark, "components", output) as run:
        pca = components.fit_components(training_df, ALL_FEATURES)
        loadings = pca.loading_records(3)
        run.write_records("loadings", loadings)
        run.report(
            leading_features={
                record["feature"]: record["pc1"] for record in loadings[:10]
            }
        )
        return run.write(
            "projection",
            components.pca_project(training_df, pca).select(ROW_KEY, "pc1", "pc2"),
        )


def detect_leakage(
    spark: SparkSession,
    inputs: Inputs,
    *,
    threshold: float = selection.LEAK_CORRELATION,
) -> DataFrame:
    """Flag numeric columns that leak the target (log dislikes) and must not be used as features."""
    training_df = load_training_table(spark, inputs, NUMERIC_COLUMNS)
    return selection.detect_leakage(
        training_df, ["dislikes", *ALL_FEATURES], TARGET, threshold
    )


def select_k_best(spark: SparkSession, inputs: Inputs, *, k: int = 20) -> DataFrame:
    """Rank features and one-hot encoded genres by F-statistic against log dislikes and flag the top ``k``."""
    labelled_df = load_labelled_rows(spark, inputs, ALL_FEATURES)
    return selection.select_k_best(
        labelled_df, ALL_FEATURES, TARGET, k, categories={"genre_id": "genre"}
    )


def rank_features(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(trees=100, depth=10),
) -> DataFrame:
    """Rank the base features by combining their correlation, random forest importance and PC1 loading ranks.

    Also writes the recommended features for each tier. Tiers are cumulative: each includes all higher tiers.
    """
    features = filter_usable_features(BASE_FEATURES)
    labelled_df = load_labelled_rows(spark, inputs, features)
    preparation = Preparation.fit(labelled_df, features, fill=0)
    moments = compute_moments(labelled_df, {**preparation.inputs, TARGET: col(TARGET)})
    pc1_loadings = components.Components.from_moments(
        preparation, moments.select(features)
    ).loadings[0]
    importances = fit_forest(
        labelled_df, preparation, TARGET, ROW_KEY, forest
    ).importances()
    scores = {
        "correlation": {
            name: r and abs(r) for name, r in moments.correlations_with(TARGET).items()
        },
        "forest": importances,
        "pca": dict(zip(features, abs(pc1_loadings).round(12).tolist())),
    }
    ranking = [
        {**entry, "forest_importance": importances[entry["feature"]]}
        for entry in selection.fuse_rankings(scores)
    ]
    with Run(spark, "feature-ranking", output) as run:
        run.write_records("ranking", ranking)
        tiers = range(1, selection.TIERS + 1)
        run.write_json(
            "tiers",
            {
                f"tier{tier}": [e["feature"] for e in ranking if e["tier"] <= tier]
                for tier in tiers
            },
        )
    return create_local_df(spark, ranking, RANKING_SCHEMA)
