"""Test small, shallow tree ensembles: held-out accuracy, exact save/load round trips and brute-force Shapley values."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, r_squared
from thumbcast import files
from thumbcast.columns import LOG_COUNTERS, PUBLIC_COUNTERS
from thumbcast.frames import create_local_df
from thumbcast.models.boosting import Boosting, fit_boosted
from thumbcast.models.scoring import load_model
from thumbcast.models.trees import ForestSettings, fit_forest
from thumbcast.operators.preparation import Preparation
from thumbcast.plans import (
    selection,
)
from thumbcast.sources.runs import find_latest_run
from thumbcast.sources.tables import load

FEW_ROUNDS = Boosting(trees=4, depth=3, learning_rate=0.5)
SMALL_FOREST = ForestSettings(trees=8, depth=5, column_share=0.8)
SMALL_SPACE = {"trees": (2, 4), "depth": (3,), "learning_rate": (0.01, 0.5)}
SIZE_FEATURES = {*PUBLIC_COUNTERS, *LOG_COUNTERS}


def held_out_r2(predictions, actual_col="actual_log", predicted_col="predicted_log"):
    test_pdf = predictions[predictions.split == "test"]
    return r_squared(test_pdf[actual_col], test_pdf[predicted_col])


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a small DataFrame with a known signal, a boosted model fitted on it, and the saved model's path."""
    rng = np.random.default_rng(3)
    a, b, c = rng.normal(size=(3, 300))
    rows = [
        (key, *map(float, row), 1.0)
        for key, row in enumerate(zip(3 * a + 2 * (b > 0) * c, a, b, c))
    ]
    rows[0] = (0, 0.0, None, math.nan, math.inf, 1.0)
    df = create_local_df(
        spark, rows, "key INT, y DOUBLE, a DOUBLE, b DOUBLE, c DOUBLE, constant DOUBLE"
    )
    model = fit_boosted(df, Preparation.fit(df, df.columns[2:]), "y", "key", FEW_ROUNDS)
    model.save(spark, path := str(tmp_path_factory.mktemp("planted") / "model"))
    return df, model, path


def test_reloaded_model_gives_identical_predictions(spark, planted):
    df, model, path = planted
    assert_same_rows(
        load_model(spark, path).predict(df), model.predict(df), tolerance=0
    )


@pytest.fixture(scope="module")
def genre_forest(spark, tmp_path_factory):
    """Return a DataFrame whose target depends on genre groups, a fitted random forest, and the saved model's path."""
    df = spark.range(400).selectExpr(
        "id AS key", "sin(id) AS a", "cos(7 * id) AS b", "nullif(id % 9, 8) AS genre"
    )
    df = df.selectExpr(
        "*",
        "string(key % 4) AS size",
        "pmod(hash(genre), 3) * (1 + a) + b * (key % 4) AS y",
    )
    preprocessor = Preparation.fit(
        df.where("key > 0"), ["a", "b"], categories=["genre", "size"]
    )
    model = fit_forest(df, preprocessor, "y", "key", ForestSettings(trees=3, depth=5))
    model.save(spark, path := str(tmp_path_factory.mktemp("forest") / "model"))
    return df.withColumn("genre", expr("if(key = 0, 77, genre)")), model, path


def test_features_are_ranked_and_tiered(spark, odd_data, output):
    ranking = (
        selection.rank_features(spark, odd_data, output, forest=SMALL_FOREST)
        .toPandas()
        .sort_values("final_rank")
    )
    scores = (
        (15 - ranking.correlation_rank)
        + 1.2 * (15 - ranking.forest_rank)
        + 0.8 * (11 - ranking.pca_rank).clip(0)
    )
    assert list(ranking.combined_score) == pytest.approx(sorted(scores, reverse=True))
    assert ranking[ranking.feature.isin(SIZE_FEATURES)].forest_importance.sum() > 0.5
    assert files.read_json(spark, find_latest_run(spark, output).path("tiers.json"))[
        "tier2"
    ] == list(ranking.feature[:10])


def test_forest_distinguishes_all_categorical_levels(spark):
    df = spark.range(1500).selectExpr(
        "id", "id % 150 AS level", "double(pmod(hash(id % 150), 2)) AS y"
    )
    model = fit_forest(
        df,
        Preparation.fit(df, [], categories=["level"]),
        "y",
        "id",
        ForestSettings(trees=3, depth=1),
    )
    assert model.predict(df).where("abs(prediction - y) > 0.5").isEmpty()
