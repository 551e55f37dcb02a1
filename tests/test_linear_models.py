"""Test linear models against reference least-squares solutions computed with NumPy."""

import numpy as np
import pandas as pd
import pytest

from tests.support import r_squared, read_pandas, read_records
from thumbcast.columns import ALL_FEATURES, BASE_FEATURES, FEATURE_TIERS
from thumbcast.frames import create_local_df
from thumbcast.models.linear import RIDGE_PENALTIES, fit_linear
from thumbcast.models.scoring import load_model, read_model_metadata
from thumbcast.plans import linear_models
from thumbcast.sources.runs import find_latest_run


@pytest.fixture(scope="module")
def labelled(odd_data):
    return (
        read_pandas(odd_data, "training_videos")
        .dropna(subset="log_dislikes")
        .set_index("row_no")
        .sort_index()
    )


def to_indexed_pandas(df):
    return df.toPandas().set_index("row_no").sort_index()


def prepare_features(pdf, features, train_mask, impute_strategy="median"):
    x = pdf[list(features)].astype(float)
    x = x.fillna(x[train_mask].agg(impute_strategy))
    return (x - x[train_mask].mean()) / x[train_mask].std(ddof=0)


def solve(x, y, train_mask, alpha=0.0):
    """Fit least squares with L2 penalty ``alpha`` on the training rows. Return all predictions and the coefficients."""
    centred = (x - x[train_mask].mean()).to_numpy()
    design_matrix = np.vstack(
        [centred[train_mask], np.sqrt(alpha) * np.eye(x.shape[1])]
    )
    weights = np.linalg.lstsq(
        design_matrix, np.r_[y[train_mask] - y[train_mask].mean(), np.zeros(x.shape[1])]
    )[0]
    return centred @ weights + y[train_mask].mean(), weights


def test_baseline_matches_least_squares_fit_on_train_split(
    spark, odd_data, labelled, output
):
    result = to_indexed_pandas(
        linear_models.train_linear_model(spark, odd_data, output)
    )
    train_mask = (result.split == "train").to_numpy()
    expected, _ = solve(
        prepare_features(labelled, FEATURE_TIERS["tier2_tree"], train_mask),
        labelled.log_dislikes,
        train_mask,
    )
    assert result.predicted_log.to_numpy() == pytest.approx(expected, abs=1e-9)
    assert result.predicted_raw.to_numpy() == pytest.approx(np.expm1(expected))
    rmse = np.sqrt(np.mean((labelled.log_dislikes - expected)[train_mask] ** 2))
    assert read_records(spark, output, "metrics").set_index("split").rmse_log[
        "train"
    ] == pytest.approx(rmse)
    assert (
        len(read_records(spark, output, "scaling"))
        == len(read_records(spark, output, "coefficients"))
        == 10
    )


def test_ridge_selects_penalty_with_lowest_validation_error(
    spark, odd_data, labelled, output
):
    result = to_indexed_pandas(linear_models.train_ridge_model(spark, odd_data, output))
    train_mask = (result.split == "train").to_numpy()
    y = labelled.log_dislikes
    predictions = {
        alpha: solve(
            prepare_features(labelled, BASE_FEATURES, train_mask, "mean"),
            y,
            train_mask,
            alpha,
        )[0]
        for alpha in RIDGE_PENALTIES
    }
    best_alpha = min(
        predictions,
        key=lambda alpha: np.mean(
            (y - predictions[alpha])[result.split == "validation"] ** 2
        ),
    )
    assert set(result.alpha) == {best_alpha}
    assert result.predicted_log.to_numpy() == pytest.approx(
        predictions[best_alpha], abs=1e-7
    )
    assert (
        "test"
        in read_model_metadata(spark, find_latest_run(spark, output).path("model"))[
            "metrics"
        ]
    )


def test_screened_ridge_selects_features_most_correlated_with_target(
    spark, odd_data, labelled, output
):
    result = to_indexed_pandas(
        linear_models.train_screened_ridge(spark, odd_data, output)
    )
    train_mask = (result.split == "train").to_numpy()
    y = labelled.log_dislikes
    indicators = pd.get_dummies(
        labelled.genre_id, dummy_na=True, prefix="genre", dtype=float
    )
    x = prepare_features(labelled, ALL_FEATURES, train_mask).join(
        indicators.loc[:, indicators[train_mask].any()]
    )
    selected_features = x[train_mask].corrwith(y[train_mask]).abs().nlargest(20).index
    assert result.predicted_log.to_numpy() == pytest.approx(
        solve(x[selected_features], y, train_mask, 1.0)[0], abs=1e-8
    )
    assert list(read_records(spark, output, "dropped_leaks").column_name) == []
    assert len(find_latest_run(spark, output).figures["cross_validation"]) == 5


def test_cross_validation_refits_preprocessing_per_fold(spark, odd_data, labelled):
    fold_rmses = []
    for held_out in np.array_split(labelled.index, 5):
        train_mask = ~labelled.index.isin(held_out)
        predicted, _ = solve(
            prepare_features(labelled, ALL_FEATURES, train_mask),
            labelled.log_dislikes,
            train_mask,
            1.0,
        )
        fold_rmses.append(
            np.sqrt(np.mean((labelled.log_dislikes - predicted)[~train_mask] ** 2))
        )
    result = linear_models.cross_validate_ridge(spark, odd_data).toPandas()
    assert list(result.rmse) == pytest.approx(fold_rmses, rel=1e-9)
    assert (result.mean_rmse[0], result.std_rmse[0]) == pytest.approx(
        (np.mean(fold_rmses), np.std(fold_rmses))
    )


def test_coefficients_are_ranked_by_magnitude(spark, odd_data, labelled):
    features = FEATURE_TIERS["tier2_tree"]
    all_rows_mask = np.full(len(labelled), True)
    _, weights = solve(
        prepare_features(labelled, features, all_rows_mask),
        labelled.log_dislikes,
        all_rows_mask,
    )
    expected = dict(zip(features, weights))
    rows = (
        linear_models.coefficient_importance(spark, odd_data)
        .orderBy("size_rank")
        .collect()
    )
    assert {row.feature: row.coefficient for row in rows} == pytest.approx(expected)
    assert [row.feature for row in rows] == sorted(
        expected, key=lambda name: -abs(expected[name])
    )
    assert sum(row.share_pct for row in rows) == pytest.approx(100)


def test_collinear_features_get_equal_coefficients(spark):
    rows = [(x + 1e9, 0.3 * x, 0.1, 2 * x + 1) for x in map(float, range(50))]
    model = fit_linear(
        create_local_df(spark, rows, "a DOUBLE, b DOUBLE, constant DOUBLE, y DOUBLE"),
        ["a", "b", "constant"],
        "y",
    )
    assert model.coefficients == pytest.approx(
        {"a": np.std(range(50)), "b": np.std(range(50)), "constant": 0}
    )


def test_permutation_importance_matches_theoretical_mse_increase(
    spark, odd_data, labelled
):
    features = FEATURE_TIERS["tier2_linear"]
    test_size = -(-len(labelled) // 5)
    train_mask = np.arange(len(labelled)) < len(labelled) - test_size
    x = prepare_features(labelled, features, train_mask)
    predicted, weights = solve(x, labelled.log_dislikes, train_mask)
    residuals = (labelled.log_dislikes - predicted)[~train_mask]
    effects = (x * weights)[~train_mask]
    rows = linear_models.permutation_importance(spark, odd_data).collect()
    assert {row.feature for row in rows} == set(features)
    for row in rows:
        effect = effects[row.feature]
        expected = 2 * np.var(effect) + 2 * np.cov(effect, residuals, ddof=0)[0, 1]
        assert (
            row.baseline_mse == pytest.approx(np.mean(residuals**2))
            and row.importance_std > 0
        )
        assert abs(row.importance - expected) <= 4 * np.std(effect) * np.std(
            effect + residuals
        ) / np.sqrt(test_size)


def test_loading_missing_model_raises_clear_error(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot load a model"):
        load_model(spark, str(tmp_path))
