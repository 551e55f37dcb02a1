"""Test high-cardinality linear models, central moments and the monthly backtest against NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql.functions import col, date_format, expr, when

from tests.support import r_squared
from thumbcast.columns import BASE_FEATURES
from thumbcast.frames import create_local_df
from thumbcast.models import sparse_ridge
from thumbcast.models.linear import fit_linear
from thumbcast.models.scoring import load_model
from thumbcast.operators.moments import compute_moments, pairwise_correlations
from thumbcast.plans import linear_models
from thumbcast.plans.preparation import with_published_timestamp
from thumbcast.sources.runs import find_latest_run
from thumbcast.sources.tables import load


def fit_reference_ridge(x, y, alpha):
    """Fit a ridge regression with an unpenalised intercept and return its prediction function."""
    centred = x - x.mean(axis=0)
    if len(x) < x.shape[1]:
        weights = centred.T @ np.linalg.solve(
            centred @ centred.T + alpha * np.eye(len(x)), y - y.mean()
        )
    else:
        weights = np.linalg.solve(
            centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ y
        )
    return lambda rows: y.mean() + (rows - x.mean(axis=0)) @ weights


@pytest.fixture(scope="module")
def channels(spark):
    df = spark.range(5000).selectExpr(
        "id", "sin(id) + id % 7 AS x", "nullif(id % 7, 0) AS genre"
    )
    df = df.withColumn(
        "channel",
        expr("nullif(concat('c', if(id % 3 = 0, 1, pmod(hash(id), 3000))), 'c7')"),
    )
    return df.withColumn(
        "y", expr("2 * x + pmod(hash(channel), 5) + pmod(hash(genre), 3) + cos(3 * id)")
    )


def test_high_cardinality_ridge_matches_numpy(spark, channels, output):
    fit_linear(
        channels.where("id < 4500"),
        ["x", "channel"],
        "y",
        alpha=2.0,
        indicators=["genre"],
    ).save(spark, output)
    model = load_model(spark, output)
    pdf = model.predict(channels).toPandas()
    is_train = (pdf.id < 4500).to_numpy()
    x = pd.get_dummies(pdf[["genre", "channel"]].astype(str), dtype=float)
    x = (
        x.loc[:, x[is_train].any()]
        .assign(x=pdf.x / pdf.x[is_train].std(ddof=0))
        .to_numpy()
    )
    assert len(model.coefficients) == x.shape[1] > 1800
    assert list(pdf.prediction) == pytest.approx(
        list(fit_reference_ridge(x[is_train], pdf.y[is_train].to_numpy(), 2.0)(x)),
        abs=1e-8,
    )


def test_high_cardinality_least_squares_residuals_sum_to_zero_per_level(channels):
    pdf = (
        fit_linear(channels, ["x", "channel"], "y", indicators=["genre"])
        .predict(channels)
        .toPandas()
    )
    residuals = pdf.y - pdf.prediction
    assert (
        residuals @ pdf.x == pytest.approx(0, abs=1e-6)
        and r_squared(pdf.y, pdf.prediction) > 0.95
    )
    for name in ("genre", "channel"):
        assert residuals.groupby(pdf[name], dropna=False).sum().abs().max() < 1e-7


@pytest.mark.parametrize("order", ["nulls first", "nulls last", "shuffled"])
def test_correlations_match_numpy_in_any_row_order_with_large_offsets_and_missing_values(
    spark, order
):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(3, 1000))
    pdf = pd.DataFrame(
        {
            "a": 1e7 + noise[0],
            "b": -1e9 + noise[0] + noise[1],
            "c": noise[0] + noise[2],
            "d": 0.1,
        }
    )
    pdf.loc[:299, ["a", "c", "d"]] = np.nan, 1e12, 5.0
    ordered_pdf = {
        "nulls first": pdf,
        "nulls last": pdf[::-1],
        "shuffled": pdf.sample(frac=1, random_state=0),
    }[order]
    df = create_local_df(
        spark, ordered_pdf.to_numpy().tolist(), "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    )
    correlations = pairwise_correlations(df, df.columns)
    assert correlations["a", "d"] == (700, None) and correlations["b", "b"] == (
        1000,
        1.0,
    )
    for pair in ("ab", "ac", "bc", "bd"):
        valid_rows = pdf[list(pair)].dropna().to_numpy()
        assert correlations[tuple(pair)] == correlations[tuple(pair[::-1])]
        assert correlations[tuple(pair)] == (
            len(valid_rows),
            pytest.approx(np.corrcoef(valid_rows.T)[0, 1], abs=1e-6),
        )
    moments = compute_moments(df, {name: col(name) for name in "bd"})
    assert moments.covariance == pytest.approx(np.cov(pdf.b, pdf.d, ddof=0), abs=1e-5)


def test_backtest_matches_monthly_reference_refit(spark, odd_data, output):
    df = load(spark, odd_data, "training_videos")
    is_recent = col("published_at").contains("/2023")
    df = df.withColumns(
        {"avg_pos": when(is_recent, col("avg_pos")), "no_comments": when(is_recent, 1)}
    )
    result = linear_models.backtest_monthly_retraining(
        spark, {"training_videos": df}, output
    ).orderBy("month")
    pdf = (
        with_published_timestamp(df)
        .withColumn("month", date_format("published_at", "yyyy-MM"))
        .drop("published_at")
        .toPandas()
    )
    pdf = pdf.replace([np.inf, -np.inf], np.nan).dropna(
        subset=["month", "log_dislikes"]
    )

    def fit_and_evaluate(cutoff_month, test_pdf):
        train_pdf = pdf[pdf.month < cutoff_month]
        x = train_pdf[[name for name in BASE_FEATURES if train_pdf[name].nunique() > 1]]
        means = x.mean()
        scale = x.fillna(x.mean()).std(ddof=0)
        predict = fit_reference_ridge(
            (x.fillna(means) / scale).to_numpy(),
            train_pdf.log_dislikes.to_numpy(),
            100.0,
        )
        actual = test_pdf.log_dislikes.to_numpy()
        predicted = predict((test_pdf[x.columns].fillna(means) / scale).to_numpy())
        return np.sqrt(np.mean((actual - predicted) ** 2)), (
            r_squared(actual, predicted) if np.ptp(actual) else None
        )

    expected, deployed_month = [], None
    for month, month_pdf in pdf.groupby("month"):
        if (train_count := (pdf.month < month).sum()) >= 100:
            rmse, r2 = fit_and_evaluate(
                deployed_month := deployed_month or month, month_pdf
            )
            retrain = bool(r2 is not None and r2 < 0.8)
            expected.append(
                (
                    month,
                    len(month_pdf),
                    train_count,
                    *fit_and_evaluate(month, month_pdf),
                    deployed_month,
                    rmse,
                    r2,
                    retrain,
                )
            )
            deployed_month = None if retrain else deployed_month
    assert list(map(tuple, result.collect())) == [
        pytest.approx(row) for row in expected
    ]
    retraining_months = find_latest_run(spark, output).figures["retraining_months"]
    assert retraining_months == [row[0] for row in expected if row[-1]] and 0 < len(
        retraining_months
    ) < len(expected)


def test_sparse_ridge_iteration_does_not_shuffle_training_rows(spark, monkeypatch):
    entries = spark.range(600).selectExpr(
        "id div 3 AS row", "id % 50 AS feature", "sin(id) AS value", "1d AS target"
    )
    plans = []
    with_product = sparse_ridge._with_product

    def capture_first_two_plans(*args):
        state = with_product(*args)
        state.collect()
        plans.append(state._jdf.queryExecution().executedPlan().toString())
        if len(plans) == 2:
            raise InterruptedError
        return state

    monkeypatch.setattr(sparse_ridge, "_with_product", capture_first_two_plans)
    with pytest.raises(InterruptedError):
        sparse_ridge.fit_sparse_ridge(entries, alpha=1.0)
    join_to_scan_plan = regex.search(r"(?s)Join.*?InMemoryTableScan", plans[-1])[0]
    assert "Exchange" not in join_to_scan_plan
