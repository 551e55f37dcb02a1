"""Test statistical jobs that have no SQL equivalent against brute-force NumPy references."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.support import read_pandas, read_records
from thumbcast.columns import ALL_FEATURES, BASE_FEATURES
from thumbcast.frames import create_local_df
from thumbcast.operators import components, distributions, residuals
from thumbcast.operators import selection as selecting
from thumbcast.operators.evaluation import (
    ACTUAL_AND_PREDICTED_COLUMNS,
    add_prediction_errors,
)
from thumbcast.operators.oversampling import OversamplingSettings, oversample_rare
from thumbcast.plans import evaluation, preparation, profiling, selection, shards


def standardize_frame(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


def test_target_correlations(spark, odd_data):
    input_pdf = read_pandas(odd_data, "training_videos")
    expected = input_pdf[list(ALL_FEATURES)].corrwith(input_pdf.log_dislikes)
    result = (
        selection.target_correlations(spark, odd_data)
        .toPandas()
        .set_index("feature")
        .sort_values("abs_rank")
    )
    assert list(result.index) == list(expected.abs().sort_values(ascending=False).index)
    assert result.r.to_numpy() == pytest.approx(expected[result.index].to_numpy())
    t = result.r.abs() * np.sqrt((result.n - 2) / (1 - result.r**2))
    assert result.p_value.to_numpy() == pytest.approx(
        [math.erfc(value / math.sqrt(2)) for value in t], abs=1e-3
    )
    assert result.significant.equals(result.p_value < 0.05) and result.strong.equals(
        result.r.abs() > 0.3
    )


def test_variance_inflation(spark, odd_data):
    x = read_pandas(odd_data, "training_videos")[list(BASE_FEATURES)].fillna(0)
    x /= np.linalg.norm(x, axis=0)
    expected = {
        name: 1 / np.linalg.lstsq(x.drop(columns=name), x[name])[1][0] for name in x
    }
    actual = {
        row.feature: row.vif
        for row in selection.variance_inflation(spark, odd_data).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_vif_is_null_for_collinear_and_all_null_features(spark):
    rows = [(float(a), 3.0 * a, None, float(a * a % 5)) for a in range(9)]
    result = selecting.variance_inflation(
        create_local_df(spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"),
        list("abcd"),
    )
    assert [(row.vif is None, row.acceptable) for row in result.collect()] == [
        (True, False)
    ] * 3 + [(False, True)]


def test_detects_each_type_of_target_leakage(spark):
    rows = [
        (y, y, math.expm1(y), math.log1p(y), 3 * y + 1, 7.0, -5.0 + y % 2)
        for y in map(float, range(8))
    ]
    df = create_local_df(
        spark,
        rows,
        "y DOUBLE, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, constant DOUBLE, other DOUBLE",
    )
    leaks = selecting.find_leaking_columns(df, df.columns[1:], "y")
    assert leaks == {
        "a": "equal",
        "b": "target_is_log",
        "c": "column_is_log",
        "d": "correlated",
    }
    ranked = (
        selecting.select_k_best(df, ["d", "a", "constant", "other"], "y", k=2)
        .orderBy("f_rank")
        .collect()
    )
    assert [(row.feature, row.selected) for row in ranked] == [
        ("a", True),
        ("d", True),
        ("other", False),
        ("constant", False),
    ]
    assert (ranked[0].f_score, ranked[-1].f_score) == (math.inf, None)


def test_principal_components(spark, odd_data, output):
    input_pdf = (
        read_pandas(odd_data, "training_videos").set_index("row_no").sort_index()
    )
    eigenvalues = (
        np.linalg.svd(
            standardize_frame(input_pdf[list(BASE_FEATURES)].fillna(0)),
            compute_uv=False,
        )
        ** 2
    )
    variance = selection.pca_variance(spark, odd_data).toPandas()
    assert variance.explained.to_numpy() == pytest.approx(
        eigenvalues / eigenvalues.sum()
    )
    assert set(variance.needed_90) == {
        (eigenvalues.cumsum() / eigenvalues.sum() < 0.9).sum() + 1
    }

    features = input_pdf[list(ALL_FEATURES)]
    x = standardize_frame(features.fillna(features.median()))
    axes = np.linalg.svd(x, full_matrices=False)[2][:2]
    axes *= np.sign(axes[[0, 1], abs(axes).argmax(axis=1)])[:, None]
    projected = (
        selection.pca_projection(spark, odd_data, output)
        .toPandas()
        .set_index("row_no")
        .sort_index()
    )
    assert projected.to_numpy() == pytest.approx(x @ axes.T, abs=1e-9)
    assert list(read_records(spark, output, "loadings")) == [
        "feature",
        "pc1",
        "pc2",
        "pc3",
    ]


def test_explained_variance_is_null_for_constant_columns(spark):
    pca = components.fit_components(
        create_local_df(spark, [(0.1, None)] * 3, "a DOUBLE, b DOUBLE"), ["a", "b"]
    )
    assert [set(row[1:]) for row in components.pca_variance(spark, pca).collect()] == [
        {None},
        {None},
    ]


def test_rank_fusion_uses_weighted_scores():
    names = "abcdefghijkl"
    scores = {name: -rank for rank, name in enumerate(names)}
    fused = selecting.fuse_rankings(
        {"correlation": scores, "forest": scores, "pca": {**scores, "a": None}}
    )
    assert [entry["feature"] for entry in fused[:4]] == ["b", "c", "a", "d"]
    assert [entry["combined_score"] for entry in fused[:4]] == [32.2, 29.2, 26.4, 26.2]
    assert [entry["tier"] for entry in fused] == [1] * 5 + [2] * 5 + [3] * 2


def test_residuals_against_normal_quantiles(spark, odd_data):
    result = evaluation.residual_qq(spark, odd_data).toPandas()
    for (model, _), group in result.sort_values(["residual", "prediction_id"]).groupby(
        ["model_name", "dataset"]
    ):
        n = len(group)
        probabilities = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        probabilities[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = [NormalDist().inv_cdf(p) for p in probabilities]
        assert list(group.residual_rank) == list(range(1, n + 1))
        assert group.normal_quantile.to_numpy() == pytest.approx(quantiles, abs=1e-10)
        qq_line = group[["slope", "intercept", "r_squared"]].iloc[0]
        if n == 1:
            assert qq_line.isna().all()
        elif model in ("flat", "perfect"):
            assert qq_line.slope == pytest.approx(0) and np.isnan(qq_line.r_squared)
        else:
            expected_r2 = np.corrcoef(quantiles, group.residual)[0, 1] ** 2
            assert list(qq_line) == pytest.approx(
                [*np.polyfit(quantiles, group.residual, 1), expected_r2]
            )


@pytest.mark.parametrize("window", [4, 5])
def test_rolling_std_matches_pandas_across_block_boundaries(spark, window):
    errors = pd.Series(np.random.default_rng(1).normal(size=400))
    df = create_local_df(spark, list(errors.items()), "place INT, error DOUBLE")
    result = (
        residuals.rolling_error_std(df, "error", ["place"], window=window)
        .toPandas()
        .sort_values("place")
    )
    expected = errors.rolling(window, center=True).std()
    assert result.error_std.to_numpy() == pytest.approx(
        expected.fillna(expected.mean()).to_numpy()
    )


def test_distribution_stats_for_ungrouped_column(spark):
    constant_df, skewed_df = (
        create_local_df(spark, [(x,) for x in xs], "x DOUBLE")
        for xs in ([3.0, 3.0], [1.0, 2.0, 3.0, 4.0, 99.0])
    )
    assert sorted(
        map(tuple, distributions.histogram(constant_df, "x", bins=2).collect())
    ) == [(0, 2.5, 0.5, 0, 0), (1, 3, 0.5, 2, 2)]
    assert distributions.density_curve(constant_df, "x").isEmpty()
    assert distributions.density_curve(skewed_df, "x", points=3).count() == 3
    assert tuple(distributions.box_stats(skewed_df, "x").first()) == (
        5,
        2,
        3,
        4,
        1,
        4,
        1,
    )


def test_percent_error_for_zero_actual_is_configurable(spark):
    df = create_local_df(
        spark,
        [(0.0, 1.0, 0.0, 2.0)],
        ", ".join(f"{name} DOUBLE" for name in ACTUAL_AND_PREDICTED_COLUMNS),
    )
    null_pct, zero_pct, epsilon_pct = (
        add_prediction_errors(df, policy).first().pct_error
        for policy in ("null", "zero", "epsilon")
    )
    assert null_pct is None and zero_pct == 0 and epsilon_pct < -1e17


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, odd_data
):
    input_pdf = read_pandas(odd_data, "training_videos")
    for row in profiling.approx_feature_quantiles(spark, odd_data).collect():
        values = input_pdf[row.column_name].dropna()
        min_rank = (values < row.value).sum() + 1
        max_rank = (values <= row.value).sum()
        tolerance = 0.001 * len(values) + 1
        assert row.n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= len(values) * row.p / 100 <= max_rank + tolerance


def test_approximate_distinct_counts_are_within_five_percent(spark, odd_data):
    input_pdf = read_pandas(odd_data, "scored_comments").replace("", None)
    rows = shards.approx_distinct_counts(spark, odd_data).collect()
    assert len(rows) == input_pdf.source_file.nunique() + 1
    for row in rows:
        comments_pdf = (
            input_pdf
            if row.scope == "all"
            else input_pdf[input_pdf.source_file == row.source_file]
        )
        assert row.total_rows == len(comments_pdf)
        assert row[3:] == pytest.approx(
            tuple(comments_pdf[["video_id", "cid", "author"]].nunique()), rel=0.05
        )


@pytest.mark.parametrize("block_rows", [2_048, 64], ids=["one block", "many blocks"])
def test_oversampling_generates_synthetic_rows_near_rare_rows(
    spark, odd_data, block_rows
):
    numeric_cols = ["dislikes", *ALL_FEATURES[:-1]]
    real = (
        read_pandas(odd_data, "training_videos")
        .set_index("row_no")[[*numeric_cols, "genre_id"]]
        .dropna()
    )
    q1, q3 = real.dislikes.quantile([0.25, 0.75])
    rare = real[real.dislikes > q3 + 1.5 * (q3 - q1)]
    settings = OversamplingSettings(block_rows=block_rows)
    result = preparation.oversample_rare_dislikes(
        spark, odd_data, settings=settings
    ).toPandas()
    retained = result[result.origin == "real"]
    synthetic = result[result.origin != "real"]

    assert np.array_equal(
        retained.set_index("row_no").loc[real.index, real.columns], real
    ) and len(retained) == len(real)
    assert (
        len(synthetic) == len(real) // 2 - len(rare)
        and not result.duplicated(["row_no", "copy_no"]).any()
    )
    assert (
        set(synthetic.row_no) == set(rare.index)
        and np.ptp(synthetic.row_no.value_counts()) <= 1
    )

    points = (
        rare[numeric_cols[1:]] / np.ptp(rare[numeric_cols[1:]], axis=0)
    ).to_numpy()
    distances = pd.DataFrame(
        np.linalg.norm(points[:, None] - points, axis=2), rare.index, rare.index
    )
    interpolated = synthetic[synthetic.origin == "interpolated"]
    seeds = rare.loc[interpolated.row_no].to_numpy()
    neighbours = rare.loc[interpolated.neighbour_row_no].to_numpy()
    values = interpolated[real.columns].to_numpy()
    assert (
        (np.minimum(seeds, neighbours) <= values)
        & (values <= np.maximum(seeds, neighbours))
    ).all()
    assert (interpolated.row_no != interpolated.neighbour_row_no).all()
    pair_distances = np.array(
        [
            distances.at[pair]
            for pair in zip(interpolated.row_no, interpolated.neighbour_row_no)
        ]
    )
    assert (
        pair_distances
        <= np.sort(distances.loc[interpolated.row_no], axis=1)[:, 5] + 1e-12
    ).mean() >= 0.8
    assert (
        pair_distances <= 0.55 * distances.loc[interpolated.row_no].median(axis=1)
    ).all()

    noisy = synthetic[synthetic.origin == "noise"]
    scaled_noise = (
        noisy.log_likes.to_numpy() - rare.log_likes[noisy.row_no].to_numpy()
    ) / rare.log_likes.std()
    assert (
        noisy.neighbour_row_no.isna().all()
        and 0.01 < scaled_noise.std() < 0.03
        and (noisy.no_comments >= 0).all()
    )


def test_single_rare_row_is_not_oversampled(spark):
    df = create_local_df(
        spark,
        [(key, 1.0 if key else 50.0, 0.0) for key in range(9)],
        "key INT, y DOUBLE, x DOUBLE",
    )
    assert oversample_rare(df, "key", "y", ["x"]).count() == 9
