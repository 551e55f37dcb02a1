"""Test gradient boosting against a brute-force reference and check that sharing passes does not change results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from thumbcast import files
from thumbcast.frames import create_local_df
from thumbcast.models.boosting import (
    BinnedRows,
    Boosting,
    Fit,
    boost,
    growth,
    histograms,
    routing,
    training,
)
from thumbcast.models.boosting.objectives import AbsoluteLoss, SoftmaxLoss
from thumbcast.models.partitions import choose_histogram_partition_count
from thumbcast.operators.preparation import Preparation

UNSAMPLED_SETTINGS = Boosting(
    trees=6,
    depth=3,
    learning_rate=0.4,
    row_share=1.0,
    column_share=1.0,
    min_leaf_rows=8,
)
SAMPLED_SETTINGS = Boosting(
    trees=15, depth=3, learning_rate=0.3, row_share=0.7, column_share=0.7
)
FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    (a, b, c, noise), channel = rng.normal(size=(4, 400)), rng.integers(12, size=400)
    y = 2 * a + 2 * (b > 0) * c + 4 * (channel == 5) - 3 * (channel == 0) + noise
    names = [f"c{channel_id}" if channel_id else None for channel_id in channel]
    rows = zip(
        range(400),
        *(
            values.tolist()
            for values in (y, np.digitize(y, [-1, 2]) * 2, a, b, c.round())
        ),
        names,
    )
    return create_local_df(
        spark,
        rows,
        "key INT, y DOUBLE, class INT, a DOUBLE, b DOUBLE, c DOUBLE, channel STRING",
    )


def make_binned_rows(table, target="y", **options):
    return BinnedRows.of(
        table,
        Preparation(dict.fromkeys(FEATURES, 0.0)),
        target,
        "key",
        category="channel",
        **options,
    )


@pytest.fixture(scope="module")
def rows(table):
    return make_binned_rows(table, fold=col("key") % 3)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of fits processed in each training pass."""
    fit_counts, run_pass = [], training._run_pass
    monkeypatch.setattr(
        training,
        "_run_pass",
        lambda *args: fit_counts.append(len(args[1])) or run_pass(*args),
    )
    return fit_counts


def reference_boosting_scores(pdf, bin_edges, settings):
    """Compute each row's boosting scores by exhaustive split search. Nodes hold a row mask and optional children."""
    splits = [
        pdf[name].to_numpy() > edge
        for name, feature_edges in zip(FEATURES, bin_edges)
        for edge in feature_edges
    ]
    splits += [
        pdf.channel.fillna("").to_numpy() == name
        for name in set(pdf.channel.fillna(""))
    ]
    if settings.loss == "softmax":
        y = pdf[["class"]].to_numpy() == [0, 2, 4]
        base_score, scale = np.log(y.mean(axis=0)), 1
    else:
        y = pdf[["y"]].to_numpy()
        base_score = (
            y.mean(axis=0) if settings.loss == "squared" else np.median(y, axis=0)
        )
        scale = 1 if settings.loss == "squared" else np.abs(y - base_score).mean()

    def compute_derivatives(scores):
        if settings.loss == "squared":
            return y - scores, np.ones(y.shape)
        if settings.loss == "absolute":
            return np.sign(y - scores), 1 / np.maximum(np.abs(y - scores) / scale, 0.25)
        probabilities = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        return y - probabilities, 2 * probabilities * (1 - probabilities)

    def evaluate_leaf(mask):
        gradient_sum = gradient[mask].sum(axis=0)
        gradient_sum = np.sign(gradient_sum) * np.maximum(
            np.abs(gradient_sum) - settings.l1, 0
        )
        step = gradient_sum / (hessian[mask].sum(axis=0) + settings.l2)
        return settings.learning_rate * scale * step, gradient_sum @ step

    def compute_gain(mask, split):
        if min((mask & split).sum(), (mask & ~split).sum()) < settings.min_leaf_rows:
            return -1
        return (
            evaluate_leaf(mask & split)[1]
            + evaluate_leaf(mask & ~split)[1]
            - evaluate_leaf(mask)[1]
        )

    def grow(node, remaining_depth):
        if remaining_depth:
            for child in node.get("children", ()):
                grow(child, remaining_depth - 1)
        elif (
            compute_gain(
                node["mask"],
                best_split := max(
                    splits, key=lambda split: compute_gain(node["mask"], split)
                ),
            )
            > settings.min_gain
        ):
            node["children"] = [
                {"mask": node["mask"] & side} for side in (best_split, ~best_split)
            ]

    def predict_tree(node, prune):
        children = node.get("children")
        if children and not (
            prune
            and compute_gain(node["mask"], children[0]["mask"]) <= settings.min_gain
        ):
            return sum(predict_tree(child, prune) for child in children)
        return np.outer(node["mask"], evaluate_leaf(node["mask"])[0])

    roots = [{"mask": np.ones(len(y), bool)} for _ in range(settings.trees)]
    tree_outputs = np.zeros((settings.trees, *y.shape))
    stagger = min(settings.stagger, settings.depth)
    for pass_index in range(settings.trees * stagger + settings.depth):
        for tree_index in reversed(range(settings.trees)):
            if 0 <= (level := pass_index - tree_index * stagger) < settings.depth:
                gradient, hessian = compute_derivatives(
                    base_score + tree_outputs[:tree_index].sum(axis=0)
                )
                grow(roots[tree_index], level)
                tree_outputs[tree_index] = predict_tree(
                    roots[tree_index], level == settings.depth - 1
                )
    return base_score + tree_outputs.sum(axis=0)


@pytest.mark.parametrize("stagger", [3, 1], ids=["one tree at a time", "side by side"])
@pytest.mark.parametrize(
    "options",
    [{"l2": 0.0}, {"l1": 3.0, "l2": 5.0, "min_gain": 25.0}, {"loss": "absolute"}],
    ids=["plain", "penalised", "absolute"],
)
def test_predictions_match_reference_booster(table, rows, stagger, options):
    settings = replace(UNSAMPLED_SETTINGS, stagger=stagger, **options)
    predicted = boost(rows, [Fit(settings)])[0].model.predict(table).toPandas()
    assert list(predicted.prediction) == pytest.approx(
        list(reference_boosting_scores(predicted, rows.edges, settings)[:, 0])
    )


def test_softmax_matches_reference_without_per_class_passes(table, passes):
    class_rows = make_binned_rows(table, "class")
    settings = replace(UNSAMPLED_SETTINGS, loss="softmax", min_leaf_rows=25)
    model = boost(class_rows, [Fit(settings)])[0].model
    predicted = model.with_probabilities(model.predict(table)).toPandas()
    exp_scores = np.exp(
        reference_boosting_scores(predicted, class_rows.edges, settings)
    )
    assert np.stack(predicted.probabilities) == pytest.approx(
        exp_scores / exp_scores.sum(axis=1, keepdims=True)
    )
    assert list(predicted.prediction) == list(2 * exp_scores.argmax(axis=1))
    assert len(passes) == settings.trees + settings.depth


def test_each_tree_fits_mean_residuals_of_previous_trees(table, rows):
    settings = replace(UNSAMPLED_SETTINGS, l2=0.0)
    y = table.toPandas().y
    fits = boost(rows, [Fit(replace(settings, trees=rounds)) for rounds in range(1, 5)])
    staged_preds = [
        y * 0 + y.mean(),
        *(fit.model.predict(table).toPandas().prediction for fit in fits),
    ]
    for i in range(4):
        tree_output = (staged_preds[i + 1] - staged_preds[i]) / settings.learning_rate
        residuals = y - staged_preds[i]
        assert tree_output.round(9).nunique() > 1
        assert list(tree_output) == pytest.approx(
            list(residuals.groupby(tree_output.round(9)).transform("mean")), abs=1e-6
        )


def test_truncated_classifier_matches_error_rate_of_shorter_fit(table):
    class_rows = make_binned_rows(table, "class", fold=col("key") % 3)
    settings = replace(SAMPLED_SETTINGS, loss="softmax")
    short_fit, long_fit = boost(
        class_rows, [Fit(replace(settings, trees=2), 0), Fit(settings, 0)]
    )
    error_rate = (
        short_fit.model.predict(table.where("key % 3 = 0"))
        .selectExpr("avg(int(class != prediction))")
        .first()[0]
    )
    assert (
        long_fit.held_out_loss(2) == pytest.approx(error_rate)
        and long_fit.held_out_loss(settings.trees) < error_rate
    )


def test_model_is_independent_of_partitioning_and_aggregation_order(
    table, rows, monkeypatch
):
    settings = replace(SAMPLED_SETTINGS, trees=4)
    expected = boost(rows, [Fit(settings)])[0].model.nodes
    reordered = make_binned_rows(table.orderBy(desc("a")).repartition(3))
    half_blocks = reordered.blocks.flatMap(
        lambda b: [
            type(b)(*(field[..., offset::2] for field in b)) for offset in (0, 1)
        ]
    )
    monkeypatch.setattr(training, "_FAN_IN", 2)
    monkeypatch.setattr(training, "_ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(growth, "_SLICE_CELLS", 40)
    assert boost(
        replace(reordered, blocks=half_blocks.repartition(3)), [Fit(settings)]
    )[0].model.nodes.equals(expected)


def test_fit_recovers_from_cache_eviction_and_unpersists_rdds(spark, rows, monkeypatch):
    expected = boost(rows, [Fit(SAMPLED_SETTINGS)])[0].model.nodes
    run_pass = training._run_pass
    scored_rdds = []

    def run_pass_and_evict_cache(rdd, *args):
        result = run_pass(rdd, *args)
        scored_rdds.append(rdd.unpersist(blocking=True).persist())
        return result

    monkeypatch.setattr(training, "_run_pass", run_pass_and_evict_cache)
    assert boost(rows, [Fit(SAMPLED_SETTINGS)])[0].model.nodes.equals(expected)
    assert scored_rdds[-1].isCheckpointed() and not any(
        rdd.is_cached for rdd in scored_rdds
    )


@pytest.mark.parametrize(("limit", "patience"), [(1000, 50), (12, 50)])
def test_early_stopping_respects_patience_without_refitting(
    rows, passes, limit, patience
):
    (fitted,) = boost(
        rows,
        [Fit(replace(SAMPLED_SETTINGS, trees=limit, learning_rate=0.6), 0, patience)],
    )
    curve = fitted.learning_curve()
    best = min(curve, key=lambda point: point["validation_rmse"])
    assert [point for point in curve if point["is_best"]] == [best]
    assert (
        len(curve)
        == len(fitted.growth.finished)
        == min(best["round_no"] + patience, limit)
        < 1000
    )
    assert len(passes) == len(curve) + SAMPLED_SETTINGS.depth
    assert len(fitted.model.nodes["tree"].unique()) == best["round_no"]


def test_rows_and_features_are_subsampled_per_tree(rows):
    nodes = boost(rows, [Fit(SAMPLED_SETTINGS)])[0].model.nodes.to_pandas()
    roots = nodes[nodes.node == 0].set_index("tree")
    assert roots.rows.between(240, 320).all() and roots.rows.nunique() > 5
    assert set(map(len, roots.inputs)) == {2} and len(set(map(tuple, roots.inputs))) > 3
    assert all(
        node.input in roots.inputs[node.tree]
        for node in nodes[nodes.left >= 0].itertuples()
    )


def test_absolute_loss_predictions_scale_with_target(table, rows):
    fit = Fit(replace(UNSAMPLED_SETTINGS, loss="absolute"))
    scaled_rows = make_binned_rows(table.withColumn("y", col("y") * 1024))
    (unscaled_fit,), (scaled_fit,) = boost(rows, [fit]), boost(scaled_rows, [fit])
    predictions_df = scaled_fit.model.predict(
        unscaled_fit.model.predict(table, "small"), "large"
    )
    assert predictions_df.where("abs(large - 1024 * small) > 1e-6").isEmpty()
    losses = [loss for loss, _ in scaled_fit.growth.losses]
    assert losses == sorted(losses, reverse=True)


@pytest.mark.parametrize("loss", ["squared", "absolute", "softmax"])
def test_single_training_row_gives_constant_predictions(table, loss):
    model = boost(
        make_binned_rows(table.where("key = 0"), "class"),
        [Fit(replace(SAMPLED_SETTINGS, trees=2, loss=loss))],
    )[0].model
    assert {row.prediction for row in model.predict(table).collect()} == {
        table.first()["class"]
    }


def test_invalid_inputs_raise_descriptive_errors(table, rows):
    with pytest.raises(ValueError, match="no training rows"):
        make_binned_rows(table.where("key < 0"))
    with pytest.raises(ValueError, match="needs validation rows"):
        boost(rows, [Fit(SAMPLED_SETTINGS, 7, patience=5)])
    with pytest.raises(ValueError, match="depth runs from 1"):
        Boosting(depth=99)


@pytest.fixture(scope="module")
def many_channels(spark):
    """Build enough rows for paired-feature histograms: one common channel and 2,000 rare ones, some being outliers."""
    df = spark.range(60_000).selectExpr(
        "id AS key", "sin(id) AS a", "cos(3 * id) AS b", "double(id % 7) AS c"
    )
    df = df.withColumn("channel", expr("if(key % 3 = 0, NULL, key % 2000)"))
    return df.withColumn("y", expr("a + b * c / 4 + if(channel % 500 = 1, 90, 0)"))


def test_rare_categories_are_evaluated_per_partition_without_changing_model(
    many_channels, monkeypatch
):
    rows = make_binned_rows(many_channels)
    fit = Fit(replace(UNSAMPLED_SETTINGS, trees=2))
    sums_per_node = []
    expected = boost(rows, [fit])[0].model.nodes
    with_totals = training._with_totals

    def count_category_sums(rdd, steps):
        steps = with_totals(rdd, steps)
        _, *slices = (
            histogram
            for _, histogram in training._compute_partition_histograms(
                steps, 0, rdd.collect()
            )
        )
        sums_per_node.append(
            sum(len(histogram.levels) for histogram in slices)
            / max(len(steps[0].open), 1)
        )
        return steps

    monkeypatch.setattr(training, "DRIVER_BYTES", 0)
    monkeypatch.setattr(training, "_with_totals", count_category_sums)
    assert boost(rows, [fit])[0].model.nodes.equals(expected) and expected[
        "level"
    ].null_count < len(expected)
    assert 0 < max(sums_per_node) <= 1 + rows.blocks.count()


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_model_is_independent_of_block_size(many_channels, loss):
    rows = make_binned_rows(many_channels)
    fit = Fit(replace(UNSAMPLED_SETTINGS, trees=2, loss=loss))
    small_blocks = rows.blocks.flatMap(
        lambda b: [
            type(b)(*(field[..., offset::70] for field in b)) for offset in range(70)
        ]
    )
    assert boost(rows, [fit])[0].model.nodes.equals(
        boost(replace(rows, blocks=small_blocks), [fit])[0].model.nodes
    )


@pytest.fixture
def first_pass(monkeypatch):
    """Return a function that reports the first pass's partition count and whether it would collect its histograms."""

    def interrupt_pass(rdd, steps, collect_to_driver):
        raise InterruptedError(rdd.getNumPartitions(), collect_to_driver)

    def inspect_first_pass(rows, fits, **options):
        with pytest.raises(InterruptedError) as exc_info:
            boost(rows, fits, **options)
        return exc_info.value.args

    monkeypatch.setattr(training, "_run_pass", interrupt_pass)
    return inspect_first_pass


def test_histograms_are_collected_only_if_total_size_across_passes_is_small(
    rows, first_pass
):
    assert first_pass(rows, [Fit(SAMPLED_SETTINGS)]) == (2, True)
    assert first_pass(rows, [Fit(replace(SAMPLED_SETTINGS, trees=100_000))]) == (
        2,
        False,
    )
    assert first_pass(rows, [Fit(replace(SAMPLED_SETTINGS, trees=1000))] * 100) == (
        2,
        False,
    )


def test_many_concurrent_fits_use_fewer_partitions(spark, rows, first_pass):
    folds = {fold: {**stats, "rows": 100_000} for fold, stats in rows.folds.items()}
    repartitioned = replace(rows, folds=folds, blocks=rows.blocks.repartition(8))
    core_share = 8 / spark.sparkContext.defaultParallelism
    assert (
        first_pass(repartitioned, [Fit(SAMPLED_SETTINGS)], core_share=core_share)[0]
        == 8
    )
    assert (
        first_pass(repartitioned, [Fit(SAMPLED_SETTINGS)] * 20, core_share=core_share)[
            0
        ]
        == 2
    )


def test_histogram_partition_count_is_capped_at_cores_until_partitions_are_full():
    counts = [
        choose_histogram_partition_count(row_count, cores=12)
        for row_count in (10, 2_000_000, 12_000_000, 12_000_001)
    ]
    assert counts == [2, 12, 12, 24]


def test_large_node_histograms_process_features_in_pairs(monkeypatch):
    bins = np.random.default_rng(0).integers(64, size=(4, 20_000), dtype=np.uint8)
    rows = np.arange(20_000)
    histogram = np.zeros((1, 1, 4, 64), complex)
    take_calls = []
    monkeypatch.setattr(
        histograms,
        "_take",
        lambda values, indices: take_calls.append(1) or values[indices],
    )
    histograms._add_by_bin(histogram, [0, 1, 2, 3], bins, rows, 0 * rows, [rows + 0j])
    assert (
        len(take_calls) == 2
        and (
            histogram[0, 0]
            == [np.bincount(feature_bins, rows) for feature_bins in bins]
        ).all()
    )


def test_absolute_loss_packs_row_counts_and_signs_losslessly():
    objective = AbsoluteLoss((0.0,), 2.0**-20)
    derivatives = np.array([[-1, -1, 0, 1, -1], [0.5, 4, 4, 0.25, 1]])
    packed = objective.pack(derivatives)
    assert len(packed) == 2 and objective.unpack(
        [values.sum() for values in packed]
    ) == [5, -2, 9.75]


def test_bitmap_routing_matches_comparison_routing(many_channels, monkeypatch):
    rows = BinnedRows.of(
        many_channels, Preparation(dict.fromkeys(FEATURES, 0.0)), "y", "key"
    )
    (fitted,) = boost(
        rows, [Fit(replace(SAMPLED_SETTINGS, trees=3, depth=10, min_leaf_rows=50))]
    )
    trees = fitted.growth._packed(fitted.growth.finished)
    bins = rows.blocks.first().bins[:, :10_003]
    bitmaps = routing.build_threshold_bitmaps(bins, 64)
    expected = trees.leaves(bins, None)
    assert (
        np.unpackbits(bitmaps, axis=2, count=10_003)
        == (bins[:, None] > np.arange(65)[:, None])
    ).all()
    monkeypatch.delattr(routing.PackedTrees, "_sweep")
    assert (trees.leaves(bins, None, above=bitmaps) == expected).all()
    monkeypatch.undo()
    mse = (
        fitted.model.predict(many_channels)
        .selectExpr("avg(pow(y - prediction, 2))")
        .first()[0]
    )
    assert fitted.growth.losses[-1][0] == pytest.approx(mse)


def test_open_node_totals_need_no_separate_aggregation(rows, monkeypatch):
    block = rows.blocks.first()._replace(level=None)
    objective = AbsoluteLoss((0.0,), 2.0**-20)
    step = growth.GrowthState(
        Fit(UNSAMPLED_SETTINGS), replace(rows, category=None), objective
    ).step()
    scores = np.zeros((1, 1))
    monkeypatch.delattr(histograms, "_sum_by")
    ((_, histogram),) = training._compute_partition_histograms(
        {0: step}, 0, [(block, {0: scores})]
    )
    assert list(histogram.totals[:, 0]) == [
        len(block.label),
        *objective.derivatives(block.label, scores).sum(axis=1),
    ]


@pytest.mark.parametrize("classes", [1, 2, 5])
def test_softmax_loss_packs_row_counts_and_one_gradient_losslessly(classes):
    objective = SoftmaxLoss((0.0,) * classes, 2.0**-43, classes=tuple(range(classes)))
    rng = np.random.default_rng(0)
    derivatives = objective.derivatives(
        rng.integers(classes, size=1000), rng.normal(0, 4, (classes, 1000))
    )
    packed = objective.pack(derivatives)
    assert len(packed) == 2 * classes
    expected = [np.arange(1, 1001), *derivatives.cumsum(axis=1)]
    np.testing.assert_equal(
        objective.unpack([values.cumsum() for values in packed]), expected
    )


def test_scores_are_checkpointed_periodically_and_recomputed_from_lineage(
    spark, rows, monkeypatch
):
    expected = boost(rows, [Fit(SAMPLED_SETTINGS)])[0].model.nodes
    run_pass = training._run_pass
    scored_rdds = set()

    def run_pass_and_evict_cache(rdd, *args):
        result = run_pass(rdd, *args)
        scored_rdds.add(rdd.unpersist(blocking=True).persist())
        return result

    monkeypatch.setattr(training, "_ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(training, "_run_pass", run_pass_and_evict_cache)
    assert boost(rows, [Fit(SAMPLED_SETTINGS)])[0].model.nodes.equals(expected)
    checkpoint_paths = [
        rdd.getCheckpointFile() for rdd in scored_rdds if rdd.isCheckpointed()
    ]
    assert (len(scored_rdds), len(checkpoint_paths)) == (8, 2)
    assert not any(files.exists(spark, path) for path in checkpoint_paths) and not any(
        rdd.is_cached for rdd in scored_rdds
    )
