"""Linear and ridge regression models for log dislikes."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, isnotnull, lit

from thumbcast.columns import (
    ALL_FEATURES,
    BASE_FEATURES,
    LOG_COUNTERS,
    NUMERIC_COLUMNS,
    PUBLIC_COUNTERS,
    TARGET,
)
from thumbcast.frames import create_local_df
from thumbcast.functions.statistics import fit_metrics
from thumbcast.models import importance, linear
from thumbcast.models.backtest import backtest_retraining
from thumbcast.models.scoring import align_to_model, load_model
from thumbcast.models.search import cross_validate
from thumbcast.models.words import fit_word_model
from thumbcast.operators.cleaning import drop_incomplete, tier_features
from thumbcast.operators.features import add_log_features
from thumbcast.operators.preparation import scaling_records
from thumbcast.operators.splits import (
    SPLIT_80_20,
    TEST,
    TRAIN,
    VALIDATION,
    assign_folds,
    filter_splits,
    split_chronological,
    split_random,
)
from thumbcast.plans.preparation import with_published_timestamp, publication_order
from thumbcast.plans.training import (
    ROW_KEY,
    load_labelled_rows,
    save_and_reload,
    screen_features,
    load_training_table,
    write_metrics,
    write_predictions,
)
from thumbcast.sources.runs import Run
from thumbcast.sources.tables import Inputs, load

BACKTEST_SCHEMA = """
    month STRING, month_rows BIGINT, train_rows BIGINT, fresh_rmse DOUBLE, fresh_r2 DOUBLE, deployed_month STRING,
    deployed_rmse DOUBLE, deployed_r2 DOUBLE, retrain BOOLEAN"""


def train_linear_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    tier: str = "tier2_tree",
    seed: int = 42,
) -> DataFrame:
    """Fit the least-squares baseline on a random 75/10/15 split and save the model, coefficients and predictions."""
    features = tier_features(tier)
    split_df = split_random(
        load_labelled_rows(spark, inputs, features), ROW_KEY, seed=seed
    )
    with Run(spark, "linear-model", output) as run:
        model = linear.fit_linear(filter_splits(split_df, TRAIN), features, TARGET)
        run.write_records("coefficients", linear.coefficient_importance(model))
        run.write_records("scaling", scaling_records(model.preparation.scaling))
        predictions = write_predictions(run, model, split_df)
        model.save(spark, run.path("model"), write_metrics(run, predictions))
        return predictions


def train_ridge_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    alphas: Sequence[float] = linear.RIDGE_PENALTIES,
) -> DataFrame:
    """Fit and evaluate ridge regression on a chronological split, tuning alpha on the validation set."""
    df = with_published_timestamp(
        load_training_table(
            spark, inputs, [ROW_KEY, "published_at", TARGET, *BASE_FEATURES]
        )
    )
    split_df = drop_incomplete(split_chronological(df, publication_order()), [TARGET])
    with Run(spark, "ridge-model", output) as run:
        train_df = filter_splits(split_df, TRAIN)
        validation_df = filter_splits(split_df, VALIDATION)
        model, best_alpha, sweep_results = linear.fit_ridge(
            train_df, validation_df, BASE_FEATURES, TARGET, alphas
        )
        run.write_records("penalties", sweep_results)
        run.report(alpha=best_alpha)
        predictions = write_predictions(run, model, split_df)
        model.save(spark, run.path("model"), write_metrics(run, predictions))
        return predictions.withColumn("alpha", lit(best_alpha))


def train_screened_ridge(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    keep: int = 20,
    alpha: float = 1.0,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Fit and save a ridge pipeline with target leakage screening, one-hot encoded genres and feature selection."""
    df = load_training_table(spark, inputs, [ROW_KEY, *NUMERIC_COLUMNS])
    split_df = split_random(
        drop_incomplete(df, [TARGET]), ROW_KEY, SPLIT_80_20, seed, folds
    )
    with Run(spark, "screened-ridge", output) as run:
        features = screen_features(run, df, ["dislikes", *ALL_FEATURES])
        fit_fn = partial(
            linear.fit_linear,
            features=features,
            target=TARGET,
            alpha=alpha,
            indicators=["genre_id"],
            keep=keep,
        )
        train_df = filter_splits(split_df, TRAIN)
        predictions = write_predictions(
            run, save_and_reload(run, fit_fn(train_df)), split_df
        )
        write_metrics(run, predictions)
        scores = cross_validate(
            train_df, folds, fit_fn, fit_metrics(TARGET, "prediction")
        )
        run.report(cross_validation=_with_rmse_stats(scores))
        return predictions


def train_text_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    alpha: float = 10.0,
) -> DataFrame:
    """Fit ridge regression on all title and description tokens, the channel and log-transformed public counters.

    The last 20% of labelled videos, ordered by ``row_index``, form the test set. The vocabulary, channel levels, fill
    values and coefficients are saved as one model, which is reloaded to generate the written predictions.
    """
    text_cols = ("title", "description")
    key_cols = ("row_index", "video_id")
    videos = load(
        spark,
        inputs,
        "videos",
        [*key_cols, *text_cols, "channel_id", "dislikes", *PUBLIC_COUNTERS],
    )
    labelled_df = add_log_features(
        videos.filter(col("dislikes") >= 0), ["dislikes", *PUBLIC_COUNTERS]
    )
    split_df = split_chronological(labelled_df, ["row_index"], SPLIT_80_20)
    with Run(spark, "text-model", output) as run:
        model = fit_word_model(
            filter_splits(split_df, TRAIN),
            LOG_COUNTERS,
            text_cols,
            "channel_id",
            TARGET,
            "row_index",
            alpha,
        )
        predictions = write_predictions(
            run, save_and_reload(run, model), split_df, key_cols
        )
        write_metrics(run, predictions)
        return predictions.drop("predicted_raw")


def backtest_monthly_retraining(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    threshold: float = 0.8,
    alpha: float = 100.0,
    min_rows: int = 100,
) -> DataFrame:
    """Backtest retraining the ridge model every month versus only after its R-squared drops below ``threshold``.

    Writes one row per publication month with at least ``min_rows`` earlier labelled videos, and reports the
    months that trigger retraining.
    """
    df = with_published_timestamp(
        load_labelled_rows(spark, inputs, ["published_at", *BASE_FEATURES])
    )
    backtest_df = df.withColumn("month", date_format("published_at", "yyyy-MM")).filter(
        isnotnull("month")
    )
    options = {"alpha": alpha, "threshold": threshold, "min_rows": min_rows}
    monthly_results = backtest_retraining(
        backtest_df, BASE_FEATURES, TARGET, "month", **options
    )
    with Run(spark, "monthly-backtest", output) as run:
        run.report(
            retraining_months=[
                result["month"] for result in monthly_results if result["retrain"]
            ]
        )
        return run.write(
            "months", create_local_df(spark, monthly_results, BACKTEST_SCHEMA)
        )


def cross_validate_ridge(
    spark: SparkSession, inputs: Inputs, *, folds: int = 5, alpha: float = 1.0
) -> DataFrame:
    """Compute ridge regression RMSE on contiguous folds, refitting imputation and scaling for each fold."""
    folds_df = assign_folds(
        load_labelled_rows(spark, inputs, ALL_FEATURES), ROW_KEY, folds, shuffle=False
    )
    fit_fn = partial(
        linear.fit_linear, features=ALL_FEATURES, target=TARGET, alpha=alpha
    )
    scores = _with_rmse_stats(
        cross_validate(folds_df, folds, fit_fn, fit_metrics(TARGET, "prediction"))
    )
    return create_local_df(
        spark,
        scores,
        "fold INT, held_out_rows BIGINT, rmse DOUBLE, mean_rmse DOUBLE, std_rmse DOUBLE",
    )


def coefficient_importance(
    spark: SparkSession, inputs: Inputs, *, tier: str = "tier2_tree"
) -> DataFrame:
    """Rank a tier's features by the magnitude of their standardised least-squares coefficients."""
    features = tier_features(tier)
    ranking = linear.coefficient_importance(
        linear.fit_linear(load_labelled_rows(spark, inputs, features), features, TARGET)
    )
    return create_local_df(
        spark,
        ranking,
        "feature STRING, coefficient DOUBLE, share_pct DOUBLE, size_rank INT",
    )


def permutation_importance(
    spark: SparkSession,
    inputs: Inputs,
    *,
    model: str | None = None,
    repeats: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Measure the increase in error on the last 20% of rows when each feature is permuted in turn.

    ``model`` is the directory of any saved log-dislike model. By default, a linear model is fitted on the other rows.
    """
    saved_model = load_model(spark, model) if model else None
    features = saved_model.features if saved_model else tier_features("tier2_linear")
    df = load(spark, inputs, "training_videos")
    df = (align_to_model(df, saved_model) if saved_model else df).select(
        ROW_KEY, TARGET, *features
    )
    split_df = split_chronological(
        drop_incomplete(df, [TARGET]), [ROW_KEY], SPLIT_80_20
    )
    fitted_model = saved_model or linear.fit_linear(
        filter_splits(split_df, TRAIN), features, TARGET
    )
    return importance.permutation_importance(
        filter_splits(split_df, TEST), fitted_model, TARGET, ROW_KEY, repeats, seed
    )


def _with_rmse_stats(scores: list[dict]) -> list[dict]:
    rmse_values = [score["rmse"] for score in scores if score["rmse"] is not None]
    return [
        {**score, "mean_rmse": fmean(rmse_values), "std_rmse": pstdev(rmse_values)}
        for score in scores
    ]
