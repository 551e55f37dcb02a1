"""Shared helpers for model training jobs: loading training data and writing models, predictions and metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expm1

from thumbcast.columns import TARGET, require_columns, filter_usable_features
from thumbcast.functions.statistics import fit_metrics
from thumbcast.models.base import Model
from thumbcast.models.boosting import BinnedRows, Boosting, Fit, Fitted, boost
from thumbcast.models.scoring import load_model
from thumbcast.models.search import Fold, Trial, best_trial
from thumbcast.operators.cleaning import drop_incomplete
from thumbcast.operators.encoding import quantile_bins
from thumbcast.operators.evaluation import regression_metrics
from thumbcast.operators.features import (
    has_votes,
    add_log_features,
    add_percentage_targets,
)
from thumbcast.operators.ordering import rank_by_score
from thumbcast.operators.preparation import Preparation
from thumbcast.operators.selection import find_leaking_columns
from thumbcast.operators.splits import (
    SPLIT_70_15_15,
    TRAIN,
    VALIDATION,
    filter_splits,
    split_stratified,
)
from thumbcast.sources.runs import Folder
from thumbcast.sources.tables import Inputs, load

ROW_KEY = "row_no"


def load_training_table(
    spark: SparkSession, inputs: Inputs, columns: Sequence[str]
) -> DataFrame:
    """Load the given training columns, deriving missing ``log_`` columns from their raw columns where available."""
    df = load(spark, inputs, "training_videos")
    raw_cols = (name.removeprefix("log_") for name in columns if name not in df.columns)
    df = add_log_features(df, [name for name in raw_cols if name in df.columns])
    require_columns(df.columns, columns, "training_videos")
    return df.select(*dict.fromkeys(columns))


def load_labelled_rows(
    spark: SparkSession, inputs: Inputs, features: Sequence[str]
) -> DataFrame:
    """Load the training rows with a finite target value."""
    return drop_incomplete(
        load_training_table(spark, inputs, [ROW_KEY, TARGET, *features]), [TARGET]
    )


def load_complete_rows(
    spark: SparkSession, inputs: Inputs, columns: Sequence[str]
) -> DataFrame:
    """Load the training rows with finite values in all the given columns."""
    return drop_incomplete(load_training_table(spark, inputs, [ROW_KEY, *columns]))


def load_rows_with_votes(
    spark: SparkSession, inputs: Inputs, features: Sequence[str] = ()
) -> DataFrame:
    """Load the training rows that have votes and add the dislike percentage and its log transform."""
    df = load_training_table(spark, inputs, [ROW_KEY, "likes", "dislikes", *features])
    return add_percentage_targets(df.filter(has_votes()))


def split_by_decile(df: DataFrame, column: str, seed: int) -> DataFrame:
    """Add the column's ``decile`` and a 70/15/15 ``split`` stratified by decile."""
    binned_df = df.withColumn("decile", quantile_bins(df, column))
    return split_stratified(
        binned_df,
        ROW_KEY,
        "decile",
        SPLIT_70_15_15,
        seed,
        lambda remaining_df: quantile_bins(remaining_df, column),
    )


def build_validation_fold(
    df: DataFrame, preparation: Preparation, target: str = TARGET
) -> Fold:
    """Build a fold from the train and validation splits, fitting bins on train only and holding out validation."""
    train_val_df = filter_splits(df, TRAIN, VALIDATION)
    is_validation = col("split") == VALIDATION
    return Fold(
        BinnedRows.of(
            train_val_df,
            preparation,
            target,
            ROW_KEY,
            fold=is_validation,
            unseen_fold=1,
        ),
        1,
    )


def boost_with_validation(
    df: DataFrame,
    preparation: Preparation,
    settings: Boosting,
    patience: int | None = None,
) -> Fitted:
    """Fit a boosted model on the train split, validating after each round. Set ``patience`` for early stopping."""
    fold = build_validation_fold(df, preparation)
    (fitted,) = boost(fold.rows, [Fit(settings, fold.held_out, patience)])
    return fitted


def screen_features(run: Folder, df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the usable candidates that do not leak the target, and write the leaking ones to ``dropped_leaks``."""
    leaks = find_leaking_columns(df, candidates, TARGET)
    records = [{"column_name": name, "reason": leaks[name]} for name in sorted(leaks)]
    run.write_records("dropped_leaks", records, header=["column_name", "reason"])
    return filter_usable_features(name for name in candidates if name not in leaks)


def record_trials(run: Folder, trials: Sequence[Trial]) -> Trial:
    """Write each trial's hyperparameters and losses, then report and return the best trial."""
    best = best_trial(trials)
    run.write_records("candidates", [trial.record() for trial in trials])
    run.report(chosen=best.record())
    return best


def save_and_reload(run: Folder, model: Model, metrics: Mapping | None = None) -> Model:
    """Save and reload the model so that results come from the artifact that will be deployed."""
    model.save(run.spark, run.path("model"), metrics)
    return load_model(run.spark, run.path("model"))


def write_predictions(
    run: Folder, model: Model, df: DataFrame, keys: Sequence[str] = (ROW_KEY,)
) -> DataFrame:
    """Write a log-dislike model's predictions for ``df``, which must have a ``split`` column."""
    predictions_df = model.predict(df, "predicted_log")
    actual_log = col(TARGET).alias("actual_log")
    predicted_raw = expm1("predicted_log").alias("predicted_raw")
    return run.write(
        "predictions",
        predictions_df.select(
            *keys, "split", actual_log, "predicted_log", predicted_raw
        ),
    )


def write_metrics(run: Folder, predictions_df: DataFrame) -> dict[str, dict]:
    """Write and report per-split metrics on the log and raw scales, and report the train-validation R-squared gap."""
    rows = regression_metrics(
        predictions_df.withColumn("actual_raw", expm1("actual_log")), ["split"]
    ).collect()
    metrics = {row["split"]: row.asDict() for row in sorted(rows)}
    run.write_records("metrics", list(metrics.values()))
    run.report(metrics=metrics)
    train_r2, validation_r2 = (
        metrics.get(split, {}).get("r2_log") for split in (TRAIN, VALIDATION)
    )
    if train_r2 is not None and validation_r2 is not None:
        run.report(r2_gap=train_r2 - validation_r2)
    return metrics


def write_split_metrics(
    run: Folder, predictions_df: DataFrame, actual_col: str, pred_col: str
) -> dict[str, dict]:
    """Write and report per-split MSE, RMSE, MAE and R-squared on the scale of the given columns."""
    rows = (
        predictions_df.groupBy("split")
        .agg(count("*").alias("n"), *fit_metrics(actual_col, pred_col))
        .collect()
    )
    metrics = {row["split"]: row.asDict() for row in sorted(rows)}
    run.write_records("metrics", list(metrics.values()))
    run.report(metrics=metrics)
    return metrics


def write_importances(run: Folder, scores: Mapping[str, float]) -> None:
    """Write feature importances in descending order."""
    run.write_records(
        "importances",
        [
            {"feature": name, "importance": scores[name]}
            for name in rank_by_score(scores)
        ],
    )
