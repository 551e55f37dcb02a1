"""Training data preparation: targets, imputation, scaling, encoding, sampling and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from thumbcast.columns import ALL_FEATURES, BASE_FEATURES, NUMERIC_COLUMNS, TARGET
from thumbcast.functions.dates import parse_day_first_timestamp
from thumbcast.operators import cleaning, encoding, features, preparation, splits
from thumbcast.operators.channels import CHANNEL_FEATURES, channel_features
from thumbcast.operators.ordering import ORDINAL, sample_n, with_ordinal
from thumbcast.operators.oversampling import REAL, OversamplingSettings, oversample_rare
from thumbcast.operators.profile import null_profile
from thumbcast.plans.training import (
    ROW_KEY,
    load_complete_rows,
    split_by_decile,
    load_training_table,
    load_rows_with_votes,
)
from thumbcast.sources.runs import Run
from thumbcast.sources.tables import Inputs, load

# Boundary rules for the three variants of the chronological split.
CHRONOLOGICAL_RULES = {
    "split_sized": splits.TrainValidationFractions(),
    "split_cumulative": splits.TrainValidationFractions(cumulative=True),
    "split_tail": splits.SPLIT_70_15_15,
}


def approval_targets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive the alternative targets: the dislike percentage, its logarithm and a five-class approval label."""
    votes = load_training_table(spark, inputs, [ROW_KEY, "likes", "dislikes"])
    return features.add_approval_bins(features.add_percentage_targets(votes)).drop(
        "likes", "dislikes"
    )


def calendar_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each row's publication timestamp with its hour, weekday and month."""
    df = load_training_table(spark, inputs, [ROW_KEY, "published_at"])
    return features.add_calendar_features(df).drop("published_at")


def build_channel_features(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the training table with vote aggregates over previously published videos from the same channel."""
    with Run(spark, "channel-features", output) as run:
        enriched_df = run.write(
            "training_videos", channel_features(load(spark, inputs, "training_videos"))
        )
        return enriched_df.select(ROW_KEY, "video_id", "channel_id", *CHANNEL_FEATURES)


def select_training_tier(
    spark: SparkSession, inputs: Inputs, *, tier: str = "tier2_tree"
) -> DataFrame:
    """Select the identifiers, targets and the given tier's features from the training table."""
    return cleaning.select_feature_set(load(spark, inputs, "training_videos"), tier)


def trim_extreme_dislikes(
    spark: SparkSession, inputs: Inputs, *, quantile: float = 0.99
) -> DataFrame:
    """Return the complete training rows below a dislike quantile, for models sensitive to target outliers."""
    complete_df = load_complete_rows(
        spark, inputs, ["dislikes", TARGET, *BASE_FEATURES]
    )
    return cleaning.trim_upper_quantile(complete_df, "dislikes", quantile)


def impute_features(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    strategy: str | float = "mixed",
) -> DataFrame:
    """Impute missing features with fill values fitted on the first 75% of rows, and save those values for reuse.

    ``strategy`` is ``mixed`` (0 for log features, otherwise the median), ``median``, ``mean`` or a constant.
    """
    df = _with_train_flag(load_training_table(spark, inputs, [ROW_KEY, *ALL_FEATURES]))
    with Run(spark, "fills", output) as run:
        fill_values = preparation.fit_fill_values(
            df.filter("is_train"), ALL_FEATURES, strategy
        )
        run.write_json("fills", fill_values)
        return run.write(
            "features", preparation.impute(df, fill_values, count_as="filled")
        )


def standardize_features(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    tier: str = "tier2_tree",
) -> DataFrame:
    """Standardise a tier's features using statistics from the first 75% of rows, and write each mean and scale."""
    feature_cols = cleaning.tier_features(tier)
    df = _with_train_flag(load_training_table(spark, inputs, [ROW_KEY, *feature_cols]))
    with Run(spark, "scaling", output) as run:
        scaling = preparation.fit_scaling(df.filter("is_train"), feature_cols)
        run.write_records("scaling", preparation.scaling_records(scaling))
        return run.write("features", preparation.standardize(df, feature_cols, scaling))


def one_hot_features(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write each row's one-hot indices for genre and channel, using levels fitted on the first 75% of rows.

    The levels are also written so that other tables can be encoded consistently.
    """
    df = _with_train_flag(
        load_training_table(spark, inputs, [ROW_KEY, "genre_id", "channel_id"])
    )
    with Run(spark, "levels", output) as run:
        levels, vector_size = encoding.fit_one_hot(
            df.filter("is_train"), ["genre_id", "channel_id"]
        )
        levels = {
            name: run.write(f"{name}_levels", levels_df)
            for name, levels_df in levels.items()
        }
        encoded_df = encoding.one_hot(df, levels).select(
            ROW_KEY,
            "is_train",
            col("genre_id_position").alias("genre_position"),
            col("channel_id_position").alias("channel_position"),
            lit(vector_size).cast("long").alias("width"),
        )
        return run.write("features", encoded_df)


def sample_training_rows(
    spark: SparkSession, inputs: Inputs, *, rows: int = 2_000, seed: int = 42
) -> DataFrame:
    """Return a seeded sample of an exact size for manual inspection."""
    df = load_training_table(
        spark, inputs, [ROW_KEY, "video_id", "dislikes", "view_count"]
    )
    return sample_n(df, rows, ROW_KEY, seed)


def split_random_with_folds(
    spark: SparkSession,
    inputs: Inputs,
    *,
    first_share: float = 0.25,
    second_share: float = 0.6,
    stages: str = "shared",
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Split rows randomly into exact sizes (75/10/15 by default) and assign shuffled folds to the training rows.

    With ``shared`` stages, ``first_share`` is held out and ``second_share`` of that holdout is the test set. With
    ``successive`` stages, ``first_share`` is the test set and ``second_share`` of the remainder is the validation set.
    """
    rule_classes = {
        "shared": splits.NestedHoldout,
        "successive": splits.SequentialHoldout,
    }
    if stages not in rule_classes:
        raise ValueError(
            f"unknown stages {stages!r}; choose from {', '.join(rule_classes)}"
        )
    rule = rule_classes[stages](first_share, second_share)
    return splits.split_random(
        load_training_table(spark, inputs, [ROW_KEY]), ROW_KEY, rule, seed, folds
    )


def split_chronological(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank rows by publication time, nulls last, and assign a split label under each of the three boundary rules."""
    ranked_df = with_ordinal(
        with_published_timestamp(
            load_training_table(spark, inputs, [ROW_KEY, "published_at"])
        ),
        publication_order(),
    )
    split_labels = (
        rule.label().alias(name) for name, rule in CHRONOLOGICAL_RULES.items()
    )
    return ranked_df.select(ROW_KEY, col(ORDINAL).alias("time_rank"), *split_labels)


def split_stratified(
    spark: SparkSession, inputs: Inputs, *, seed: int = 42
) -> DataFrame:
    """Split the rows that have votes 70/15/15, stratified by dislike percentage decile."""
    df = load_rows_with_votes(spark, inputs).select(
        ROW_KEY, col("percentage_dislikes").alias("pct")
    )
    return split_by_decile(df, "pct", seed)


def missing_values_by_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count missing values per column in each chronological split to reveal missingness that grows over time."""
    df = with_published_timestamp(
        load_training_table(spark, inputs, [ROW_KEY, "published_at", *NUMERIC_COLUMNS])
    )
    profile = null_profile(
        splits.split_chronological(df, publication_order()), NUMERIC_COLUMNS, ["split"]
    )
    return profile.drop("present", "data_type")


def oversample_rare_dislikes(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    settings: OversamplingSettings = OversamplingSettings(),
) -> DataFrame:
    """Write the complete training rows plus synthetic rows that oversample rare, heavily disliked videos."""
    complete_df = load_complete_rows(spark, inputs, ["dislikes", *ALL_FEATURES])
    numeric_cols = [name for name in ALL_FEATURES if name != "genre_id"]
    is_real = col("origin") == REAL
    count_exprs = [
        count_if(is_real).alias("real_rows"),
        count_if(~is_real).alias("synthetic_rows"),
    ]
    with Run(spark, "oversampled", output) as run:
        oversampled_df = oversample_rare(
            complete_df, ROW_KEY, "dislikes", numeric_cols, ["genre_id"], settings
        )
        return run.write("table", oversampled_df, measures=count_exprs)


def with_published_timestamp(table: DataFrame) -> DataFrame:
    """Parse the ``published_at`` column as a day-first timestamp."""
    return table.withColumn("published_at", parse_day_first_timestamp("published_at"))


def publication_order() -> list:
    """Return sort keys that order the output of :func:`with_published_timestamp` oldest first, nulls last."""
    return [col("published_at").asc_nulls_last(), ROW_KEY]


def _with_train_flag(table: DataFrame) -> DataFrame:
    split_df = splits.split_chronological(table, [ROW_KEY])
    return split_df.select(
        ROW_KEY,
        (col("split") == splits.TRAIN).alias("is_train"),
        *table.drop(ROW_KEY).columns,
    )
