"""End-to-end pipeline from raw videos, comments and metadata shards to a trained model and its predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from thumbcast.columns import ALL_FEATURES, TARGET
from thumbcast.frames import repartition_small_scan
from thumbcast.models.boosting import Boosting, fit_boosted
from thumbcast.models.scoring import load_model
from thumbcast.operators import engagement
from thumbcast.operators.cleaning import filter_eligible
from thumbcast.operators.features import add_log_features
from thumbcast.operators.ingestion import deduplicate_keep_first
from thumbcast.operators.preparation import Preparation
from thumbcast.operators.splits import TRAIN, filter_splits, split_random
from thumbcast.plans.engagement import load_profiles, video_sentiment
from thumbcast.plans.shards import write_genre_dictionary
from thumbcast.plans.training import write_metrics, write_predictions
from thumbcast.sources.runs import Folder, Run
from thumbcast.sources.tables import Inputs, load
from thumbcast.workspace import checkpoint


def raw_to_predictions(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    resume: bool = False,
    as_of: datetime = engagement.SNAPSHOT_TIME,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Build the engagement, metadata and feature tables, train boosted trees on the eligible videos, and predict.

    Each stage is written on completion. With ``resume``, the latest run in ``output`` skips its completed stages.
    Videos are deduplicated, so none appears in both the train and test sets.
    """

    def build_engagement() -> DataFrame:
        videos = repartition_small_scan(load(spark, inputs, "videos"), "row_index")
        return engagement.engagement_table(
            videos, video_sentiment(spark, inputs), load_profiles(spark, inputs)
        )

    def build_metadata() -> DataFrame:
        cleaned_df = checkpoint(
            engagement.clean_metadata(load(spark, inputs, "metadata_shards"))
        )
        encoded_df, _ = engagement.encode_metadata(cleaned_df)
        return encoded_df

    def build_features() -> DataFrame:
        # Deduplicate both sides by video_id first to avoid join fan-out.
        unique_videos = deduplicate_keep_first(
            filter_eligible(engagement_df), "video_id", "row_index"
        )
        unique_metadata = metadata_df.groupBy("video_id").agg(
            F.min(struct("duration", "genre_id")).alias("line")
        )
        joined_df = engagement.feature_table(unique_videos, as_of).join(
            unique_metadata.select("video_id", "line.*"), "video_id"
        )
        return split_random(
            add_log_features(joined_df, ["view_like_ratio"]),
            "video_id",
            seed=boosting.seed,
        )

    def train(stage_dir: Folder) -> None:
        train_df = filter_splits(features_df, TRAIN)
        fitted_model = fit_boosted(
            train_df,
            Preparation.fit(train_df, ALL_FEATURES),
            TARGET,
            "video_id",
            boosting,
        )
        fitted_model.save(spark, stage_dir.path("model"))
        write_genre_dictionary(
            stage_dir, metadata_df.select("genre", "genre_id").distinct()
        )

    def evaluate(stage_dir: Folder) -> None:
        write_metrics(
            stage_dir,
            write_predictions(
                stage_dir, model, features_df, keys=["video_id", "row_index"]
            ),
        )

    with Run(spark, "raw-to-predictions", output, resume=resume) as run:
        engagement_df = run.table_stage("engagement", build_engagement)
        metadata_df = run.table_stage("metadata", build_metadata)
        features_df = run.table_stage("features", build_features)
        model = load_model(spark, run.stage("training", train).path("model"))
        return spark.read.parquet(run.stage("evaluation", evaluate).path("predictions"))
