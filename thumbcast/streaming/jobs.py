"""Incremental jobs. Rerunning with the same ``output`` resumes from the checkpoint and processes only new files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thumbcast.columns import PUBLIC_COUNTERS
from thumbcast.functions.keys import loose_key
from thumbcast.models.scoring import load_model, score_batch
from thumbcast.operators.comments import aggregate_sentiment
from thumbcast.operators.features import add_log_features
from thumbcast.operators.ingestion import ingest_statistics, filter_successful_fetches
from thumbcast.operators.sentiment import load_lexicon, score_descriptions
from thumbcast.plans.serving import save_counter_model
from thumbcast.plans.text import DESCRIPTION_SCORES_SCHEMA
from thumbcast.sources.runs import Folder, Run
from thumbcast.sources.tables import Inputs, load
from thumbcast.streaming.incremental import (
    deduplicate_stream,
    incremental_enrich,
    incremental_upsert,
    read_table_stream,
)
from thumbcast.workspace import materialize

PREDICTIONS_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, predicted_log DOUBLE, predicted_dislikes DOUBLE"


def stream_description_scores(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score the sentiment of video descriptions as video list files arrive."""
    stream_df = read_table_stream(spark, inputs, "videos", file_format, files_per_batch)
    videos_df = stream_df.select("row_index", "video_id", "description")
    lexicon = load_lexicon(load(spark, inputs, "sentiment_lexicon"))
    with Run(spark, "description-stream", output, resume=True) as run:
        return incremental_enrich(
            videos_df,
            run,
            DESCRIPTION_SCORES_SCHEMA,
            partial(score_descriptions, lexicon=lexicon),
        )


def stream_new_video_keys(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Queue the distinct IDs of requested videos that have no successful comment download."""
    requests_df = read_table_stream(
        spark, inputs, "score_requests", file_format, files_per_batch
    )
    new_keys_df = deduplicate_stream(
        requests_df.select(loose_key("url").alias("video_id")).dropna(), "video_id"
    )
    downloaded_df = (
        filter_successful_fetches(load(spark, inputs, "comment_fetches"))
        .select("video_id")
        .distinct()
    )
    downloaded_df = materialize(downloaded_df, "downloaded-keys")
    with Run(spark, "download-queue", output, resume=True) as run:
        return incremental_enrich(
            new_keys_df.join(downloaded_df, "video_id", "left_anti"),
            run,
            "video_id STRING",
        )


def stream_sentiment_rollup(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each video's mean comment sentiment as comment shards arrive."""
    comments_df = read_table_stream(
        spark, inputs, "scored_comments", file_format, files_per_batch
    )
    with Run(spark, "sentiment-stream", output, resume=True) as run:
        return incremental_upsert(aggregate_sentiment(comments_df), run, "video_id")


def stream_request_predictions(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    model: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming requests and predict dislikes from their counters using a saved model.

    If ``model`` is omitted, the first run trains the counter model of ``score_saved_model`` and later runs reuse it.
    """
    requests_df = read_table_stream(
        spark, inputs, "score_requests", file_format, files_per_batch
    ).drop("url")
    features_df = add_log_features(
        deduplicate_stream(ingest_statistics(requests_df), "request_id"),
        PUBLIC_COUNTERS,
    )
    with Run(spark, "estimate-stream", output, resume=True) as run:
        if model is None:
            default_model_folder = Folder(spark, run.path("default"))
            training_stage = default_model_folder.stage(
                "training", partial(save_counter_model, inputs=inputs)
            )
            model = training_stage.path("model")
        scored_df = score_batch(features_df, load_model(spark, model))
        predictions_df = scored_df.select(
            "request_id", "requested_at", "predicted_log", "predicted_dislikes"
        )
        return incremental_enrich(predictions_df, run, PREDICTIONS_SCHEMA)
