"""Explicit schemas for all input tables. Text formats never rely on schema inference."""

from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "videos": """
        row_index BIGINT, video_id STRING, title STRING, channel_id STRING, channel_title STRING, published_at STRING,
        view_count BIGINT, likes BIGINT, dislikes BIGINT, comment_count BIGINT, description STRING""",
    "scored_comments": """
        line_id BIGINT, source_file STRING, video_id STRING, comment_index INT, cid STRING, author STRING,
        time_ago STRING, votes STRING, text STRING, pos DOUBLE, neu DOUBLE, neg DOUBLE, compound DOUBLE""",
    "comment_fetches": """
        fetch_id BIGINT, video_id STRING, fetched_at TIMESTAMP, fetch_error STRING,
        entries ARRAY<STRUCT<cid STRING, author STRING, time_ago STRING, votes STRING, text STRING>>""",
    "metadata_fetches": "fetch_id BIGINT, video_id STRING, fetched_at TIMESTAMP, payload STRING",
    "metadata_shards": "source_file STRING, video_id STRING, duration STRING, genre STRING, row_index BIGINT",
    "score_requests": "request_id BIGINT, requested_at TIMESTAMP, url STRING, payload STRING",
    "training_videos": """
        row_no BIGINT, video_id STRING, channel_id STRING, published_at STRING, dislikes BIGINT, log_dislikes DOUBLE,
        age BIGINT, avg_compound DOUBLE, avg_neg DOUBLE, avg_neu DOUBLE, avg_pos DOUBLE, comment_count BIGINT,
        comment_sample_size BIGINT, likes BIGINT, log_comment_count DOUBLE, log_likes DOUBLE, log_view_count DOUBLE,
        no_comments INT, view_count BIGINT, view_like_ratio DOUBLE, log_view_like_ratio DOUBLE, duration DOUBLE,
        genre_id BIGINT""",
    "past_predictions": """
        prediction_id BIGINT, model_name STRING, dataset STRING, video_id STRING, actual_log DOUBLE,
        predicted_log DOUBLE, actual_raw DOUBLE, predicted_raw DOUBLE, actual_class INT, predicted_class INT""",
    "genre_codes": "genre STRING, genre_id BIGINT",
    "sentiment_lexicon": "token STRING, kind STRING, valence DOUBLE",
    "token_weights": "token STRING, w_negative DOUBLE, w_neutral DOUBLE, w_positive DOUBLE",
    "language_samples": "sample_id BIGINT, lang STRING, text STRING",
    "sentiment_model": "model_id BIGINT, labels ARRAY<STRING>, max_tokens INT, network BINARY, tokenizer STRING",
}

# The row position column of each table. If a CSV input omits it, rows are numbered in file order.
POSITION_COLUMNS = {
    "videos": "row_index",
    "scored_comments": "line_id",
    "training_videos": "row_no",
    "past_predictions": "prediction_id",
}

# Tables sharded across multiple files. A missing ``source_file`` column is derived from the file name.
SHARDED_TABLES = ("scored_comments", "metadata_shards")


def get_table_schema(table_name: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table_name])
