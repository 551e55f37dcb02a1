"""DuckDB reference queries for the per-video jobs."""

from thumbcast.columns import (
    BASE_FEATURES,
    COUNTERS,
    MEAN_SENTIMENT_SCORES,
    SENTIMENT_SCORES,
)
from thumbcast.operators.engagement import RATIOS
from thumbcast.plans.common_sql import (
    parse_day_first_timestamp,
    format_each,
    finite_or_null,
    strip,
)
from thumbcast.plans.shards_sql import COMBINE_METADATA_SHARDS

VIDEO_SENTIMENT = f"""
SELECT video_id, {format_each(f"avg({finite_or_null('{0}')}) AS avg_{{0}}", SENTIMENT_SCORES)}, count(*) AS comment_sample_size
FROM scored_comments WHERE video_id <> '' GROUP BY video_id"""

# The description language comes from a fitted model, so it is the only column that cannot be reproduced in SQL.
ENGAGEMENT_WITHOUT_LANGUAGE = f"""
SELECT row_index, video_id, channel_id, published_at, {", ".join(COUNTERS)},
    likes / if(likes::DOUBLE + dislikes = 0, 1, likes::DOUBLE + dislikes) AS like_dislike_score,
    CASE WHEN like_dislike_score < 0.33 THEN -1 WHEN like_dislike_score <= 0.67 THEN 0 ELSE 1 END AS ld_score_ohe,
    view_count / greatest(likes, 1) AS view_like_ratio, view_count / greatest(dislikes, 1) AS view_dislike_ratio,
    dislikes / greatest(likes, 1) AS dislike_like_ratio, (s.comment_sample_size IS NULL)::INT AS no_comments,
    if(no_comments = 1, 0, avg_pos) AS avg_pos, if(no_comments = 1, 1, avg_neu) AS avg_neu,
    if(no_comments = 1, 0, avg_neg) AS avg_neg, if(no_comments = 1, 0, avg_compound) AS avg_compound,
    coalesce(s.comment_sample_size, 0) AS comment_sample_size
FROM (SELECT * REPLACE ({format_each("coalesce({0}, 0) AS {0}", COUNTERS)}) FROM videos)
LEFT JOIN ({VIDEO_SENTIMENT}) s USING (video_id)"""

_GROUPS = {
    "with_comments": "no_comments = 0",
    "without_comments": "no_comments = 1",
    "class_negative": "ld_score_ohe = -1",
    "class_mixed": "ld_score_ohe = 0",
    "class_positive": "ld_score_ohe = 1",
}
_SUMMARY_METRICS = (
    *(
        (name, "count", f"count(*) FILTER ({predicate})")
        for name, predicate in _GROUPS.items()
    ),
    *(
        (name, "percent", f"100 * avg(({predicate})::INT)")
        for name, predicate in _GROUPS.items()
    ),
    *(
        (name, "mean", f"avg({name})")
        for name in ("comment_sample_size", *MEAN_SENTIMENT_SCORES, *RATIOS)
    ),
    *((name, "std", f"stddev_samp({name})") for name in MEAN_SENTIMENT_SCORES),
    *((name, "median", f"median({name})") for name in RATIOS),
)

ENGAGEMENT_SUMMARY = (
    f"WITH engagement AS MATERIALIZED ({ENGAGEMENT_WITHOUT_LANGUAGE})\n"
    + "\nUNION ALL ".join(
        f"SELECT '{measure}' AS measure, '{statistic}' AS statistic, ({value})::DOUBLE AS value FROM engagement"
        for measure, statistic, value in _SUMMARY_METRICS
    )
)

BUILD_FEATURE_TABLE = f"""
SELECT row_index, video_id, channel_id, published_at, dislikes, log_dislikes, {", ".join(BASE_FEATURES)}
FROM (
    SELECT * REPLACE (view_count / nullif(likes::DOUBLE + 1, 0) AS view_like_ratio),
        {format_each("CASE WHEN {0} >= 0 THEN ln(1 + {0}::DOUBLE) END AS log_{0}", COUNTERS)},
        coalesce(trunc(epoch(TIMESTAMP '2024-01-01' - {parse_day_first_timestamp("published_at")}) / 86400), 0)::BIGINT AS age
    FROM ({ENGAGEMENT_WITHOUT_LANGUAGE}))"""

MERGE_VIDEO_METADATA = f"""
SELECT features.*, duration, genre_id
FROM ({BUILD_FEATURE_TABLE}) features JOIN ({COMBINE_METADATA_SHARDS}) metadata USING (video_id)"""

ENGINEER_RATE_FEATURES = """
SELECT row_index, video_id, likes / nullif(view_count, 0) AS likes_per_view,
    comment_count / nullif(view_count, 0) AS comments_per_view,
    (likes::DOUBLE + dislikes) / nullif(view_count, 0) AS engagement_rate,
        coalesce(length(title), 0)::INT AS title_length,
    CASE WHEN coalesce(dislikes, 0) >= 0 THEN ln(1 + coalesce(dislikes, 0)::DOUBLE) END AS log_dislikes
FROM videos"""

COMMENT_COVERAGE_BOUNDS = f"""
WITH ends AS (
    (SELECT 'first' AS bound, video_id FROM scored_comments ORDER BY line_id LIMIT 1)
    UNION ALL (SELECT 'last', video_id FROM scored_comments ORDER BY line_id DESC LIMIT 1)
)
SELECT bound, video_id, row_index + 1 AS file_line, title, channel_title, {", ".join(COUNTERS)},
    (SELECT count(DISTINCT nullif(video_id, '')) FROM scored_comments) AS commented_videos
FROM ends LEFT JOIN (SELECT * FROM videos WHERE video_id <> '') USING (video_id)
QUALIFY row_number() OVER (PARTITION BY bound ORDER BY row_index) = 1"""

COMMENT_COVERAGE_GAPS = f"""
WITH bounds AS ({COMMENT_COVERAGE_BOUNDS})
SELECT row_index + 1 AS file_line, video_id, if(length(title) > 50, left(title, 50) || '...', title) AS short_title,
    channel_title
FROM videos ANTI JOIN (SELECT nullif(video_id, '') AS video_id FROM scored_comments) USING (video_id)
WHERE row_index + 1 BETWEEN (SELECT file_line FROM bounds WHERE bound = 'first')
    AND (SELECT file_line FROM bounds WHERE bound = 'last')"""

COMMENT_POLARITY_COUNTS = f"""
SELECT video_id, count(*) FILTER (score >= 0.05) AS positive, count(*) FILTER (abs(score) < 0.05) AS neutral,
    count(*) FILTER (score <= -0.05) AS negative, count(*) FILTER (score IS NULL) AS unscored
FROM (SELECT video_id, {finite_or_null("compound")} AS score FROM scored_comments) WHERE video_id <> '' GROUP BY video_id"""

SENTIMENT_EXTREMES = f"""
SELECT video_id, coalesce(min(score) FILTER (score < 1), 1) AS most_negative_score,
    coalesce(first(text ORDER BY score, line_id) FILTER (score < 1), '') AS most_negative_text,
    coalesce(max(score) FILTER (score > -1), -1) AS most_positive_score,
    coalesce(first(text ORDER BY score DESC, line_id) FILTER (score > -1), '') AS most_positive_text
FROM (SELECT video_id, line_id, {finite_or_null("compound")} AS score, {strip("text")} AS text FROM scored_comments)
WHERE video_id <> '' GROUP BY video_id"""
