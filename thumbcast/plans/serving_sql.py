"""DuckDB SQL queries for serving features, comments with extreme sentiment and feature drift."""

from thumbcast.columns import ALL_FEATURES, PUBLIC_COUNTERS, SENTIMENT_SCORES
from thumbcast.plans.collection_sql import (
    LATEST_COMMENT_SCORES,
    LATEST_METADATA,
    LOOSE_KEY,
    PARSE_STATISTICS,
    UPLOAD_MICROSECONDS,
)
from thumbcast.plans.common_sql import parse_decimal, format_each, stacked, strip

SERVING_FEATURES = f"""
WITH requests AS (SELECT DISTINCT request_id, requested_at, {LOOSE_KEY} AS video_id FROM score_requests),
moods AS (
    SELECT video_id, count(*) AS sampled, {format_each("avg({0}) AS avg_{0}", SENTIMENT_SCORES)}
    FROM ({LATEST_COMMENT_SCORES}) GROUP BY video_id
),
joined AS (
    SELECT * REPLACE (
            coalesce(TRY_CAST(trunc({parse_decimal("duration")}) AS BIGINT), 0) AS duration,
            coalesce(genre_id, -1) AS genre_id),
        coalesce((epoch_us(requested_at) - {UPLOAD_MICROSECONDS}) // 86400000000, 0) AS age,
        view_count / nullif(likes::DOUBLE + 1, 0) AS view_like_ratio,
        coalesce(sampled, 0) AS comment_sample_size, (sampled IS NULL)::INT AS no_comments
    FROM requests JOIN ({PARSE_STATISTICS}) USING (request_id) JOIN ({LATEST_METADATA}) USING (video_id)
        LEFT JOIN genre_codes USING (genre) LEFT JOIN moods USING (video_id)
)
SELECT request_id, video_id, {", ".join(ALL_FEATURES)}
FROM (
    SELECT *,
        {format_each("CASE WHEN {0} > -1 THEN ln(1 + {0}::DOUBLE) END AS log_{0}", (*PUBLIC_COUNTERS, "view_like_ratio"))}
    FROM joined)"""

EXTREME_COMMENTS = f"""
SELECT video_id, first({strip("text")} ORDER BY round(compound, 12), comment_index) AS most_negative_text,
    first({strip("text")} ORDER BY round(compound, 12) DESC, comment_index) AS most_positive_text
FROM ({LATEST_COMMENT_SCORES}) GROUP BY video_id"""

MONITOR_FEATURE_DRIFT = f"""
WITH served AS MATERIALIZED ({SERVING_FEATURES}),
sides AS (
    {stacked(ALL_FEATURES, keep="true AS trained")} UNION ALL {stacked(ALL_FEATURES, "served", "false AS trained")}
),
totals AS (
    SELECT column_name AS feature, count(value) FILTER (trained) AS training_values,
        count(value) FILTER (NOT trained) AS served_values,
        100 * avg((value IS NULL)::INT) FILTER (trained) AS training_missing_pct,
        100 * avg((value IS NULL)::INT) FILTER (NOT trained) AS served_missing_pct,
        avg(value) FILTER (trained) AS training_mean, avg(value) FILTER (NOT trained) AS served_mean
    FROM sides GROUP BY feature
),
steps AS (
    SELECT feature, round(value, 8) AS x,
        count_if(trained) / nullif(max(training_values), 0)
            - count_if(NOT trained) / nullif(max(served_values), 0) AS step
    FROM sides JOIN totals ON feature = column_name WHERE value IS NOT NULL GROUP BY feature, x
),
distances AS (
    SELECT feature, if(feature = 'genre_id', sum(abs(step)) / 2, max(abs(gap))) AS distance
    FROM (SELECT *, sum(step) OVER (PARTITION BY feature ORDER BY x) AS gap FROM steps) GROUP BY feature
)
SELECT *, coalesce(distance - 0.1 > 1e-9, false) AS drifted FROM totals LEFT JOIN distances USING (feature)"""
