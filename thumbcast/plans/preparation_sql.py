"""DuckDB SQL equivalents of the data preparation jobs."""

from thumbcast.columns import (
    ALL_FEATURES,
    BASE_FEATURES,
    FEATURE_TIERS,
    NUMERIC_COLUMNS,
)
from thumbcast.plans.common_sql import (
    HAS_VOTES,
    parse_day_first_timestamp,
    format_each,
    finite_or_null,
    stacked,
)

APPROVAL_TARGETS = f"""
SELECT row_no, 100 * down / (up + down) AS percentage_dislikes, ln(1 + percentage_dislikes) AS log_percentage_dislikes,
    100 * up / (up + down) AS likes_pct, if(up = 0, 0, (5 * up - 1) // (up + down))::INT AS approval_class,
    ['Very negative', 'Negative', 'Mixed', 'Positive', 'Very positive'][approval_class + 1] AS class_name
FROM (SELECT row_no FROM training_videos) LEFT JOIN (
    SELECT row_no, likes::HUGEINT AS up, dislikes::HUGEINT AS down FROM training_videos
    WHERE {HAS_VOTES}) USING (row_no)"""

CALENDAR_FEATURES = f"""
SELECT row_no, {parse_day_first_timestamp("published_at")} AS published_ts, hour(published_ts)::INT AS publish_hour,
    (isodow(published_ts) - 1)::INT AS publish_day, month(published_ts)::INT AS publish_month
FROM training_videos"""

_CORE_FEATURES = FEATURE_TIERS["tier2_tree"]

SELECT_TRAINING_TIER = f"""
SELECT row_no, video_id, channel_id, published_at, dislikes, log_dislikes, {", ".join(_CORE_FEATURES)}
FROM training_videos"""

_TRIMMED_COLUMNS = ("dislikes", "log_dislikes", *BASE_FEATURES)

TRIM_EXTREME_DISLIKES = f"""
SELECT row_no, {", ".join(_TRIMMED_COLUMNS)} FROM training_videos
WHERE {format_each("isfinite({0}::DOUBLE)", _TRIMMED_COLUMNS, " AND ")}
QUALIFY dislikes < quantile_cont(dislikes, 0.99) OVER ()"""

_WITH_TRAIN_FLAG = "SELECT *, row_number() OVER (ORDER BY row_no) <= 3 * count(*) OVER () // 4 AS is_train FROM training_videos"
_FINITE_FEATURES = f"SELECT row_no, is_train, {format_each(finite_or_null('{0}') + ' AS {0}', ALL_FEATURES)} FROM ({_WITH_TRAIN_FLAG})"

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, {'NULL' if 'log' in name else f'median({name}) FILTER (is_train) OVER ()'}, 0) AS {name}"
    for name in ALL_FEATURES
)

IMPUTE_FEATURES = f"""
SELECT row_no, is_train, {_IMPUTED_COLUMNS}, {format_each("(given.{0} IS NULL)::INT", ALL_FEATURES, " + ")} AS filled
FROM ({_FINITE_FEATURES}) given"""

_SCALING_TEMPLATE = """({0} - avg({0}) FILTER (is_train) OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (is_train) OVER (), 0), 1) AS {0}"""

STANDARDIZE_FEATURES = f"SELECT row_no, is_train, {format_each(_SCALING_TEMPLATE, _CORE_FEATURES)} FROM ({_FINITE_FEATURES})"

ONE_HOT_FEATURES = f"""
WITH marked AS ({_WITH_TRAIN_FLAG}),
genres AS (
    SELECT genre_id AS genre, row_number() OVER (ORDER BY genre_id NULLS LAST) - 1 AS genre_position
    FROM marked WHERE is_train GROUP BY genre_id
),
channels AS (
    SELECT channel_id AS channel,
        (SELECT count(*) FROM genres) + row_number() OVER (ORDER BY channel_id NULLS LAST) - 1 AS channel_position
    FROM marked WHERE is_train GROUP BY channel_id
)
SELECT row_no, is_train, genre_position, channel_position,
    (SELECT count(*) FROM genres) + (SELECT count(*) FROM channels) AS width
FROM marked LEFT JOIN genres ON genre IS NOT DISTINCT FROM genre_id
    LEFT JOIN channels ON channel IS NOT DISTINCT FROM channel_id"""


def _split_label(train_end: str, validation_end: str) -> str:
    return f"if(time_rank <= {train_end}, 'train', if(time_rank <= {validation_end}, 'validation', 'test'))"


SPLIT_CHRONOLOGICAL = f"""
SELECT row_no, time_rank, {_split_label("75 * n // 100", "75 * n // 100 + n // 10")} AS split_sized,
    {_split_label("75 * n // 100", "85 * n // 100")} AS split_cumulative,
        {_split_label("m - ceil(1764 * m / 10000)", "m")} AS split_tail
FROM (
    SELECT row_no, row_number() OVER (ORDER BY {parse_day_first_timestamp("published_at")} NULLS LAST, row_no) AS time_rank,
        count(*) OVER () AS n, n - ceil(15 * n / 100) AS m
    FROM training_videos)"""

MISSING_VALUES_BY_SPLIT = f"""
WITH divided AS MATERIALIZED (SELECT * FROM training_videos JOIN ({SPLIT_CHRONOLOGICAL}) USING (row_no))
SELECT split_sized AS split, column_name, count(*) - count(value) AS missing_rows, count(*) AS total_rows,
    100 * missing_rows / total_rows AS missing_pct
FROM ({stacked(NUMERIC_COLUMNS, "divided", "split_sized")}) GROUP BY split_sized, column_name"""

BUILD_CHANNEL_FEATURES = f"""
WITH timed AS (SELECT *, {parse_day_first_timestamp("published_at")} AS published FROM training_videos)
SELECT own.row_no, own.video_id, own.channel_id, count(past.row_no) AS channel_videos,
    avg(past.dislikes) AS channel_avg_dislikes, avg(ln(1 + past.dislikes::DOUBLE)) AS channel_avg_log_dislikes,
    sum(past.likes::DOUBLE) FILTER (past.likes >= 0)
        / nullif(sum(past.likes::DOUBLE + past.dislikes) FILTER (past.likes >= 0), 0) AS channel_reputation
FROM timed AS own LEFT JOIN (SELECT * FROM timed WHERE channel_id != '' AND dislikes >= 0) AS past
    ON own.channel_id = past.channel_id AND past.published < own.published
GROUP BY ALL"""
