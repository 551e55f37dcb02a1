"""DuckDB SQL equivalents of the profiling jobs."""

from thumbcast.columns import ALL_FEATURES, COUNTERS, NUMERIC_COLUMNS
from thumbcast.plans.common_sql import HAS_VOTES, format_each, histogram, stacked

CHECK_TRAINING_TABLE = f"""
SELECT column_name, true AS present, count(*) - count(value) AS missing_rows,
    100 * missing_rows / count(*) AS missing_pct,
    count(value) AS value_count, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std,
    min(value) AS minimum, max(value) AS maximum
FROM ({stacked(NUMERIC_COLUMNS)}) GROUP BY column_name
UNION ALL BY NAME SELECT 'desc_lang' AS column_name, false AS present"""

FEATURE_OUTLIERS = f"""
WITH present AS (SELECT * FROM ({stacked(NUMERIC_COLUMNS)}) WHERE value IS NOT NULL),
quartiles AS (
    SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM present GROUP BY column_name
)
SELECT *, 100 * outliers / n AS outlier_pct
FROM (
    SELECT quartiles.*, count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
    FROM present JOIN quartiles USING (column_name) GROUP BY ALL)"""

ANALYZE_TARGET = f"""
WITH shapes AS (
    SELECT column_name AS target, n, avg(value) AS mean, median, stddev_samp(value) AS std, std / mean AS variation,
        skewness(value) * (n - 2) / sqrt(n * (n - 1)) AS skewness, kurtosis_pop(value) AS kurtosis,
        skewness(value) AS skewness_corrected, kurtosis(value) AS kurtosis_corrected, outliers, outlier_pct
    FROM ({stacked(("dislikes", "log_dislikes"))}) JOIN ({FEATURE_OUTLIERS}) USING (column_name)
    GROUP BY column_name, n, median, outliers, outlier_pct
),
plain AS (SELECT * FROM shapes WHERE target = 'dislikes'),
logged AS (SELECT * FROM shapes WHERE target = 'log_dislikes')
SELECT *,
    target = if((SELECT abs(skewness) FROM logged) < (SELECT abs(skewness) FROM plain), 'log_dislikes', 'dislikes')
        AS recommended,
    coalesce((SELECT skewness_corrected < 1 FROM logged) AND (SELECT skewness_corrected > 5 FROM plain), false)
        AS strong_case
FROM shapes"""

_TABLE_COLUMNS = {
    "training_videos": ("video_id", "channel_id", "published_at", *NUMERIC_COLUMNS),
    "videos": (
        "video_id",
        "title",
        "channel_id",
        "channel_title",
        "published_at",
        *COUNTERS,
        "description",
    ),
}
_LEVELS = " UNION ALL ".join(
    format_each(
        f"""SELECT '{table}' AS table_name, '{{0}}' AS column_name, count(DISTINCT [{{0}}]) AS levels,
            typeof(any_value({{0}})) AS type FROM {table}""",
        columns,
        " UNION ALL ",
    )
    for table, columns in _TABLE_COLUMNS.items()
)

INFER_COLUMN_ROLES = f"""
SELECT table_name, column_name, levels,
    CASE WHEN column_name IN ('dislikes', 'log_dislikes') THEN 'target' WHEN column_name = 'genre_id' THEN 'both'
        WHEN type <> 'VARCHAR' THEN 'numeric' WHEN column_name IN ('title', 'description') THEN 'dropped'
        WHEN levels <= 50 THEN 'categorical' ELSE 'dropped' END AS role
FROM ({_LEVELS})"""

FEATURE_PERCENTILES = f"""
SELECT column_name, unnest([0, 25, 50, 75, 90, 95, 99, 100]) AS p,
    unnest(quantile_cont(value, [0, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1])) AS value
FROM ({stacked(NUMERIC_COLUMNS)}) GROUP BY column_name"""

DISLIKE_SIZE_BUCKETS = """
WITH buckets (scheme, bucket, low, high) AS (
    VALUES ('left', 1, -1e99, 100), ('left', 2, 100, 500), ('left', 3, 500, 2500), ('left', 4, 2500, 10000),
        ('left', 5, 10000, 1e99), ('right', 1, 0, 100), ('right', 2, 100, 500), ('right', 3, 500, 1000),
        ('right', 4, 1000, 5000), ('right', 5, 5000, 10000), ('right', 6, 10000, 1e99)
)
SELECT scheme, bucket, count(dislikes) AS video_count,
    100 * count(dislikes) / (SELECT nullif(count(dislikes), 0) FROM training_videos) AS share_pct
FROM buckets LEFT JOIN training_videos
    ON if(scheme = 'left', dislikes >= low AND dislikes < high, dislikes > low AND dislikes <= high)
GROUP BY scheme, bucket"""

FEATURE_HISTOGRAMS = histogram(
    f"""
SELECT column_name AS feature, unnest(['raw', 'log']) AS scale,
    unnest([value, CASE WHEN coalesce(value, 0) > -1 THEN ln(1 + coalesce(value, 0)) END]) AS value
FROM ({stacked(ALL_FEATURES)})""",
    "feature, scale",
)

_PERCENTAGES = f"""
SELECT unnest(['percentage', 'log_percentage']) AS measure, unnest([share, ln(1 + share)]) AS value
FROM (SELECT 100 * dislikes::DOUBLE / (likes::DOUBLE + dislikes) AS share FROM training_videos WHERE {HAS_VOTES})"""

PERCENTAGE_HISTOGRAMS = f"""
SELECT measure, bin, bin_low, bin_width, value_count AS video_count FROM ({histogram(_PERCENTAGES, "measure")})"""

PERCENTAGE_DENSITY = f"""
WITH measured AS ({_PERCENTAGES}),
curves AS (
    SELECT measure, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
        unnest(range(200))::INT AS grid_point
    FROM measured GROUP BY measure HAVING lo < hi
),
grid AS (SELECT measure, grid_point, lo + grid_point * (hi - lo) / 199 AS x, bandwidth FROM curves)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (
    SELECT grid.*, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN measured USING (measure) GROUP BY ALL)"""
