"""DuckDB SQL equivalents of the feature selection jobs that do not require matrix algebra."""

from thumbcast.columns import ALL_FEATURES, NUMERIC_COLUMNS
from thumbcast.plans.common_sql import finite_or_null, stacked


def _pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


CORRELATION_MATRIX = f"""
WITH cells AS ({stacked(NUMERIC_COLUMNS, keep="row_no")})
SELECT column_a, column_b, count(x) AS n, {_pearson("x", "y")} AS r
FROM (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (row_no))
GROUP BY column_a, column_b"""


def _log_is_close(raw_col: str, log_col: str) -> str:
    return f"bool_and(if({raw_col} > -1, abs(ln(1 + {raw_col}) - {log_col}) <= 1e-6 + 1e-6 * abs({log_col}), false))"


DETECT_LEAKAGE = f"""
SELECT column_name, {_pearson("x", "y")} AS r,
    CASE WHEN bool_and(x = y) THEN 'equal' WHEN {_log_is_close("x", "y")} THEN 'target_is_log'
        WHEN {_log_is_close("y", "x")} THEN 'column_is_log' WHEN abs(r) >= 0.995 THEN 'correlated' END AS reason,
    reason IS NOT NULL AS dropped
FROM (
    SELECT column_name, coalesce(value, 0) AS x, coalesce({finite_or_null("log_dislikes")}, 0) AS y
    FROM ({stacked(("dislikes", *ALL_FEATURES), keep="log_dislikes")}))
GROUP BY column_name"""

SELECT_K_BEST = f"""
WITH labelled AS (SELECT * FROM training_videos WHERE isfinite(log_dislikes)),
candidates AS (
    SELECT column_name AS feature, coalesce(value, median(value) OVER (PARTITION BY column_name)) AS x,
        log_dislikes AS y
    FROM ({stacked(ALL_FEATURES, "labelled", "log_dislikes")})
    UNION ALL
    SELECT 'genre=' || coalesce(level::VARCHAR, 'missing'), (genre_id IS NOT DISTINCT FROM level)::INT, log_dislikes
    FROM (SELECT genre_id, log_dislikes, unnest((SELECT list(DISTINCT genre_id) FROM labelled)) AS level FROM labelled)
),
scores AS (
    SELECT feature, pow({_pearson("x", "y")}, 2) AS r2,
        CASE WHEN count(*) > 2 THEN r2 / (1 - r2) * (count(*) - 2) END AS f_score
    FROM candidates GROUP BY feature
)
SELECT feature, f_score, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS f_rank,
    f_rank <= 20 AS selected
FROM scores"""
