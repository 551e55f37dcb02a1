"""DuckDB SQL equivalents of the evaluation reports."""

from thumbcast.plans.common_sql import format_each, histogram

ERRORS = """(
    SELECT *, actual_log - predicted_log AS residual_log, actual_raw - predicted_raw AS error_raw,
        abs(error_raw) AS abs_error, CASE WHEN actual_raw > 0 THEN 100 * error_raw / actual_raw END AS pct_error
    FROM past_predictions
    WHERE isfinite(actual_log) AND isfinite(predicted_log) AND isfinite(actual_raw) AND isfinite(predicted_raw))"""

_GROUP = "model_name, dataset"
_METRICS_TEMPLATE = """avg(pow(actual_{0} - predicted_{0}, 2)) AS mse_{0}, sqrt(mse_{0}) AS rmse_{0},
    avg(abs(actual_{0} - predicted_{0})) AS mae_{0},
    CASE WHEN min(actual_{0}) < max(actual_{0}) THEN 1 - mse_{0} / var_pop(actual_{0}) END AS r2_{0}"""

REGRESSION_METRICS = f"""
SELECT {_GROUP}, count(*) AS n, {format_each(_METRICS_TEMPLATE, ("log", "raw"))}, avg(abs(pct_error)) AS mape_raw
FROM {ERRORS} GROUP BY {_GROUP}"""

ANALYZE_PREDICTION_ERRORS = f"""
SELECT {_GROUP}, count(*) AS n, count(*) FILTER (actual_raw <= 0) AS zero_actuals, avg(abs_error) AS abs_mean,
    min(abs_error) AS abs_min, median(abs_error) AS abs_median,
    {format_each("quantile_cont(abs_error, 0.{0}) AS abs_p{0}", ("75", "90", "95"))}, max(abs_error) AS abs_max,
    avg(abs(pct_error)) AS pct_mean, median(abs(pct_error)) AS pct_median, avg(error_raw) AS error_mean,
    median(error_raw) AS error_median, stddev_samp(error_raw) AS error_std,
    CASE WHEN n > 3 AND error_std > 0 THEN skewness(error_raw) END AS error_skewness,
    CASE WHEN n > 3 AND error_std > 0 THEN kurtosis(error_raw) END AS error_kurtosis
FROM {ERRORS} GROUP BY {_GROUP}"""

OVERFIT_REPORT = f"""
WITH sides AS (
    SELECT {_GROUP}, r2_log, unnest(['r2_log', 'r2_raw', 'mae_raw', 'rmse_raw', 'mape_raw']) AS metric,
        unnest([r2_log, r2_raw, mae_raw, rmse_raw, mape_raw]) AS value
    FROM ({REGRESSION_METRICS})
)
SELECT model_name, metric, t.value AS train_value, v.value AS validation_value, t.value - v.value AS difference,
    100 * difference / nullif(t.value, 0) AS difference_pct,
    CASE WHEN t.r2_log - v.r2_log < 0.05 THEN 'minimal' WHEN t.r2_log - v.r2_log < 0.10 THEN 'slight'
        WHEN t.r2_log - v.r2_log IS NOT NULL THEN 'significant' END AS verdict
FROM sides t JOIN sides v USING (model_name, metric) WHERE t.dataset = 'train' AND v.dataset = 'validation'"""

ACCURACY_WITHIN = f"""
SELECT {_GROUP}, series, step::INT AS step, threshold, count(*) FILTER (abs_error <= threshold) AS within_count,
    100 * within_count / count(*) AS within_pct
FROM (
    SELECT {_GROUP}, abs_error, 'list' AS series, unnest(range(7)) AS step,
        unnest([100, 250, 500, 1000, 2500, 5000, 10000])::DOUBLE AS threshold
    FROM {ERRORS}
    UNION ALL SELECT {_GROUP}, abs_error, 'curve', unnest(range(100)), 10000 * unnest(range(100)) / 99 FROM {ERRORS})
GROUP BY {_GROUP}, series, step, threshold"""

METRICS_BY_SIZE = f"""
SELECT {_GROUP},
    CASE WHEN actual_raw < 100 THEN 'tiny' WHEN actual_raw < 500 THEN 'small' WHEN actual_raw < 2500 THEN 'medium'
        WHEN actual_raw < 10000 THEN 'large' ELSE 'huge' END AS size_class,
    count(*) AS n, avg(abs_error) AS abs_mean, median(abs_error) AS abs_median, avg(abs(pct_error)) AS pct_mean,
    median(abs(pct_error)) AS pct_median,
    if(min(actual_raw) < max(actual_raw), 1 - avg(error_raw * error_raw) / var_pop(actual_raw), 0) AS r2,
    CASE WHEN min(actual_raw) < max(actual_raw) AND min(predicted_raw) < max(predicted_raw)
        THEN pow(corr(actual_raw, predicted_raw), 2) END AS squared_correlation
FROM {ERRORS} GROUP BY {_GROUP}, size_class"""

ERROR_BOX_STATS = f"""
WITH measured AS (
    SELECT {_GROUP}, len(list_filter([0, 100, 500, 1000, 5000, 10000], lambda edge: edge < actual_raw))::INT AS bucket,
        unnest(['abs_error', 'pct_error']) AS measure, unnest([abs_error, least(abs(pct_error), 200)]) AS value
    FROM {ERRORS} WHERE actual_raw > 0
),
boxes AS (
    SELECT {_GROUP}, bucket, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM measured GROUP BY ALL
)
SELECT boxes.*, least(min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)), min(q1)) AS whisker_low,
    greatest(max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)), min(q3)) AS whisker_high,
    count(*) FILTER (value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxes JOIN measured USING ({_GROUP}, bucket, measure) GROUP BY ALL"""

TAIL_METRICS = f"""
SELECT {_GROUP}, if(place <= n // 10, 'low', 'high') AS tail, count(*) AS tail_rows, avg(residual_log) AS mean_residual,
    avg(abs(residual_log)) AS mae, sqrt(avg(residual_log * residual_log)) AS rmse,
    CASE WHEN min(actual_log) < max(actual_log) THEN 1 - rmse * rmse / var_pop(actual_log) END AS r2
FROM (
    SELECT *, row_number() OVER (PARTITION BY {_GROUP} ORDER BY actual_log, prediction_id) AS place,
        count(*) OVER (PARTITION BY {_GROUP}) AS n
    FROM {ERRORS})
WHERE place <= n // 10 OR place > n - n // 10 GROUP BY {_GROUP}, tail"""

CALIBRATION_LINE = f"""
SELECT {_GROUP}, count(*) AS n, {format_each(
    "CASE WHEN min(actual_raw) < max(actual_raw) THEN regr_{0}(predicted_raw, actual_raw) END AS {0}",
    ("slope", "intercept"),
)}
FROM {ERRORS} GROUP BY {_GROUP}"""

LARGEST_ERRORS = f"""
SELECT {_GROUP}, (row_number() OVER (PARTITION BY {_GROUP} ORDER BY abs_error DESC, prediction_id))::INT AS error_rank,
    prediction_id, video_id, actual_raw, predicted_raw, error_raw
FROM {ERRORS} QUALIFY error_rank <= 10"""

PREDICTION_ERROR_ECDF = f"""
SELECT prediction_id, {_GROUP}, residual_log, error_raw, abs_error, pct_error,
    100 * row_number() OVER (PARTITION BY {_GROUP} ORDER BY abs_error, prediction_id)
        / count(*) OVER (PARTITION BY {_GROUP}) AS cumulative_pct
FROM {ERRORS}"""

ROLLING_ERROR_SPREAD = f"""
SELECT prediction_id, {_GROUP}, predicted_raw, full_window,
    if(full_window, spread, avg(spread) FILTER (full_window) OVER (PARTITION BY {_GROUP})) AS error_std
FROM (
    SELECT *, count(*) OVER around = 300 AS full_window, stddev_samp(error_raw) OVER around AS spread FROM {ERRORS}
    WINDOW around AS (
        PARTITION BY {_GROUP} ORDER BY predicted_raw, prediction_id ROWS BETWEEN 150 PRECEDING AND 149 FOLLOWING))"""

_RESIDUALS = f"""
SELECT {_GROUP}, unnest(['raw', 'log']) AS scale, unnest([error_raw, residual_log]) AS value FROM {ERRORS}"""

RESIDUAL_HISTOGRAMS = histogram(_RESIDUALS, f"{_GROUP}, scale")

RESIDUAL_NORMALITY = f"""
WITH moments AS (
    SELECT {_GROUP}, scale, count(*) AS n, CASE WHEN n >= 8 AND min(value) < max(value) THEN n::DOUBLE END AS m,
        skewness(value) * (m - 2) / sqrt(m * (m - 1)) AS g, kurtosis_pop(value) + 3 AS b
    FROM ({_RESIDUALS}) GROUP BY {_GROUP}, scale
),
terms AS (
    SELECT *,
        sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 2) - 1 AS w2,
        g * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y,
        (b - 3 * (m - 1) / (m + 1)) / sqrt(24 * m * (m - 2) * (m - 3) / (pow(m + 1, 2) * (m + 3) * (m + 5))) AS x,
        6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9)) * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS root,
        6 + 8 / root * (2 / root + sqrt(1 + 4 / (root * root))) AS a
    FROM moments
),
scores AS (
    SELECT {_GROUP}, scale, n, asinh(y / sqrt(2 / (w2 - 1))) / sqrt(ln(w2) / 2) AS z_skewness,
        (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z_kurtosis
    FROM terms
)
SELECT *, pow(z_skewness, 2) + pow(z_kurtosis, 2) AS k2, if(exp(-k2 / 2) < 1e-100, 0, exp(-k2 / 2)) AS p_value,
    p_value > 0.05 AS is_normal
FROM scores"""

CONFUSION_MATRIX = f"""
SELECT {_GROUP}, (cell // 5)::INT AS actual_class, (cell % 5)::INT AS predicted_class,
    count(*) FILTER (cell = own_cell) AS video_count
FROM (
    SELECT {_GROUP}, 5 * actual_class + predicted_class AS own_cell, unnest(range(25)) AS cell FROM past_predictions
    WHERE actual_class BETWEEN 0 AND 4 AND predicted_class BETWEEN 0 AND 4)
GROUP BY {_GROUP}, cell"""

_SCORES = ("precision_score", "recall_score", "f1_score")

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT {_GROUP}, class, sum(video_count) FILTER (actual_class = class) AS actual,
        sum(video_count) FILTER (predicted_class = class) AS predicted,
        sum(video_count) FILTER (actual_class = class AND predicted_class = class) AS correct,
        sum(video_count) FILTER (actual_class = predicted_class) / sum(video_count) AS accuracy
    FROM (SELECT *, unnest(range(5)) AS class FROM ({CONFUSION_MATRIX})) GROUP BY ALL HAVING actual + predicted > 0
),
classes AS (
    SELECT {_GROUP}, class::VARCHAR AS label, if(correct = 0, 0, correct / predicted) AS precision_score,
        if(correct = 0, 0, correct / actual) AS recall_score,
        if(correct = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, actual::BIGINT AS support,
            accuracy
    FROM counts
)
SELECT * FROM classes
UNION ALL SELECT {_GROUP}, 'macro', {format_each("avg({0})", _SCORES)}, sum(support)::BIGINT, min(accuracy)
    FROM classes GROUP BY {_GROUP}
UNION ALL SELECT {_GROUP}, 'weighted', {format_each("sum({0} * support) / sum(support)", _SCORES)}, sum(support)::BIGINT,
        min(accuracy)
    FROM classes GROUP BY {_GROUP}"""

CALIBRATE_PREDICTION_INTERVALS = """
WITH residuals AS (
    SELECT *, CASE WHEN isfinite(actual_log) THEN actual_log - predicted_log END AS residual
    FROM past_predictions WHERE isfinite(predicted_log)
),
offsets AS (
    SELECT model_name, count(residual) AS n, quantile_cont(residual, 0.1) AS low, quantile_cont(residual, 0.9) AS high
    FROM residuals WHERE dataset = 'validation' GROUP BY model_name
)
SELECT *, avg(covered::INT) OVER (PARTITION BY model_name) AS coverage
FROM (
    SELECT prediction_id, model_name, video_id, predicted_log, coalesce(n, 0) AS calibration_rows,
        exp(predicted_log + low) - 1 AS lower_dislikes, exp(predicted_log + high) - 1 AS upper_dislikes,
        residual BETWEEN low - 1e-9 AND high + 1e-9 AS covered
    FROM residuals LEFT JOIN offsets USING (model_name) WHERE dataset = 'test')"""
