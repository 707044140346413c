"""DuckDB reference queries for the `archive` jobs."""

from panelcast.plans.districts_sql import ERROR_METRICS, PANEL, R2, split_label

FORECASTS = (
    "forecasts AS (SELECT DISTINCT * FROM issued_forecasts WHERE isfinite(prediction))"
)

OUTCOMES = f"""{FORECASTS}, {PANEL},
outcomes AS (
    SELECT f.*, month_start, y, {split_label("month_start")} AS split
    FROM forecasts f JOIN panel p ON p.district_id = f.district_id AND month_start = date_trunc('month', forecast_date)
    WHERE y IS NOT NULL
)"""

_METRICS = f"""{OUTCOMES},
metrics AS (
    SELECT model_type, split, {ERROR_METRICS}, {R2}
    FROM outcomes JOIN forecast_runs USING (run_id)
    WHERE split <> 'train'
    GROUP BY model_type, split
)"""

_MODEL_TIEBREAK_ORDER = "CASE model_type WHEN 'forest' THEN 1 WHEN 'boosted' THEN 2 WHEN 'arima' THEN 3 ELSE 4 END, model_type"

FORECAST_BY_YEAR = f"""
WITH {FORECASTS}
SELECT run_id, district_id, year(forecast_date)::INT AS year, sum(prediction) AS total, count(*) AS n_months
FROM forecasts
GROUP BY ALL
"""

FORECAST_BY_QUARTER = f"""
WITH {FORECASTS}
SELECT run_id, district_id, year(forecast_date) || 'Q' || quarter(forecast_date) AS quarter,
    sum(prediction) AS total, count(*) AS n_months
FROM forecasts
GROUP BY ALL
"""

FORECAST_YEAR_TOTALS = f"""
WITH {FORECASTS},
years AS (
    SELECT run_id, year(forecast_date)::INT AS year, sum(prediction) AS total,
        count(DISTINCT district_id) AS n_districts
    FROM forecasts
    GROUP BY ALL
)
SELECT t.*, 100 * (t.total - p.total) / nullif(p.total, 0) AS yoy_pct
FROM years t LEFT JOIN years p ON p.run_id = t.run_id AND p.year = t.year - 1
"""

FORECAST_STATS = f"""
WITH {FORECASTS}
SELECT run_id, count(*) AS n, avg(prediction) AS mean, median(prediction) AS median, min(prediction) AS min,
    max(prediction) AS max, 100 * stddev_samp(prediction) / nullif(avg(prediction), 0) AS cv_pct
FROM forecasts
GROUP BY run_id
"""

FORECAST_PIVOT = f"""
WITH {FORECASTS}
SELECT run_id, district_id, start_year,
    sum(prediction) FILTER (year(forecast_date) = start_year) AS first_year_total,
    sum(prediction) FILTER (year(forecast_date) - 1 = start_year) AS second_year_total
FROM forecasts JOIN forecast_runs USING (run_id)
GROUP BY run_id, district_id, start_year
"""

DISTRICT_RANKING = f"""
WITH {FORECASTS},
means AS (SELECT run_id, district_id, avg(prediction) AS mean_prediction FROM forecasts GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_prediction DESC, district_id) AS position,
    100 * mean_prediction / nullif(sum(mean_prediction) OVER (PARTITION BY run_id), 0) AS share_pct
FROM means
"""

SAMPLE_DISTRICT_FORECASTS = f"""
WITH {FORECASTS},
chosen AS (
    SELECT run_id, unnest(list_sort(list(DISTINCT district_id))[:5]) AS district_id FROM forecasts GROUP BY run_id
)
SELECT run_id, district_id, forecast_date,
    (row_number() OVER (PARTITION BY run_id, district_id ORDER BY forecast_date))::INT AS point_no, prediction
FROM forecasts JOIN chosen USING (run_id, district_id)
"""

FORECAST_VS_HISTORY = f"""
WITH {FORECASTS}, {PANEL},
means AS (
    SELECT run_id, district_id, start_year, avg(prediction) AS forecast_mean
    FROM forecasts JOIN forecast_runs USING (run_id)
    GROUP BY ALL
)
SELECT run_id, m.district_id, forecast_mean, count(y) AS n_history, avg(y) AS history_mean,
    100 * (forecast_mean - history_mean) / nullif(history_mean, 0) AS change_pct
FROM means m LEFT JOIN panel p ON p.district_id = m.district_id AND year(month_start) + 1 = start_year
GROUP BY run_id, m.district_id, forecast_mean
"""

FORECAST_ACCURACY = f"WITH {_METRICS} SELECT * FROM metrics"

METRICS_PIVOT = f"""
WITH {_METRICS}
SELECT model_type, upper(measure) AS metric, max(score) FILTER (split = 'validation') AS validation,
    max(score) FILTER (split = 'test') AS test
FROM metrics UNPIVOT INCLUDE NULLS (score FOR measure IN (mae, rmse, mape, r2))
GROUP BY model_type, measure
"""

VAL_VS_TEST = f"""
WITH {_METRICS}
SELECT model_type, v.mae AS mae_val, t.mae AS mae_test, max(greatest(v.mae, t.mae)) OVER () AS max_mae
FROM metrics v JOIN metrics t USING (model_type)
WHERE v.split = 'validation' AND t.split = 'test'
"""

BEST_MODEL = f"""
WITH {_METRICS}
SELECT model_type, mae AS val_mae, n FROM metrics WHERE split = 'validation' ORDER BY mae, {_MODEL_TIEBREAK_ORDER} LIMIT 1
"""

BEST_MODEL_PER_DISTRICT = f"""
WITH {OUTCOMES}
SELECT district_id, model_type,
    count(*) FILTER (split = 'validation') AS n_val,
    avg(abs(y - prediction)) FILTER (split = 'validation') AS val_mae,
    count(*) FILTER (split = 'test') AS n_test,
    avg(abs(y - prediction)) FILTER (split = 'test') AS test_mae
FROM outcomes JOIN forecast_runs USING (run_id)
GROUP BY district_id, model_type
HAVING n_val > 0
QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY val_mae, {_MODEL_TIEBREAK_ORDER}) = 1
"""

ACCURACY_BY_HORIZON = f"""
WITH {OUTCOMES},
errors AS (
    SELECT model_type, (12 * (year(month_start) - start_year) + month(month_start))::INT AS horizon,
        y - prediction AS e
    FROM outcomes JOIN forecast_runs USING (run_id)
)
SELECT model_type, horizon, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    quantile_cont(e, 0.025) AS error_low, quantile_cont(e, 0.975) AS error_high
FROM errors
GROUP BY model_type, horizon
"""

LEARNING_CURVE_TABLE = """
WITH points AS (
    SELECT DISTINCT run_id, step_no, series, model_type, CASE WHEN NOT isnan(error) THEN error END AS mae
    FROM (
        SELECT run_id, step_no, unnest(['train', 'validation']) AS series, unnest([train_mae, val_mae]) AS error
        FROM training_logs
    ) JOIN forecast_runs USING (run_id)
)
SELECT *, max(step_no) OVER newest_first AS final_step, first_value(mae) OVER newest_first AS final_mae
FROM points
WINDOW newest_first AS (PARTITION BY run_id, series ORDER BY step_no DESC)
"""
