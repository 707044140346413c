"""DuckDB reference queries for the final tables of the `maintenance` jobs, computed from the full input in one batch."""

from panelcast.plans.archive_sql import FORECASTS
from panelcast.plans.districts_sql import COUNTS, FEATURES, REPORTS

UPSERT_MONTHLY_PANEL = f"""
WITH {REPORTS},
loaded AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start,
        CASE WHEN year(received_at) <= 2015 THEN 1 WHEN year(received_at) <= 2020 THEN 2 ELSE 3 END AS load_no
    FROM reports
    WHERE district_id IS NOT NULL AND date IS NOT NULL
)
SELECT district_id, month_start, report_id, {COUNTS},
    min(load_no) OVER (PARTITION BY district_id, month_start) AS first_load, load_no AS last_load
FROM loaded
QUALIFY row_number() OVER (PARTITION BY district_id, month_start ORDER BY report_id DESC) = 1
"""

PUBLISH_CURRENT_FORECAST = f"""
WITH {FORECASTS}
SELECT model_type, district_id, forecast_date, run_id, prediction, count(*) OVER versions AS n_versions
FROM forecasts JOIN forecast_runs USING (run_id)
WINDOW versions AS (PARTITION BY model_type, district_id, forecast_date)
QUALIFY row_number() OVER (versions ORDER BY issued_at DESC, run_id DESC) = 1
"""

REFRESH_FEATURES_INCREMENTALLY = f"""
WITH early_reports AS (SELECT * FROM debt_reports WHERE year(received_at) < 2025),
early_counts AS (SELECT * FROM vacancy_counts WHERE year(received_at) < 2025),
initial AS (
    WITH debt_reports AS (FROM early_reports), vacancy_counts AS (FROM early_counts), {FEATURES} FROM features
),
refreshed AS (WITH {FEATURES} FROM features)
SELECT n.*,
    CASE WHEN o.split IS NULL THEN 'inserted'
        WHEN n.y IS DISTINCT FROM o.y OR n.vacancy_rate IS DISTINCT FROM o.vacancy_rate OR n.lag_3 <> o.lag_3
            OR n.lag_4 <> o.lag_4 OR n.lag_5 <> o.lag_5 OR n.year_trend <> o.year_trend THEN 'updated'
        ELSE 'unchanged' END AS change
FROM refreshed n LEFT JOIN initial o USING (district_id, month_start)
"""
