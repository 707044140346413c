"""DuckDB reference queries for the `exports` jobs."""

from panelcast.plans.districts_sql import REPORTS

STAGE_CSV_ROUND_TRIP = """
SELECT * REPLACE (
    nullif(date_text, '') AS date_text, nullif(district, '') AS district, nullif(bezirk, '') AS bezirk,
    nullif(remarque, '') AS remarque
)
FROM debt_reports
"""

EXPORT_FORECAST_FILES = """
SELECT DISTINCT run_id, district_id, forecast_date AS date, year(forecast_date)::INT AS year,
    month(forecast_date)::INT AS month, CASE WHEN isfinite(prediction) THEN prediction END AS prediction
FROM issued_forecasts
"""

EXPORT_SORTED_REPORTS = f"""
WITH {REPORTS},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY district_id NULLS LAST, date NULLS LAST, report_id) - 1 AS row_no
    FROM reports
)
SELECT row_no,
    CASE WHEN district_id IS NOT NULL THEN row_no - min(row_no) OVER (PARTITION BY district_id) END AS series_no,
    district_id, date, report_id, requisitions_de_vente
FROM numbered
"""
