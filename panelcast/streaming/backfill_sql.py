"""DuckDB reference queries that compute the expected output of the `backfill` jobs in a single batch."""

from panelcast.plans.archive_sql import OUTCOMES
from panelcast.plans.districts_sql import (
    COUNTS,
    PANEL,
    RATES,
    REPORTS,
    parse_iso_date,
    split_label,
)
from panelcast.plans.ingestion_sql import EXPORTS

STREAM_MONTHLY_FILES = f"""
WITH {EXPORTS}
SELECT file_id, line_no, {parse_iso_date("date_text")} AS date, district_id, district, bezirk, {COUNTS},
    year(date)::INT AS year, month(date)::INT AS month
FROM monthly_lines
WHERE date IS NOT NULL
"""

STREAM_REPORTS_WITH_VACANCY = f"""
WITH {REPORTS}, {RATES}
SELECT DISTINCT report_id, p.district_id, date, requisitions_de_vente AS y, vacancy_rate,
    {split_label("date")} AS split
FROM reports p LEFT JOIN rates r ON r.district_id = p.district_id AND r.year = year(date)
WHERE date IS NOT NULL
"""

STREAM_YEARLY_TOTALS = f"""
WITH {PANEL}
SELECT district_id, year(month_start)::INT AS year, count(*) AS n_months, coalesce(sum(y), 0)::BIGINT AS total_y
FROM panel
GROUP BY ALL
"""

STREAM_LAG_BUFFERS = f"""
WITH {PANEL}
SELECT district_id, list_concat([0, 0, 0, 0], list(coalesce(y, 0)::DOUBLE ORDER BY month_start))[-5:] AS last_values,
    max(month_start) AS last_month, arg_max(report_id, month_start) AS last_report_id
FROM panel
GROUP BY district_id
"""

STREAM_FORECAST_ERRORS = f"""
WITH {OUTCOMES}
SELECT run_id, month_start, count(*) AS n, avg(y - prediction) AS bias, avg(abs(y - prediction)) AS mae
FROM outcomes
GROUP BY run_id, month_start
"""
