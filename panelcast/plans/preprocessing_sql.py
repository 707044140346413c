"""DuckDB reference queries for the `preprocessing` jobs."""

from panelcast.plans.districts_sql import (
    COUNTS,
    PANEL,
    RATES,
    REPORTS,
    VACANCIES,
    VACANCY_YEAR,
    parse_iso_date,
)
from panelcast.plans.ingestion_sql import EXPORTS

_HOUSING_COLUMNS = """commune_id_hist, commune_id, commune, parc_de_logements, nombre_de_logements_vacants,
    CASE WHEN NOT isnan(taux_de_logements_vacants) THEN taux_de_logements_vacants END AS taux_de_logements_vacants"""

_JOINED = f"""
processed AS (
    SELECT r.date AS date_poursuites, r.district_id, r.district AS district_poursuites,
        r.bezirk AS bezirk_poursuites, {COUNTS}, year(r.date)::INT AS year, month(r.date)::INT AS month,
        annee, v.district AS district_vacants, v.bezirk AS bezirk_vacants, {_HOUSING_COLUMNS},
        make_date(v.year, 1, 1) AS date_vacants, report_id, record_id
    FROM reports r LEFT JOIN vacancies v ON v.district_id = r.district_id AND v.year = year(r.date)
    WHERE r.date IS NOT NULL
)"""

PROCESSED = f"{REPORTS}, {VACANCIES}, {_JOINED}"

PREPROCESS_JOB = f"WITH {PROCESSED} SELECT * FROM processed"

PREPROCESS_FILES_JOB = f"""
WITH {EXPORTS},
reports AS (SELECT *, {parse_iso_date("date_text")} AS date, NULL AS report_id FROM monthly_lines),
vacancies AS (SELECT *, {VACANCY_YEAR} AS year, NULL AS record_id FROM vacancy_lines),
{_JOINED}
SELECT * EXCLUDE (report_id, record_id) FROM processed
"""

CLEAN_MONTHLY_REPORTS = f"""
WITH {REPORTS}
SELECT date, district_id, district, bezirk, {COUNTS}, year(date)::INT AS year, month(date)::INT AS month
FROM reports
WHERE date IS NOT NULL
"""

CLEAN_VACANCY_COUNTS = f"""
WITH {VACANCIES}
SELECT annee, district_id, district, bezirk, {_HOUSING_COLUMNS}, make_date(year, 1, 1) AS date, year
FROM vacancies
WHERE district_id IS NOT NULL AND annee <> ''
"""

RECOVER_REPORT_DATES = f"""
WITH shaped AS (
    SELECT DISTINCT report_id, date_text, trim(date_text, ' ') AS t, regexp_replace(t, '[0-9]', '9', 'g') AS shape
    FROM debt_reports
),
rewritten AS (
    SELECT report_id, date_text,
        CASE WHEN shape = '9999-99-99' THEN ['yyyy-MM-dd', t]
            WHEN shape = '99.99.9999' THEN ['dd.MM.yyyy', t[7:10] || '-' || t[4:5] || '-' || t[1:2]]
            WHEN shape = '9999/99/99' THEN ['yyyy/MM/dd', replace(t, '/', '-')]
            WHEN shape = '9999-99' THEN ['yyyy-MM', t || '-01']
            WHEN shape = '9999-99-99 99:99:99' AND t[12:13] < '24' AND t[15:16] < '60' AND t[18:19] < '60'
                THEN ['yyyy-MM-dd HH:mm:ss', t[1:10]] END AS found
    FROM shaped
)
SELECT report_id, date_text, {parse_iso_date("found[2]")} AS date,
    CASE WHEN date IS NOT NULL THEN found[1] END AS date_form,
    date IS NOT NULL AND ({parse_iso_date("date_text")}) IS NULL AS is_recovered
FROM rewritten
"""

SOURCE_QUALITY_AUDIT = f"""
WITH {REPORTS}, {VACANCIES},
raw AS (
    SELECT 'debt_reports' AS table_name, report_id AS id, year(date) * 100 + month(date) AS period,
        district_id, 0 AS commune_id
    FROM reports
    UNION ALL
    SELECT 'vacancy_counts', record_id, year, district_id, commune_id FROM vacancies
),
judged AS (
    SELECT table_name,
        CASE WHEN row_number() OVER (PARTITION BY table_name, id) > 1 THEN 'repeat'
            WHEN period IS NULL THEN 'bad_period'
            WHEN district_id IS NULL OR commune_id IS NULL THEN 'no_key'
            WHEN id < max(id) OVER (PARTITION BY table_name, period, district_id, commune_id) THEN 'superseded'
            ELSE 'used' END AS verdict,
        count(*) OVER (PARTITION BY table_name) AS n_all
    FROM raw
)
SELECT table_name, verdict, count(*) AS n_rows, 100 * count(*) / max(n_all) AS pct
FROM judged
GROUP BY table_name, verdict
"""

DISTRICT_VACANCY_RATES = f"WITH {RATES} SELECT * FROM rates"

VACANCY_RATE_AS_OF = f"""
WITH {PANEL}, {RATES}
SELECT p.district_id, month_start, y, max(r.year) AS rate_year, arg_max(vacancy_rate, r.year) AS vacancy_rate
FROM panel p
LEFT JOIN rates r ON r.district_id = p.district_id AND r.year <= year(month_start) AND vacancy_rate IS NOT NULL
GROUP BY p.district_id, month_start, y
"""

INTERPOLATE_MISSING_MONTHS = f"""
WITH {PANEL},
known AS (SELECT district_id, month_start, y::DOUBLE AS y FROM panel WHERE y IS NOT NULL),
months AS (
    SELECT district_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS day
    FROM known
    GROUP BY district_id
)
SELECT m.district_id, day AS month_start,
    a.y + (b.y - a.y) * date_diff('month', a.month_start, day)
        / greatest(date_diff('month', a.month_start, b.month_start), 1) AS y_filled,
    a.month_start <> day AS is_interpolated
FROM months m
ASOF JOIN known a ON a.district_id = m.district_id AND day >= a.month_start
ASOF JOIN known b ON b.district_id = m.district_id AND day <= b.month_start
"""

JOIN_FANOUT_AUDIT = f"""
WITH {REPORTS}, {VACANCIES},
r AS (SELECT district_id, year(date)::INT AS year, count(*) AS n FROM reports GROUP BY ALL),
v AS (SELECT district_id, year, count(*) AS n FROM vacancies GROUP BY ALL)
SELECT district_id, year, coalesce(r.n, 0) AS n_reports, coalesce(v.n, 0) AS n_vacancy_rows,
    n_reports * greatest(n_vacancy_rows, 1) AS n_matched_rows,
    CASE WHEN r.n IS NULL THEN 'vacancy_only' WHEN v.n IS NULL THEN 'reports_only'
        WHEN v.n = 1 THEN 'single' ELSE 'fan_out' END AS relation
FROM r FULL JOIN v USING (district_id, year)
WHERE district_id IS NOT NULL AND year IS NOT NULL
"""
