"""Shared DuckDB common table expressions for the cleaned sources, the panel and its features."""

COUNTS = """requisitions_de_poursuite, requisitions_de_continuer_la_poursuite, requisitions_de_vente,
    actes_de_defaut_de_biens"""


def parse_iso_date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'
        THEN TRY_CAST({text} AS DATE) END"""


def split_label(date: str, validation_from: int = 2016, test_from: int = 2021) -> str:
    return f"""CASE WHEN year({date}) >= {test_from} THEN 'test'
        WHEN year({date}) >= {validation_from} THEN 'validation' ELSE 'train' END"""


def cyclical_month_features(date: str) -> str:
    return f"sin(2 * pi() * month({date}) / 12) AS month_sin, cos(2 * pi() * month({date}) / 12) AS month_cos"


VACANCY_YEAR = r"CASE WHEN regexp_full_match(annee, '[1-9][0-9]{3}(\.0)?') THEN TRY_CAST(left(annee, 4) AS INT) END"

# Aggregate expressions for error metrics. The input must have `y` and `prediction` columns.
ERROR_METRICS = """count(*) AS n, avg(abs(y - prediction)) AS mae, sqrt(avg((y - prediction) ** 2)) AS rmse,
    100 * avg(abs(y - prediction) / greatest(y, 1)) AS mape"""
R2 = """CASE WHEN count(*) < 2 THEN NULL
    WHEN min(y) = max(y) THEN bool_and(y = prediction)::INT::DOUBLE
    ELSE 1 - avg((y - prediction) ** 2) / var_pop(y) END AS r2"""

REPORTS = (
    f"reports AS (SELECT *, {parse_iso_date('date_text')} AS date FROM debt_reports)"
)

VACANCIES = f"vacancies AS (SELECT *, {VACANCY_YEAR} AS year FROM vacancy_counts)"

PANEL = f"""{REPORTS},
panel AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start, requisitions_de_vente AS y
    FROM reports
    WHERE district_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district_id, month_start ORDER BY report_id DESC) = 1
)"""

RATES = f"""{VACANCIES},
communes AS (
    SELECT *, parc_de_logements IS NOT NULL AND nombre_de_logements_vacants IS NOT NULL AS is_complete
    FROM vacancies
    WHERE district_id IS NOT NULL AND commune_id IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district_id, commune_id, year ORDER BY record_id DESC) = 1
),
rates AS (
    SELECT district_id, year, count(*) AS n_communes,
        (sum(parc_de_logements) FILTER (is_complete))::BIGINT AS stock,
        (sum(nombre_de_logements_vacants) FILTER (is_complete))::BIGINT AS vacant,
        100 * vacant::DOUBLE / nullif(stock, 0) AS vacancy_rate
    FROM communes
    GROUP BY district_id, year
)"""

FEATURES = f"""{PANEL},
{RATES},
lagged AS (
    SELECT p.district_id, month_start, y, vacancy_rate,
        (lag(y, 3) OVER series)::DOUBLE AS lag_3,
        (lag(y, 4) OVER series)::DOUBLE AS lag_4,
        (lag(y, 5) OVER series)::DOUBLE AS lag_5,
        {cyclical_month_features("month_start")},
        (year(month_start) - min(year(month_start)) OVER ())::INT AS year_trend,
        date_trunc('quarter', month_start)::DATE AS quarter,
        {split_label("month_start")} AS split
    FROM panel p LEFT JOIN rates r ON r.district_id = p.district_id AND r.year = year(month_start)
    WINDOW series AS (PARTITION BY p.district_id ORDER BY month_start)
),
features AS (SELECT * FROM lagged WHERE lag_3 IS NOT NULL AND lag_4 IS NOT NULL AND lag_5 IS NOT NULL)"""
