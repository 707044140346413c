"""DuckDB reference queries for the `exploration` jobs."""

from collections.abc import Iterable
from itertools import combinations

from panelcast.plans.districts_sql import (
    COUNTS,
    FEATURES,
    PANEL,
    RATES,
    VACANCY_YEAR,
    parse_iso_date,
)

_DISTRICT_TYPES = {"district_id": "bigint", "district": "string", "bezirk": "string"}
_COLUMN_TYPES = {
    "debt_reports": {
        "report_id": "bigint",
        "date_text": "string",
        **_DISTRICT_TYPES,
        "requisitions_de_poursuite": "bigint",
        "requisitions_de_continuer_la_poursuite": "bigint",
        "requisitions_de_vente": "bigint",
        "actes_de_defaut_de_biens": "bigint",
        "remarque": "string",
        "received_at": "timestamp",
    },
    "vacancy_counts": {
        "record_id": "bigint",
        "annee": "string",
        **_DISTRICT_TYPES,
        "commune_id_hist": "bigint",
        "commune_id": "bigint",
        "commune": "string",
        "parc_de_logements": "bigint",
        "nombre_de_logements_vacants": "bigint",
        "taux_de_logements_vacants": "double",
        "received_at": "timestamp",
    },
}
_COLUMNS = [
    (table, name, dtype)
    for table, types in _COLUMN_TYPES.items()
    for name, dtype in types.items()
]
_YEAR_EXPRESSIONS = {
    "debt_reports": f"year({parse_iso_date('date_text')})::INT",
    "vacancy_counts": VACANCY_YEAR,
}
_VARIABLES = (
    "y",
    "vacancy_rate",
    "lag_3",
    "lag_4",
    "lag_5",
    "month_sin",
    "month_cos",
    "year_trend",
)
_OBSERVED = f"{PANEL}, observed AS (SELECT * FROM panel WHERE y IS NOT NULL)"


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def _count_missing(name: str, dtype: str) -> str:
    return f"count(*) FILTER ({name} IS NULL{f' OR isnan({name})' if dtype == 'double' else ''})"


def _correlation(a: str, b: str) -> str:
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {a}) {non_null_filter} > 1 AND count(DISTINCT {b}) {non_null_filter} > 1 THEN corr({a}, {b}) END"


EXPLORATION_JOB = _union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
        {len(types)} AS n_columns, count(DISTINCT district_id) AS n_districts,
        {" + ".join(_count_missing(*column) for column in types.items())} AS n_missing_cells,
        min({_YEAR_EXPRESSIONS[table]}) AS first_year, max({_YEAR_EXPRESSIONS[table]}) AS last_year
    FROM {table} t""" for table, types in _COLUMN_TYPES.items())

PROFILE_COLUMNS = _union_all(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
        {list(_COLUMN_TYPES[table]).index(name) + 1} AS position, '{dtype}' AS data_type,
        count(*) - {_count_missing(name, dtype)} AS n_filled, {_count_missing(name, dtype)} AS n_missing
    FROM {table}""" for table, name, dtype in _COLUMNS)

PROFILE_DESCRIBE = _union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
        max(x) AS max
    FROM (SELECT {name}::DOUBLE AS x FROM {table})
    WHERE isfinite(x)"""
    for table, name, dtype in _COLUMNS
    if dtype in ("bigint", "double")
)

MISSING_VALUES_BY_YEAR = _union_all(f"""
    SELECT '{table}' AS table_name, coalesce(printf('%04d', {_YEAR_EXPRESSIONS[table]}), 'unknown') AS period,
        '{name}' AS column_name, count(*) AS n_rows, {_count_missing(name, dtype)} AS n_missing,
        100 * n_missing / n_rows AS missing_pct
    FROM {table}
    GROUP BY period""" for table, name, dtype in _COLUMNS)

DISTRICT_COVERAGE = f"""
WITH {PANEL},
steps AS (
    SELECT *, coalesce(date_diff('month', month_start, lead(month_start) OVER series) - 1, 0) AS gap
    FROM panel
    WINDOW series AS (PARTITION BY district_id ORDER BY month_start)
)
SELECT district_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*) AS n_months,
    count(*) - count(y) AS n_null_y, date_diff('month', first_month, last_month) + 1 - n_months AS n_absent,
    count(*) FILTER (gap > 0) AS n_gaps, max(gap) AS longest_gap
FROM steps
GROUP BY district_id
"""

MONTHLY_MEAN_BAND = f"""
WITH {_OBSERVED}
SELECT month_start, count(*) AS n, avg(y) AS mean_y, mean_y - 1.96 * stddev_samp(y) / sqrt(n) AS band_low,
    mean_y + 1.96 * stddev_samp(y) / sqrt(n) AS band_high
FROM observed
GROUP BY month_start
"""

DISTRICT_NAME_SERIES = f"""
WITH {_OBSERVED}
SELECT district, month_start, count(*) AS n, avg(y) AS mean_y FROM observed WHERE district IS NOT NULL GROUP BY ALL
"""

VACANCY_VS_TARGET = f"""
WITH {_OBSERVED}, {RATES},
bucketed AS (
    SELECT o.district_id, y, 200 * vacant::HUGEINT * sign(stock) AS scaled, abs(stock) AS divisor,
        ((scaled - (scaled % divisor + divisor) % divisor) // divisor)::BIGINT AS bucket
    FROM observed o JOIN rates r ON r.district_id = o.district_id AND r.year = year(month_start)
    WHERE vacancy_rate IS NOT NULL
)
SELECT bucket, bucket / 2 AS rate_from, count(*) AS n, count(DISTINCT district_id) AS n_districts,
    avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y
FROM bucketed
GROUP BY bucket
"""

HISTORY_BY_YEAR = f"""
WITH {PANEL}
SELECT year(month_start)::INT AS year, coalesce(sum(y), 0)::BIGINT AS total_y, count(y) AS n_values,
    count(DISTINCT district_id) AS n_districts
FROM panel
GROUP BY ALL
"""

SEASONAL_PROFILE = f"""
WITH {_OBSERVED},
levels AS (SELECT district_id, avg(y) AS level FROM observed GROUP BY district_id)
SELECT district_id, month(month_start)::INT AS month, count(*) AS n, avg(y) AS mean_y,
    avg(y) / nullif(max(level), 0) AS seasonal_index
FROM observed JOIN levels USING (district_id)
GROUP BY ALL
"""

DISTRICT_TRENDS = f"""
WITH {_OBSERVED},
timed AS (SELECT district_id, y, year(month_start) - 2000 + (month(month_start) - 1) / 12 AS t FROM observed)
SELECT district_id, count(*) AS n, avg(y) AS mean_y, CASE WHEN n > 1 THEN regr_slope(y, t) END AS slope_per_year,
    ({_correlation("y", "t")}) ** 2 AS r2
FROM timed
GROUP BY district_id
"""

OUTLIER_MONTHS = f"""
WITH {_OBSERVED},
quartiles AS (
    SELECT district_id, quantile_cont(y::DOUBLE, 0.25) AS q25, quantile_cont(y::DOUBLE, 0.75) AS q75
    FROM observed
    GROUP BY district_id
)
SELECT district_id, month_start, y, q25, q75, CASE WHEN y > q75 THEN 'high' ELSE 'low' END AS side
FROM observed JOIN quartiles USING (district_id)
WHERE greatest(y - q75, q25 - y) > 1.5 * (q75 - q25)
"""

LAG_CORRELATIONS = f"""
WITH {PANEL},
counts AS (
    SELECT district_id, month_start, series, x, unnest(range(1, 13))::INT AS lag
    FROM panel UNPIVOT INCLUDE NULLS (x FOR series IN ({COUNTS}))
)
SELECT c.district_id, series, lag, regr_count(y, x)::BIGINT AS n, {_correlation("y", "x")} AS correlation
FROM counts c LEFT JOIN panel p ON p.district_id = c.district_id AND p.month_start = c.month_start + to_months(lag)
GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"WITH {FEATURES}" + _union_all(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS n,
        {_correlation(a, b)} AS correlation
    FROM features
    WHERE split = 'train'""" for a, b in combinations(_VARIABLES, 2))
