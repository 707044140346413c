"""DuckDB reference queries for the `features` jobs."""

from panelcast.plans.districts_sql import (
    FEATURES,
    PANEL,
    cyclical_month_features,
    split_label,
)
from panelcast.plans.preprocessing_sql import PROCESSED

_COMMUNE_WINDOW = "series AS (PARTITION BY district_id ORDER BY date_poursuites, report_id, record_id)"
_TEXT_COLUMNS = (
    "district_poursuites",
    "bezirk_poursuites",
    "district_vacants",
    "bezirk_vacants",
    "commune",
)

PANEL_FEATURE_JOB = f"WITH {FEATURES} SELECT * FROM features"

FEATURE_JOB = f"""
WITH {PROCESSED},
lagged AS (
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}),
        (lag(requisitions_de_vente, 3) OVER series)::DOUBLE AS requisitions_de_vente_lag_3,
        (lag(requisitions_de_vente, 4) OVER series)::DOUBLE AS requisitions_de_vente_lag_4,
        (lag(requisitions_de_vente, 5) OVER series)::DOUBLE AS requisitions_de_vente_lag_5,
        {cyclical_month_features("date_poursuites")},
        year - min(year) OVER () AS year_trend,
        date_trunc('quarter', date_poursuites)::DATE AS quarter
    FROM processed
    WINDOW {_COMMUNE_WINDOW}
)
SELECT * FROM lagged WHERE district_id IS NOT NULL AND COLUMNS('_lag_') IS NOT NULL
"""

LAG_LEAKAGE_AUDIT = f"""
WITH {PROCESSED},
earlier AS (
    SELECT district_id, date_poursuites, [
        lag(date_poursuites, 3) OVER series, lag(date_poursuites, 4) OVER series, lag(date_poursuites, 5) OVER series
    ] AS dates
    FROM processed
    WHERE district_id IS NOT NULL
    WINDOW {_COMMUNE_WINDOW}
),
distances AS (
    SELECT district_id, unnest([3, 4, 5]) AS lag, date_diff('month', unnest(dates), date_poursuites) AS distance
    FROM earlier
)
SELECT district_id, lag, count(*) AS n_rows, count(*) FILTER (distance IS NULL) AS n_none,
    count(*) FILTER (distance = 0) AS n_same_month, count(*) FILTER (distance = lag) AS n_intended,
    count(*) FILTER (distance NOT IN (0, lag)) AS n_other, 100 * n_same_month / n_rows AS leak_pct
FROM distances
GROUP BY district_id, lag
"""

CALENDAR_LAG_FEATURES = f"""
WITH {PANEL},
pairs AS (
    SELECT p.district_id, p.month_start, p.y, e.y::DOUBLE AS earlier_y,
        date_diff('month', e.month_start, p.month_start) AS distance
    FROM panel p JOIN panel e USING (district_id)
)
SELECT district_id, month_start, y,
    max(earlier_y) FILTER (distance = 3) AS lag_3, max(earlier_y) FILTER (distance = 4) AS lag_4,
    max(earlier_y) FILTER (distance = 5) AS lag_5, max(earlier_y) FILTER (distance = 6) AS lag_6,
    CASE WHEN month(month_start) IN (12, 1, 2) THEN 'winter' WHEN month(month_start) <= 5 THEN 'spring'
        WHEN month(month_start) <= 8 THEN 'summer' ELSE 'autumn' END AS season
FROM pairs
WHERE distance BETWEEN 0 AND 6
GROUP BY district_id, month_start, y
"""

ROLLING_FEATURES = f"""
WITH {PANEL}
SELECT p.district_id, p.month_start,
    avg(e.y) FILTER (date_diff('month', e.month_start, p.month_start) <= 3) AS rolling_mean_3,
    avg(e.y) AS rolling_mean_12, stddev_samp(e.y) AS rolling_std_12, count(e.y) AS rolling_n_12
FROM panel p
LEFT JOIN panel e
    ON e.district_id = p.district_id AND date_diff('month', e.month_start, p.month_start) BETWEEN 1 AND 12
GROUP BY p.district_id, p.month_start
"""

SPLIT_MATRICES = f"""
WITH {FEATURES}
SELECT district_id, month_start, split,
    [coalesce(vacancy_rate, 0), lag_3, lag_4, lag_5, month_sin, month_cos, year_trend] AS features, y
FROM features
"""

SPLIT_SUMMARY = f"""
WITH {FEATURES}
SELECT split, count(*) AS n_rows, count(y) AS n_labelled, count(*) - count(vacancy_rate) AS n_without_rate,
    count(DISTINCT district_id) AS n_districts, min(month_start) AS first_month, max(month_start) AS last_month,
    avg(y) AS mean_y
FROM features
GROUP BY split
"""

ORDER_PANEL_FEATURES = f"""
WITH counts AS (
    SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS month_start, count(*) AS n
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT o_custkey,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counts
    GROUP BY o_custkey
),
panel AS (
    SELECT o_custkey, month_start, coalesce(n, 0) AS y FROM months LEFT JOIN counts USING (o_custkey, month_start)
)
SELECT *, (lag(y, 3) OVER series)::DOUBLE AS lag_3, (lag(y, 4) OVER series)::DOUBLE AS lag_4,
    (lag(y, 5) OVER series)::DOUBLE AS lag_5, {cyclical_month_features("month_start")},
    (year(month_start) - min(year(month_start)) OVER ())::INT AS year_trend,
    {split_label("month_start", 1999, 2000)} AS split
FROM panel
WINDOW series AS (PARTITION BY o_custkey ORDER BY month_start)
QUALIFY row_number() OVER series > 5
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT if(split = 'train', NULL, year(month_start))::INT AS year,
        unnest(['y', 'vacancy_rate', 'lag_3', 'lag_4', 'lag_5', 'year_trend']) AS column_name,
        unnest([y, vacancy_rate, lag_3, lag_4, lag_5, year_trend]::DOUBLE[]) AS value
    FROM ({PANEL_FEATURE_JOB})
), training AS (
    SELECT column_name, count(value) AS n_train, avg(value) AS train_mean, min(value) AS low, max(value) AS high
    FROM cells WHERE year IS NULL GROUP BY ALL
), years AS (
    SELECT year, column_name, count(value) AS n, count(*) - count(value) AS n_null,
        coalesce(any_value(n_train), 0) AS n_train, avg(value) AS year_mean, any_value(train_mean) AS train_mean,
        avg((value < low OR value > high)::INT) AS share_outside
    FROM cells LEFT JOIN training USING (column_name) WHERE year IS NOT NULL GROUP BY year, column_name
), gaps AS (
    SELECT years.year, column_name,
        abs(count(cells.year) OVER so_far / n - (count(*) OVER so_far - count(cells.year) OVER so_far) / n_train) AS gap
    FROM years JOIN cells USING (column_name)
    WHERE value IS NOT NULL AND coalesce(cells.year, years.year) = years.year AND n > 0 AND n_train > 0
    WINDOW so_far AS (PARTITION BY years.year, column_name ORDER BY value)
)
SELECT year, column_name, n, n_null, n_train, year_mean, train_mean, ks_distance, share_outside
FROM years LEFT JOIN (SELECT year, column_name, max(gap) AS ks_distance FROM gaps GROUP BY ALL)
    USING (year, column_name)
"""
