"""DuckDB reference queries for the `forecasting` jobs that do not require a trained model."""

from panelcast.plans.districts_sql import FEATURES, PANEL, cyclical_month_features

# `seeds` adds the last five target values, including the current one, to each feature row. `latest` keeps each district's latest row.
SEEDS = f"""{FEATURES},
seeds AS (
    SELECT *, year(month_start) - year_trend AS origin_year, (count(*) OVER recent)::INT AS n_observed,
        list_concat([0, 0, 0, 0], list(y::DOUBLE) OVER recent)[-5:] AS last_values
    FROM features
    WINDOW recent AS (PARTITION BY district_id ORDER BY month_start ROWS 4 PRECEDING)
),
latest AS (SELECT * FROM seeds QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY month_start DESC) = 1)"""


def recursive_forecast_cte(
    seed_table: str, origin_date: str, horizon_months: int
) -> str:
    """Build the `path` CTE, which applies the default scorer month by month and appends each prediction to `trail`."""
    return f"""
path AS (
    SELECT district_id, coalesce(vacancy_rate, 0) AS rate, origin_year, {origin_date} AS date, 0 AS step,
        list_transform(last_values, lambda v: coalesce(v, 0)) AS trail
    FROM {seed_table}
    UNION ALL
    SELECT district_id, rate, origin_year, (date + INTERVAL 1 MONTH)::DATE AS next_date, step + 1,
        list_append(trail, 0.5 * trail[-3] + 0.25 * trail[-4] + 0.125 * trail[-5] + rate / 64
            + 0.5 * sin(2 * pi() * month(next_date) / 12) + 0.25 * cos(2 * pi() * month(next_date) / 12)
            + (year(next_date) - origin_year) / 16)
    FROM path
    WHERE step < {horizon_months}
)"""


RECURSIVE_FORECAST_GIVEN_SCORER = f"""
WITH RECURSIVE {SEEDS}, {recursive_forecast_cte("latest", "DATE '2024-12-01'", 24)}
SELECT district_id, date, step, trail[-4] AS lag_3, trail[-5] AS lag_4, trail[-6] AS lag_5, trail[-1] AS prediction
FROM path
WHERE step > 0
"""

ARIMA_FORECAST_GIVEN_COEFFICIENTS = f"""
WITH RECURSIVE {PANEL},
series AS (
    SELECT district_id, month_start, y::DOUBLE AS y, count(*) OVER (PARTITION BY district_id) AS n,
        row_number() OVER (PARTITION BY district_id ORDER BY month_start) AS t
    FROM panel
    WHERE y IS NOT NULL
),
filtered AS (
    SELECT *, 0e0 AS f, (1 + 2 * 0.6e0 * 0.3 + 0.3e0 ** 2) / (1 - 0.6e0 ** 2) AS r FROM series WHERE t = 1
    UNION ALL
    SELECT s.*, 0.6 * (s.y - p.y) + 0.3 * (s.y - p.y - f) / r, 1 + 0.3e0 ** 2 - 0.3e0 ** 2 / r
    FROM filtered p JOIN series s ON s.district_id = p.district_id AND s.t = p.t + 1
)
SELECT district_id, horizon, (month_start + to_months(horizon))::DATE AS date,
    y + f * (1 - 0.6e0 ** horizon) / (1 - 0.6e0) AS prediction
FROM (SELECT *, unnest(range(1, 25))::INT AS horizon FROM filtered WHERE t = n)
"""

FORECAST_SEED_STATE = f"""
WITH {SEEDS},
wanted AS (SELECT district_id FROM latest UNION SELECT district_id FROM forecast_requests)
SELECT district_id, coalesce(last_values, [0, 0, 0, 0, 0]) AS last_values, coalesce(n_observed, 0) AS n_observed,
    month_start AS last_month, y AS last_y, vacancy_rate AS last_vacancy_rate
FROM wanted LEFT JOIN latest USING (district_id)
WHERE district_id IS NOT NULL
"""

FORECAST_GRID = f"""
WITH {SEEDS},
requests AS (
    SELECT DISTINCT request_id, district_id, coalesce(start_year, 2025) AS first_year,
        coalesce(end_year, 2026) AS last_year, coalesce(freq, 'MS') AS code
    FROM forecast_requests
    WHERE first_year BETWEEN 1678 AND 2261 AND last_year BETWEEN 1678 AND 2261
),
months AS (
    SELECT *, make_date(first_year, 1, 1) AS first_month, make_date(last_year, 12, 1) AS last_month,
        unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS date
    FROM requests
)
SELECT request_id, date, district_id, coalesce(vacancy_rate, 0) AS vacancy_rate, {cyclical_month_features("date")},
    (year(date) - origin_year)::INT AS year_trend
FROM months JOIN latest USING (district_id)
WHERE code = 'MS' OR (code = 'QS' AND month(date) % 3 = 1) OR (code = 'YS' AND month(date) = 1)
"""
