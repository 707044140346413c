"""DuckDB reference queries for the `evaluation` jobs that do not require a trained model."""

from panelcast.plans.districts_sql import ERROR_METRICS, FEATURES, R2
from panelcast.plans.forecasting_sql import SEEDS, recursive_forecast_cte

_TRAINING = """
training AS (
    SELECT district_id, count(*) AS n_train, avg(y) AS mean_y, max(month_start) AS last_month
    FROM features
    WHERE split = 'train' AND y IS NOT NULL
    GROUP BY district_id
)"""

BASELINE_ACCURACY = f"""
WITH {FEATURES}, {_TRAINING},
held_out AS (
    SELECT *, (SELECT coalesce(avg(y), 0) FROM features WHERE split = 'train') AS global_mean
    FROM features LEFT JOIN training USING (district_id)
    WHERE split <> 'train' AND y IS NOT NULL
),
scored AS (
    SELECT split, y, unnest(['global_mean', 'district_mean', 'lag_mean']) AS model,
        unnest([global_mean, coalesce(mean_y, global_mean), (lag_3 + lag_4 + lag_5) / 3]) AS prediction
    FROM held_out
)
SELECT model, split, {ERROR_METRICS}, {R2} FROM scored GROUP BY model, split
"""

HOLDOUT_HORIZONS = f"""
WITH {FEATURES}, {_TRAINING}
SELECT district_id, month_start, split,
    (row_number() OVER (PARTITION BY district_id, split ORDER BY month_start))::INT AS position,
    date_diff('month', last_month, month_start)::INT AS horizon,
    avg(y) OVER (PARTITION BY district_id, split) AS split_mean,
    coalesce(n_train, 0) < 20 AS needs_fallback
FROM features LEFT JOIN training USING (district_id)
WHERE split <> 'train'
"""

RECURSIVE_BACKTEST_GIVEN_SCORER = f"""
WITH RECURSIVE {SEEDS}, {recursive_forecast_cte("seeds", "month_start", 6)},
scored AS (
    SELECT split, step AS horizon, y, trail[-1] AS prediction
    FROM path p JOIN features f ON f.district_id = p.district_id AND f.month_start = p.date
    WHERE step IN (1, 3, 6) AND split <> 'train' AND y IS NOT NULL
)
SELECT split, horizon, {ERROR_METRICS} FROM scored GROUP BY split, horizon
"""
