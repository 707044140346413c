"""DuckDB SQL equivalents of the `training` jobs that do not require a trained model."""

from panelcast.plans.districts_sql import FEATURES

ELIGIBLE_SERIES = f"""
WITH {FEATURES},
sizes AS (
    SELECT district_id, count(y) FILTER (split = 'train') AS n_train, count(y) FILTER (split <> 'train') AS n_holdout
    FROM features
    GROUP BY district_id
)
SELECT *, CASE WHEN n_train >= 20 THEN 'model' ELSE 'fallback' END AS route,
    count(*) FILTER (n_train >= 20) OVER () AS n_eligible, count(*) OVER () AS n_districts
FROM sizes
"""
