"""DuckDB reference query for the `handover` job."""

from panelcast.plans.districts_sql import cyclical_month_features, split_label
from panelcast.plans.features_sql import FEATURE_JOB

ADOPT_FEATURED_TABLE = f"""
WITH months AS (
    SELECT district_id, date_trunc('month', date_poursuites)::DATE AS month_start,
        arg_max_null(requisitions_de_vente, report_id)::DOUBLE AS y,
        avg(taux_de_logements_vacants) AS taux_de_logements_vacants
    FROM ({FEATURE_JOB})
    GROUP BY ALL
)
SELECT *, lag(y, 3) OVER series AS lag_3, lag(y, 4) OVER series AS lag_4, lag(y, 5) OVER series AS lag_5,
    {cyclical_month_features("month_start")}, (year(month_start) - min(year(month_start)) OVER ())::INT AS year_trend,
    {split_label("month_start")} AS split
FROM months
WINDOW series AS (PARTITION BY district_id ORDER BY month_start)
QUALIFY lag_3 + lag_4 + lag_5 IS NOT NULL
"""
