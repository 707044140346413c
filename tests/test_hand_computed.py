"""Test jobs against hand-computed values on a small synthetic dataset, and check cross-job invariants."""

import datetime as dt
import math
from collections import Counter

import pytest
from panelcast.plans import archive
from tests.helpers import collect_sorted_tuples
from tests.made_up_tables import make_vacancy_row, months, make_report_row

TARGET_COLUMN = "requisitions_de_vente"
FIXED_TIMESTAMP = dt.datetime(2020, 1, 1)


def month(year: int, month_number: int) -> dt.date:
    return dt.date(year, month_number, 1)


DEC = month(2015, 12)
JAN = month(2016, 1)
FEB = month(2016, 2)
YEAR_BOUNDARY_FILTER = "month_start IN ('2015-12-01', '2016-01-01')"

# District 1 rises from 10 in May 2015 to 100 in February 2016. District 2 has gaps, a null and a spike.
INCREASING_REPORTS = [
    make_report_row(10 + n, day, 1, 10 * n)
    for n, day in enumerate(months(2015, 10, 5), start=1)
]
SPARSE_SERIES = zip([DEC, month(2016, 3), *months(2021, 4)], [40, None, 40, 40, 40, 90])
REPORTS = [
    *INCREASING_REPORTS,
    INCREASING_REPORTS[-1],
    make_report_row(1, "2015-05-20", 1, 999),
    make_report_row(2, "soon", 1, 5),
]
REPORTS += [
    make_report_row(30 + n, day, 2, y) for n, (day, y) in enumerate(SPARSE_SERIES)
]
FORECASTS = [
    (1, 1, JAN, 80),
    (1, 1, JAN, 80),
    (1, 1, FEB, 130),
    (1, 1, month(2016, 4), math.nan),
]
FORECASTS += [(1, 1, month(2017, 7), 105), (2, 1, JAN, 95), (2, 2, month(2021, 1), 47)]
TABLES = {
    "debt_reports": [(*row[:3], "Aval", *row[4:]) for row in REPORTS],
    "vacancy_counts": [make_vacancy_row(n, 2015, 1, n, 100, n) for n in (1, 2)]
    + [make_vacancy_row(3, 2014, 2, 3, 100, 4)],
    "forecast_runs": [
        (1, "forest", 2016, FIXED_TIMESTAMP),
        (2, "arima", 2020, FIXED_TIMESTAMP),
    ],
    "issued_forecasts": FORECASTS
    + [(3, district, JAN, 1) for district in range(9, 2, -1)],
    "orders": [
        (n, 1, dt.datetime(*year_month, 9))
        for n, year_month in enumerate([(1998, 8), (1998, 8), (1998, 10), (1999, 1)])
    ],
    "source_files": [
        (
            1,
            "f.csv",
            "monthly",
            FIXED_TIMESTAMP,
            'A b;C;D;E\n1;"2.5";X;\n-3;4;5;\ntoo;short',
        )
    ],
    "panel_files": [
        (
            1,
            "p.csv",
            f"Date,date,district_id,{TARGET_COLUMN},village\nx,2016-01-01,7,3,0\nx,soon,7,2.5,0",
        ),
        (
            2,
            "q.csv",
            f"split,{TARGET_COLUMN},district_id,Date\n,4,8,2016-02-01\nodd,5,8,2015-12-01",
        ),
        (3, "r.csv", f"date,{TARGET_COLUMN}\n2016-01-01,1"),
    ],
}


def test_quarterly_totals_sum_to_yearly_totals(spark, sample_dir):
    totals = Counter()
    for row in archive.forecast_by_quarter(spark, sample_dir).collect():
        totals[row.run_id, row.district_id, int(row.quarter[:4])] += row.total
    yearly_rows = archive.forecast_by_year(spark, sample_dir).collect()
    assert {row[:3]: row.total for row in yearly_rows} == pytest.approx(totals)
