import datetime as dt
from dataclasses import replace

import pytest
from panelcast.operators import features, panel
from panelcast.plans import districts
from tests import made_up_tables
from tests.helpers import collect_sorted_tuples
from tests.made_up_tables import make_vacancy_row, make_report_row


def test_panel_aggregates_communes_and_keeps_latest_value_even_if_null(spark, tmp_path):
    reports = [
        make_report_row(1, "2020-01-01", 1, 5),
        make_report_row(2, "2020-01-20", 1, None),
        make_report_row(3, "2021-01-01", 1, 4),
    ]
    counts = [
        make_vacancy_row(i, 2020, 1, *count)
        for i, count in enumerate([(1, 9, 9), (1, 100, 1), (2, 300, 9)])
    ]
    tables = {"debt_reports": reports, "vacancy_counts": counts}
    panel_df = districts.SourceTables.from_tables(
        spark, made_up_tables.write(tables, tmp_path)
    ).panel()
    assert collect_sorted_tuples(panel_df) == [
        (1, dt.date(2020, 1, 1), None, 2.5),
        (1, dt.date(2021, 1, 1), 4, None),
    ]
