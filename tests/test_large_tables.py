"""Test the safeguards that limit disk usage, shuffles and per-task memory on large tables."""

import gzip
import re

import pytest
from pyspark.sql.functions import raise_error
from panelcast.plans import exploration
from panelcast.sources.csv_tables import read_csv, write_csv_in_parts
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.sql_check import connect_duckdb


def read_gzip_csv_headers(table_dir) -> set[str]:
    assert not list(table_dir.glob("*.csv"))
    return {
        gzip.decompress(path.read_bytes()).decode().partition("\n")[0]
        for path in table_dir.glob("*.csv.gz")
    }


def test_partially_written_table_fails_on_read_and_can_be_overwritten(spark, tmp_path):
    path = f"{tmp_path}/table"
    parts = [spark.range(2), spark.range(2, 3)]
    failing_df = spark.range(1).select(raise_error("lost").cast("bigint").alias("id"))
    with pytest.raises(Exception, match="lost"):
        write_csv_in_parts([*parts, failing_df], path, byte_order_mark=True, n_rows=4)
    with pytest.raises(FileNotFoundError, match="incomplete"):
        read_csv(spark, path)
    write_csv_in_parts(parts, path, byte_order_mark=True, n_rows=3)
    assert collect_sorted_tuples(read_csv(spark, path)) == [(0,), (1,), (2,)]


def test_overview_plan_has_no_expand_operator(spark, awkward_dir):
    assert "Expand" not in get_physical_plan(
        exploration._build_overview(exploration._read_raw_tables(spark, awkward_dir))
    )
