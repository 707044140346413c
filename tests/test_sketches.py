"""Tests that compare approximate profiling results with exact counts."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from panelcast.operators import profiling
from panelcast.plans import exploration
from tests.helpers import collect_sorted_tuples
from tests.sql_check import connect_duckdb


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approximate_quantiles_are_within_rank_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = exploration.profile_quantiles_approx(spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    assert len(estimates) == 13 * 5
    for table, column, percent, n, estimate in estimates:
        values = np.array(
            conn.sql(
                f"SELECT {column} FROM {table} WHERE isfinite({column})"
            ).fetchall()
        )
        assert n == len(values) and (estimate in values if n else estimate is None)
        if n:
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            tolerance = 0.001 * n + 1
            assert min_rank - tolerance <= n * percent / 100 <= max_rank + tolerance


def test_approximate_quantiles_are_accurate_across_many_partitions(spark):
    n = 1_500_007
    permuted_df = spark.range(0, n, 1, 300).select(
        (col("id") * 2_654_435_761 % n).alias("x")
    )
    for row in profiling.approximate_quantiles(permuted_df).collect():
        assert row.n == n and abs(row.estimate - n * row.percent / 100) < 0.001 * n


def test_approximate_distinct_counts_each_period_independently(spark):
    counts_df = profiling.approximate_distinct(
        spark.range(6000), (col("id") % 300).cast("string"), {"n": "id"}
    )
    assert set(collect_sorted_tuples(counts_df, "n_rows", "n")) == {
        (20, 20),
        (6000, 6000),
    }


def test_approximate_distinct_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    def collect_estimates(df):
        return collect_sorted_tuples(
            profiling.approximate_distinct(
                df, (col("id") % 2).cast("string"), {"n": "id"}
            ),
            "period",
            "n",
        )

    distinct_df = spark.range(300_000)
    baseline = collect_estimates(distinct_df)
    assert [n for _, n in baseline] == pytest.approx(
        [150_000, 150_000, 300_000], rel=0.05
    )
    assert (
        collect_estimates(
            distinct_df.union(distinct_df.where("id % 3 = 0")).coalesce(1)
        )
        == baseline
    )
