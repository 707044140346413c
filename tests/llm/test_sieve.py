"""Test that the bitmap filter has no false negatives, so prefiltered joins match a broadcast join."""

import random

import pytest
from pyspark.sql.functions import col
from panelcast.llm.support import sieve
from panelcast.llm.support.sieve import BitmapFilter
from tests.helpers import collect_sorted_tuples


def ids(rows) -> list[int]:
    return rows.toArrow()["id"].to_pylist()


@pytest.mark.parametrize(
    "max_bits, most_passing", [(sieve.MAX_BITS, 6_500), (4, 50_000)]
)
def test_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, monkeypatch, max_bits, most_passing
):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    keys_df = spark.range(-25_000, 25_000, 10).select(col("id").cast("int"))
    candidate_ids, rejected_ids = map(
        ids, BitmapFilter(keys_df).split(spark.range(-25_000, 25_000), [col("id")])
    )
    assert (
        set(range(-25_000, 25_000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(-25_000, 25_000))
