"""Test physical plan properties that matter at scale but are not apparent from results on small tables."""

import re

import pytest
from panelcast.plans import archive, districts, exploration
from panelcast.sources import storage
from tests.helpers import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_shuffle_keys(df) -> list[str]:
    matches = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_feature_plan_preaggregates_then_shuffles_each_side_once(spark, sample_dir):
    features_df = districts.read_features(spark, sample_dir)
    aggregation_keys = [
        "district_id, commune_id, year",
        "district_id, month_start",
        "district_id, year",
    ]
    assert get_shuffle_keys(features_df) == [
        "district_id",
        "district_id",
        *aggregation_keys,
    ]
    assert get_physical_plan(features_df).count("Window [") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(exploration.history_by_year(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(district_id)]" in plan and "remarque" not in plan
    assert "GreaterThan(prediction,-Infinity)" in get_physical_plan(
        archive.forecast_by_year(spark, sample_dir)
    )


def test_forecast_sample_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(archive.sample_district_forecasts(spark, sample_dir)),
    )


def test_cluster_writes_only_to_configured_shared_mounts(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    storage.claim_output_path(session, f"{storage.resolve_output_dir(session)}/table")
    with pytest.raises(ValueError, match=storage.SHARED_MOUNTS_KEY):
        storage.claim_output_path(session, f"file:{tmp_path}/table")
    session.conf.set(storage.SHARED_MOUNTS_KEY, f"/elsewhere,{tmp_path}")
    storage.claim_output_path(session, f"file:{tmp_path}/table")
