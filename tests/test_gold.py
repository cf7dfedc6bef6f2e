"""Tests for gold snapshots, audit logging and incremental feature refresh."""

from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from eventlayers import Run
from eventlayers.operators import cdc, features
from eventlayers.plans import gold
from eventlayers.plans.feature_store import FeatureStore
from eventlayers.queries.state import LATE_BATCH_START
from eventlayers.sources.dataset import load
from tests.equivalence import assert_same_rows
from tests.rows import (
    change,
    list_data_files,
    make_bronze_df,
    at_minute,
    make_silver_df,
    values,
)


def _publish(lake, run_time):
    return gold.publish_snapshot(
        lake.silver, lake.gold, lake.audit_log, Run.at(run_time)
    )


def test_rerun_overwrites_only_its_date_partition(spark, lake):
    lake.silver.append(make_silver_df(spark, change("a")))
    _publish(lake, "2025-07-02T06:00")
    initial_files = list_data_files(lake.gold.folder)
    _publish(lake, "2025-07-03T00:00")
    lake.silver.append(make_silver_df(spark, change("b"), change("c", "D")))
    _publish(lake, "2025-07-03T06:00")

    assert values(lake.gold.read(), "days_since_last_event", "click_count") == [
        (1, 1),
        (2, 2),
    ]
    assert initial_files < list_data_files(lake.gold.folder)
    assert values(lake.audit_log.read(), "rows_in", "rows_out") == [
        (1, 1),
        (1, 1),
        (3, 1),
    ]


def test_rerun_with_no_users_clears_its_date_partition(spark, lake):
    for op in ("I", "D"):
        gold.write_snapshot(
            make_silver_df(spark, change("a", op)), lake.gold, date(2025, 7, 2)
        )
    assert lake.gold.read().isEmpty()


def test_failed_run_writes_audit_record_and_reraises(lake):
    with pytest.raises(AnalysisException):
        _publish(lake, "2025-07-02T06:00")
    assert values(lake.audit_log.read(), "run_id", "status", "rows_in") == [
        ("20250702_060000", "FAILED", None)
    ]
    assert not lake.gold.exists()


def test_backfill_overwrites_exactly_the_partitions_in_range(spark, lake):
    days = [date(2025, 6, 30) + timedelta(offset) for offset in range(3)]
    for day in days:
        gold.write_snapshot(
            make_silver_df(spark, change("a", user_id="stale")), lake.gold, day
        )
    gold.backfill(
        make_silver_df(spark, change("a")),
        lake.gold,
        days[1],
        days[2],
        run_time=timedelta(hours=6),
    )
    assert values(lake.gold.read(), "training_date", "user_id") == [
        (days[0], "stale"),
        (days[2], "ann"),
    ]


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward_data, tmp_path):
    log_df = load(spark, awkward_data, "bronze_events")
    in_batch = col("ingestion_ts") >= LATE_BATCH_START
    store = FeatureStore(spark, str(tmp_path))
    store.load(log_df.filter(~in_batch))

    assert not store.refresh(log_df.filter(in_batch), log_df).isEmpty()
    files_before_rerun = list_data_files(store.versions.folder)
    assert store.refresh(log_df.filter(in_batch), log_df).isEmpty()

    assert list_data_files(store.versions.folder) == files_before_rerun
    assert_same_rows(
        store.read().toArrow(),
        features.current_features(cdc.get_live_events(log_df)).toArrow(),
    )


@pytest.mark.parametrize(("max_versions", "left"), [(32, 2), (1, 1)])
def test_refresh_handles_deleted_latest_event_and_changed_user_id(
    spark, tmp_path, max_versions, left
):
    initial_records = [
        change("first"),
        change("last", happened=10),
        change("moved", user_id="bo"),
        change("z", user_id="zoe"),
    ]
    batch = [
        change("last", "D", 20, happened=10),
        change("moved", "U", 20, user_id="cy"),
    ]
    store = FeatureStore(spark, str(tmp_path), max_versions)
    store.load(make_bronze_df(spark, *initial_records))

    changes_df = store.refresh(
        make_bronze_df(spark, *batch), make_bronze_df(spark, *initial_records, *batch)
    )

    assert values(changes_df, "user_id", "action") == [
        ("ann", "update"),
        ("bo", "delete"),
        ("cy", "insert"),
    ]
    last_events = values(store.read(), "user_id", "last_event_timestamp")
    assert last_events == [(user_id, at_minute(0)) for user_id in ("ann", "cy", "zoe")]
    assert len(store.versions.files_by_folder()) == left


def test_small_batch_prunes_date_partitions_and_appends_only_affected_users(
    spark, tmp_path
):
    initial_records = [change("old", happened=-3000), change("bystander", user_id="bo")]
    batch = [change("new")]
    store = FeatureStore(spark, str(tmp_path))
    store.load(make_bronze_df(spark, *initial_records))
    initial_files = list_data_files(store.versions.folder)
    for partition_file in (tmp_path / "events" / "event_date=2025-06-29").glob(
        "part-*"
    ):
        partition_file.write_text("deliberately unreadable, made up for the test")

    store.refresh(
        make_bronze_df(spark, *batch), make_bronze_df(spark, *initial_records, *batch)
    )

    assert initial_files < list_data_files(store.versions.folder) and values(
        store.versions.read({(2,)}), "user_id"
    ) == ["ann"]
    assert values(store.read(), "user_id", "click_count") == [("ann", 2), ("bo", 1)]
