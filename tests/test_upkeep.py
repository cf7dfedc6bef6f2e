"""Tests for run rollback, Silver compaction and user erasure, including crash recovery."""

from unittest.mock import patch

import pytest

from eventlayers import Run
from eventlayers.plans import gold, medallion, silver, upkeep
from tests.rows import (
    change,
    list_data_files,
    make_raw_df,
    make_df,
    crash_during_swap,
    make_bronze_df,
    get_physical_plan,
    record,
    make_silver_df,
    values,
)

GOOD, BAD, LATER = (Run.at(f"2025-07-0{day}T06:00") for day in (2, 3, 4))


def test_rolled_back_run_is_excluded_from_later_merges_and_rebuilds(spark, lake):
    inserts = [record("ann"), record("bo"), record("di", event_type="view")]
    medallion.run_from_records(make_raw_df(spark, *inserts), lake, GOOD)
    bad_records = [
        record("ann", op="U", changed=9),
        record("bo", op="D", changed=9),
        record("cy", event_type="probe"),
    ]
    medallion.run_from_records(make_raw_df(spark, *bad_records), lake, BAD)
    unaffected_files = {
        name for name in list_data_files(lake.silver.folder) if "view" in name
    }

    upkeep.roll_back_runs(lake, [BAD.run_id])
    assert values(lake.silver.read(), "user_id", "op") == [
        ("ann", "I"),
        ("bo", "I"),
        ("di", "I"),
    ]
    assert values(lake.gold.read({(BAD.day,)}), "user_id") == ["ann", "bo", "di"]
    files_before_rerun = list_data_files(lake.silver.folder)
    upkeep.roll_back_runs(lake, [BAD.run_id])
    assert unaffected_files < files_before_rerun == list_data_files(lake.silver.folder)

    medallion.run_from_records(
        make_raw_df(spark, record("bo", op="U", changed=5), bad_records[0]), lake, LATER
    )
    merged_rows = values(lake.silver.read(), "user_id", "op")
    silver.build_silver(
        lake.bronze, lake.silver, silver.get_rolled_back_run_ids(lake.undone_runs)
    )
    assert (
        merged_rows
        == values(lake.silver.read(), "user_id", "op")
        == [("ann", "U"), ("bo", "U"), ("di", "I")]
    )


def test_compaction_resumes_after_crash_and_skips_clean_partitions(
    spark, registered_lake
):
    table = registered_lake.silver
    table.append(
        make_silver_df(
            spark,
            change("k"),
            change("tidy", event_type="view"),
            change("a", event_type=""),
        )
    )
    null_user_row = change("nameless", user_id=None)
    tombstone = change("gone", "D", event_type="probe")
    table.append(
        make_silver_df(
            spark,
            change("k", "U", 5),
            null_user_row,
            null_user_row,
            tombstone,
            change("b", event_type=""),
        )
    )
    unaffected_files = {
        name for name in list_data_files(table.folder) if "view" in name
    }

    with crash_during_swap(table), pytest.raises(OSError):
        upkeep.compact_silver(table)
    upkeep.compact_silver(table)

    assert values(table.read_by_name(), "pk", "op") == [
        ("a", "I"),
        ("b", "I"),
        ("k", "U"),
        ("tidy", "I"),
    ]
    assert values(upkeep.get_invalid_rows_table(table).read(), "pk") == [
        "nameless",
        "nameless",
    ]
    assert (
        unaffected_files < list_data_files(table.folder)
        and len(list_data_files(table.folder)) == 3
    )
    assert spark.sql(f"SHOW PARTITIONS {table.stored_name}").count() == 3


def test_erasure_resumes_after_crash_and_deletes_null_user_rows_with_matching_keys(
    spark, lake
):
    unaffected_rows = [
        change("kept", user_id="bo"),
        change("kept", user_id=None),
        change("in bronze", user_id="Ann"),
    ]
    lake.bronze.append(
        make_bronze_df(
            spark,
            change("in bronze"),
            change("in silver", user_id=None),
            *unaffected_rows,
        )
    )
    lake.silver.append(
        make_silver_df(
            spark,
            change("in silver"),
            change("in bronze", user_id=None),
            *unaffected_rows,
        )
    )
    gold.write_snapshot(lake.silver.read(), lake.gold, GOOD.day)
    users_df = make_df(spark, [{"user_id": "ann"}, {"user_id": None}], "user_id string")

    with crash_during_swap(lake.bronze), pytest.raises(OSError):
        upkeep.erase_users(lake, users_df, GOOD)
    upkeep.erase_users(lake, users_df, GOOD)

    expected = sorted(((row["pk"], row["user_id"]) for row in unaffected_rows), key=str)
    assert (
        values(lake.bronze.read(), "pk", "user_id")
        == values(lake.silver.read(), "pk", "user_id")
        == expected
    )
    assert values(lake.gold.read(), "user_id") == ["Ann", None, "bo"]
    assert values(lake.erasures.read(), "users", "gold_rows") == [(1, 1)]


def test_rollback_scans_silver_once_to_find_affected_rows(spark, lake):
    lake.bronze.append(
        make_bronze_df(spark, change("k"), change("k", "U", 5, run_id=BAD.run_id))
    )
    silver.build_silver(lake.bronze, lake.silver)
    with patch.object(upkeep, "stage", wraps=upkeep.stage) as stage_spy:
        upkeep.roll_back_runs(lake, [BAD.run_id])
    plans = "\n".join(
        get_physical_plan(call.args[0]) for call in stage_spy.call_args_list
    )
    assert (
        sum(
            "FileScan" in line and "event_type_text" in line
            for line in plans.splitlines()
        )
        == 1
    )
    assert values(lake.silver.read(), "pk", "op") == [("k", "I")]
