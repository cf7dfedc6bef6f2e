"""Tests for building Silver from the CDC log and merging incremental changes into it."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, udf

from eventlayers import Run, schemas
from eventlayers.functions.events import is_purchase
from eventlayers.operators import cdc
from eventlayers.plans import bronze, gold, silver
from eventlayers.sources.dataset import load
from eventlayers.sources.tables import ParquetTable
from eventlayers.streaming import layers
from eventlayers.streaming.batches import StreamConfig
from tests.equivalence import assert_same_rows
from tests.rows import (
    change,
    list_data_files,
    crash_during_swap,
    make_bronze_df,
    at_minute,
    make_silver_df,
    values,
)

NEXT_DAY = 24 * 60


@pytest.mark.parametrize(
    ("versions", "surviving_ops"),
    [
        pytest.param([("I", 0), ("U", 1)], ["U"], id="the newest version wins"),
        pytest.param([("D", 2), ("U", 1)], [], id="an older update does not revive"),
        pytest.param([("D", 1), ("U", 2)], ["U"], id="a newer update revives"),
        pytest.param([("U", 1), ("D", 1), ("I", 1)], [], id="a delete wins a tie"),
        pytest.param(
            [("UPSERT", 1), ("I", 1), (None, 1)], ["I"], id="a known op wins a tie"
        ),
        pytest.param([("I", 0), ("D", None)], ["I"], id="no change time is oldest"),
        pytest.param([("I", 0), ("d", 1)], ["d"], id="lower case is no delete"),
        pytest.param([("I", 0), (None, 1)], [], id="no op is not alive"),
    ],
)
def test_get_live_events_resolves_versions(spark, versions, surviving_ops):
    change_log = make_bronze_df(
        spark, *(change("k", op, updated_minute) for op, updated_minute in versions)
    )
    assert values(cdc.get_live_events(change_log), "op") == surviving_ops


def test_delete_with_null_user_id_is_rejected_and_counted(spark, lake):
    lake.bronze.append(
        make_bronze_df(
            spark,
            change("k"),
            change("k", "D", 5, user_id=None),
            change("j", event_type=None),
        )
    )
    assert silver.build_silver(lake.bronze, lake.silver) == 2
    assert values(lake.silver.read(), "pk") == ["k"]


def test_rebuild_removes_deleted_rows_and_preserves_unrelated_history(spark, lake):
    lake.silver.append(
        make_silver_df(spark, change("older history", happened=-NEXT_DAY))
    )
    inserts = [change("stays"), change("alone", event_type="probe")]
    for changes in (inserts, [change("alone", "D", 5, event_type="probe")]):
        lake.bronze.append(make_bronze_df(spark, *changes))
        silver.build_silver(lake.bronze, lake.silver)
    assert values(lake.silver.read(), "pk") == ["older history", "stays"]


def test_derives_event_timestamp_and_date_for_legacy_schema(spark, lake, tmp_path):
    df = make_bronze_df(spark, change("k", timestamp="2025-07-02T01:00:00+13:00")).drop(
        "event_timestamp", "event_date"
    )
    df.write.parquet(str(tmp_path / "legacy"))
    silver.build_silver(
        ParquetTable(spark, str(tmp_path / "legacy"), schemas.BRONZE), lake.silver
    )
    assert values(lake.silver.read(), "event_timestamp", "event_date") == [
        (at_minute(0), at_minute(0).date())
    ]


def test_derives_time_columns_only_for_files_missing_them(spark, lake, tmp_path):
    iso_timestamp = at_minute(0).isoformat()
    legacy_df, current_df = (
        make_bronze_df(spark, change(pk, happened=None, timestamp=iso_timestamp))
        for pk in ("old", "stored null")
    )
    for df in (legacy_df.drop("event_timestamp", "event_date"), current_df):
        df.write.parquet(str(tmp_path / "mixed"), "append")
    silver.build_silver(
        ParquetTable(spark, str(tmp_path / "mixed"), schemas.BRONZE), lake.silver
    )
    actual = values(lake.silver.read(), "pk", "event_timestamp", "event_date")
    assert actual == [
        ("old", at_minute(0), at_minute(0).date()),
        ("stored null", None, None),
    ]


def test_rebuild_from_compacted_log_moves_keys_and_drops_unlogged_only_on_request(
    spark, lake, tmp_path
):
    lake.bronze.append(
        make_bronze_df(
            spark,
            change("stays"),
            *(change(pk, event_type="view") for pk in ("moved", "gone")),
        )
    )
    silver.build_silver(lake.bronze, lake.silver)
    lake.silver.append(make_silver_df(spark, change("unlogged")))
    later_changes = [
        change(pk, op, 5, NEXT_DAY, event_type="view")
        for pk, op in (("moved", "U"), ("gone", "D"))
    ]
    lake.bronze.append(make_bronze_df(spark, *later_changes))
    compacted = bronze.write_compacted_copy(
        lake.bronze, str(tmp_path / "copy"), horizon=at_minute(9 * NEXT_DAY)
    )

    silver.build_silver(compacted, lake.silver)
    assert values(lake.silver.read(), "pk", "op") == [
        ("moved", "U"),
        ("stays", "I"),
        ("unlogged", "I"),
    ]
    silver.build_silver(compacted, lake.silver, drop_unlogged=True)
    assert values(lake.silver.read(), "pk") == ["moved", "stays"]


def test_merge_handles_thousands_of_event_types(spark, lake):
    lake.silver.append(
        make_silver_df(
            spark, *(change(f"k{n}", event_type=f"type {n}") for n in (-1, 7, 1999))
        )
    )
    deletes_df = make_bronze_df(
        spark, *(change(f"k{n}", "D", 5, event_type=f"type {n}") for n in range(2000))
    )
    assert (
        lake.silver.belonging_to(
            lake.silver.read(), lake.silver.partitions_of(deletes_df)
        ).count()
        == 2
    )
    silver.merge_late_changes(deletes_df, deletes_df, lake.silver)
    assert values(lake.silver.read(), "pk") == ["k-1"]


def test_upsert_recovers_from_crash_during_partition_swap(spark, registered_lake):
    table = registered_lake.silver
    update_df = make_bronze_df(spark, change("k", "U", 5))
    table.append(make_silver_df(spark, change("k"), change("bystander")))
    with crash_during_swap(table), pytest.raises(OSError):
        silver.upsert(update_df, table)
    assert table.read().isEmpty()
    with pytest.raises(RuntimeError, match="cut short"):
        table.append(make_silver_df(spark, change("too early")))
    with pytest.raises(RuntimeError, match="cut short"):
        gold.publish_snapshot(
            table, registered_lake.gold, registered_lake.audit_log, Run.now()
        )

    silver.upsert(update_df, table)
    assert values(table.read_by_name(), "pk", "op") == [("bystander", "I"), ("k", "U")]


def test_stream_recovers_from_crash_during_partition_swap(spark, lake, tmp_path):
    def stream_changes(*changes):
        make_bronze_df(spark, *changes).write.parquet(str(tmp_path / "inbox"), "append")
        stream = spark.readStream.schema(schemas.BRONZE).parquet(
            str(tmp_path / "inbox")
        )
        layers.maintain_silver(
            stream, lake.silver, StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()

    stream_changes(change("k"), change("bystander"))
    with crash_during_swap(lake.silver), pytest.raises(StreamingQueryException):
        stream_changes(change("k", "U", 5))
    assert lake.silver.read().isEmpty()
    stream_changes()
    assert values(lake.silver.read(), "pk", "op") == [("bystander", "I"), ("k", "U")]


def test_incremental_merge_skips_partitions_without_changed_keys(spark, lake):
    def merge_run(run_id, *changes):
        lake.bronze.append(
            make_bronze_df(spark, *(row | {"run_id": run_id} for row in changes))
        )
        silver.merge_pending_runs(lake.bronze, lake.silver, lake.merged_runs)

    merge_run("1", change("history", event_type="view"))
    merge_run("2", change("k"))
    for folder in (
        f"{lake.bronze.folder}/run_id=1",
        f"{lake.silver.folder}/event_type=view",
    ):
        for file in Path(folder).rglob("part-*"):
            file.write_text("deliberately unreadable, made up for the test")
    merge_run("3", change("k", "U", 5, NEXT_DAY))
    assert values(lake.silver.read({("click",)}), "pk", "op") == [("k", "U")]


def test_upsert_rewrites_only_changed_partitions(spark, registered_lake):
    table = registered_lake.silver
    unaffected_rows = [
        change("other", event_type="view"),
        change("newer", "U", 9, event_type="signup"),
    ]
    table.append(
        make_silver_df(
            spark,
            change("moved"),
            change("deleted", event_type="probe"),
            *unaffected_rows,
        )
    )
    unaffected_files = {
        name
        for name in list_data_files(table.folder)
        if "view" in name or "signup" in name
    }
    changes_df = make_bronze_df(
        spark,
        change("moved", "U", 5, happened=NEXT_DAY),
        change("deleted", "D", 5, event_type="probe"),
        change("newer", "U", 5, event_type="signup"),
        change("new", happened=NEXT_DAY),
    )

    actions_df = silver.upsert(changes_df, table)

    expected = [
        ("deleted", "deleted"),
        ("moved", "updated"),
        ("new", "inserted"),
        ("newer", "kept"),
    ]
    assert values(actions_df, "pk", "action") == expected
    assert values(table.read_by_name(), "pk") == ["moved", "new", "newer", "other"]
    assert unaffected_files < list_data_files(table.folder)
    assert len(list(Path(table.folder).glob("*/event_date=*"))) == 3
    assert spark.sql(f"SHOW PARTITIONS {table.stored_name}").count() == 3

    files_before_rerun = list_data_files(table.folder)
    silver.upsert(changes_df, table)
    assert list_data_files(table.folder) == files_before_rerun


def test_stale_update_in_later_run_does_not_restore_deleted_event(spark, lake):
    for run_id, op, updated_minute in (("1", "I", 0), ("2", "D", 9), ("3", "U", 5)):
        lake.bronze.append(
            make_bronze_df(spark, change("k", op, updated_minute, run_id=run_id))
        )
        assert silver.merge_pending_runs(
            lake.bronze, lake.silver, lake.merged_runs
        ) == [run_id]
    assert lake.silver.read().isEmpty()
    assert silver.merge_pending_runs(lake.bronze, lake.silver, lake.merged_runs) == []


def test_merging_arbitrary_batches_matches_full_recompute(spark, lake, awkward_data):
    change_log = load(spark, awkward_data, "bronze_events")
    for bucket in range(3):
        lake.bronze.append(
            change_log.filter(
                pmod(F.hash("feature_hash", "ingestion_ts"), lit(3)) == bucket
            )
        )
        silver.merge_pending_runs(lake.bronze, lake.silver, lake.merged_runs)
    assert_same_rows(
        lake.silver.read().toArrow(), cdc.get_live_events(change_log).toArrow()
    )


def test_prefiltering_to_purchase_keys_returns_same_live_purchases(spark, awkward_data):
    change_log = load(spark, awkward_data, "bronze_events")
    candidates_df = cdc.get_matching_key_history(change_log, is_purchase())
    assert candidates_df.count() < change_log.count()
    assert_same_rows(
        *(
            cdc.get_live_events(df).filter(is_purchase()).toArrow()
            for df in (candidates_df, change_log)
        )
    )


def test_task_retry_during_in_place_rewrite_does_not_lose_or_duplicate_rows(
    spark, lake
):
    @udf("boolean")
    def fail_on_first_attempt(pk):
        if pk == "k250" and TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")
        return True

    keys = [f"k{number}" for number in range(500)]
    lake.silver.append(make_silver_df(spark, *map(change, keys)))
    rewritten_df = lake.silver.read().withColumn(
        "model_input_flag", fail_on_first_attempt("pk")
    )
    lake.silver.replace_partitions(rewritten_df, cluster=False)
    assert values(lake.silver.read().filter("model_input_flag"), "pk") == sorted(keys)
