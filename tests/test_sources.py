"""Tests for tables, catalog registration, landing folders and scratch directories."""

import gzip
import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from eventlayers import Run, schemas, scratch
from eventlayers.operators.documents import build_file_manifest
from eventlayers.plans import bronze, medallion
from eventlayers.session import temporary_settings, apply_recommended_config
from eventlayers.sources import archive, filesystem
from eventlayers.sources.dataset import load
from tests.rows import (
    START,
    change,
    list_data_files,
    make_raw_df,
    make_df,
    at_minute,
    record,
    make_silver_df,
    values,
)

EDGE_CASE_EVENT_TYPES = [
    "click",
    "Click",
    " click",
    "ui/click",
    "007",
    "",
    "it's 100%",
    "${env:HOME}",
    "a=b,[*]",
    "..",
    None,
]
EDGE_CASE_EVENT_TYPES += [
    "x" * 300,
    "/" * 64,
    "__EMPTY_TEXT__",
    "__HIVE_DEFAULT_PARTITION__",
    "клик",
    "two\nlines",
]


def _count_catalog_partitions(table):
    return table.spark.sql(f"SHOW PARTITIONS {table.stored_name}").count()


def test_partition_values_round_trip_by_path_and_table_name(spark, registered_lake):
    table = registered_lake.silver
    table.append(make_silver_df(spark, change("first", event_type="view")))
    table.append(
        make_silver_df(
            spark,
            *(
                change("k", event_type=event_type, happened=None)
                for event_type in EDGE_CASE_EVENT_TYPES
            ),
        )
    )
    expected = sorted([*EDGE_CASE_EVENT_TYPES, "view"], key=str)
    assert (
        values(table.read(), "event_type")
        == values(table.read_by_name(), "event_type")
        == expected
    )

    table.register()
    assert values(table.read_by_name(), "event_type") == expected
    assert values(table.read_by_name({("", None)}), "event_type") == [""]


def test_edge_case_event_types_round_trip_through_two_runs_and_spark_sql(
    spark, registered_lake
):
    lake = registered_lake
    event_types = [
        event_type for event_type in EDGE_CASE_EVENT_TYPES if event_type is not None
    ]
    for minute, op in enumerate("IU"):
        raw_df = make_raw_df(
            spark,
            *(
                record("ann", op=op, changed=minute, event_type=event_type)
                for event_type in EDGE_CASE_EVENT_TYPES
            ),
        )
        medallion.run_from_records(raw_df, lake, Run.at(at_minute(minute)))
    assert values(
        spark.sql(f"SELECT * FROM {lake.silver.name} WHERE op = 'U'"), "event_type"
    ) == sorted(event_types)
    assert (
        spark.sql(
            f"SELECT * FROM {lake.silver.name} WHERE event_type IN ('', 'click')"
        ).count()
        == 2
    )


@pytest.mark.parametrize("lake_fixture", ["lake", "registered_lake"])
def test_emptied_partitions_are_dropped_from_storage_and_catalog(
    spark, request, lake_fixture
):
    table = request.getfixturevalue(lake_fixture).silver
    rows_to_delete = [
        change("gone", event_type=event_type, happened=None)
        for event_type in EDGE_CASE_EVENT_TYPES
    ]
    table.append(make_silver_df(spark, change("stays"), *rows_to_delete))
    unaffected_files = {
        name for name in list_data_files(table.folder) if "2025-07-01" in name
    }

    table.replace_partitions(
        make_silver_df(spark),
        scope={(event_type, None) for event_type in EDGE_CASE_EVENT_TYPES}
        | {("never", date.today())},
    )

    assert list_data_files(table.folder) == unaffected_files
    assert len(list(Path(table.folder).glob("*/event_date=*"))) == 1
    assert table.name is None or _count_catalog_partitions(table) == 1


def test_catalog_location_mismatch_raises_before_write(
    spark, registered_lake, tmp_path
):
    registered_lake.silver.append(make_silver_df(spark, change("k")))
    with pytest.raises(ValueError, match="is registered at"):
        replace(registered_lake.silver, folder=str(tmp_path / "other")).append(
            make_silver_df(spark, change("k"))
        )
    assert not (tmp_path / "other").exists()


def test_table_path_can_contain_spaces(spark, registered_lake, tmp_path):
    table = replace(registered_lake.silver, folder=str(tmp_path / "my lake"))
    for event_type in ("click", "view"):
        table.append(make_silver_df(spark, change(event_type, event_type=event_type)))
    assert values(table.read_by_name(), "pk") == ["click", "view"]


def test_line_numbers_are_correct_across_file_splits(spark, lake, tmp_path):
    # Every seventh line is deliberately truncated JSON, to simulate corrupt records.
    lines = [
        (
            f'{{"torn": {n}'
            if n % 7 == 0
            else "" if n % 5 == 0 else json.dumps(record("a"))
        )
        for n in range(1, 200)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.jsonl").write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        bronze.ingest_landing_folder(
            str(tmp_path / "in"), lake.bronze, lake.corrupt_documents, Run.at(START)
        )

    corrupt_records = values(lake.corrupt_documents.read(), "line_no", "corrupt_record")
    assert sorted(corrupt_records) == [(n, lines[n - 1]) for n in range(7, 200, 7)]
    assert lake.bronze.read().count() == sum(line.endswith("}") for line in lines)


def test_ingest_reads_compressed_and_nested_files(lake, tmp_path):
    folder = tmp_path / "in" / "day=1"
    folder.mkdir(parents=True)
    (folder / "a.json.gz").write_bytes(
        gzip.compress(json.dumps([record("a")], indent=2).encode())
    )
    lines = "\r\n".join(json.dumps(record(user)) for user in "bc")
    (folder / "b.jsonl.gz").write_bytes(gzip.compress(lines.encode()))
    (folder / "d.jsonl.json").write_text(json.dumps(record("d"), indent=2))
    bronze.ingest_landing_folder(
        str(tmp_path / "in"), lake.bronze, lake.corrupt_documents, Run.at(START)
    )
    assert values(lake.bronze.read(), "user_id") == ["a", "b", "c", "d"]
    assert lake.corrupt_documents.read().isEmpty()


def test_ingest_and_manifest_handle_byte_order_marks_consistently(
    spark, lake, tmp_path
):
    line = json.dumps(record("ann"))
    contents = [
        f"\ufeff{line}",
        f"\ufeff\ufeff{line}",
        f"{line}\n\ufeff{line}",
        "\ufeff",
    ]
    file_specs = [
        (name, content) for name in ("a.json", "a.jsonl") for content in contents
    ]
    rows = [
        dict(file_id=n, file_path=name, landed_at=START, content=text)
        for n, (name, text) in enumerate(file_specs)
    ]
    files_df = make_df(spark, rows, schemas.RAW_FILES)
    archive.restore_files(files_df, str(tmp_path / "in"))
    bronze.ingest_landing_folder(
        str(tmp_path / "in"), lake.bronze, lake.corrupt_documents, Run.at(START)
    )
    manifest_totals = (
        build_file_manifest(files_df)
        .groupBy()
        .sum("record_count", "corrupt_documents")
        .first()
    )
    assert (
        manifest_totals
        == (lake.bronze.read().count(), lake.corrupt_documents.read().count())
        == (3, 4)
    )


def test_report_replace_is_atomic(lake):
    lake.quality_report.replace({"total_rows": 1})
    with patch.object(filesystem, "rename", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        lake.quality_report.replace({"total_rows": 2})
    assert values(lake.quality_report.read(), "total_rows") == [1]
    lake.quality_report.replace({"total_rows": 30})
    assert values(lake.quality_report.read(), "total_rows") == [30]


def test_write_text_overwrites_on_filesystem_without_get_scheme(spark, tmp_path):
    original_locate = filesystem.locate
    raw_fs = original_locate(spark, str(tmp_path))[0].getRawFileSystem()
    with patch.object(
        filesystem, "locate", lambda *args: (raw_fs, original_locate(*args)[1])
    ):
        for text in ("old", "new"):
            filesystem.write_text(spark, str(tmp_path / "note"), text)
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "note": "new"
    }


def test_load_does_not_modify_session_config(spark, small_data):
    session = spark.newSession()
    original_config = session.conf.getAll
    load(session, small_data, "bronze_events")
    assert session.conf.getAll == original_config


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_dir = scratch.create_scratch_dir(spark, "outer")
    with scratch.scratch_scope(spark):
        inner_dir = scratch.create_scratch_dir(spark, "inner")
    assert inner_dir.startswith(
        filesystem.qualify_path(spark, scratch.get_checkpoint_dir(spark))
    )
    assert filesystem.exists(spark, outer_dir) and not filesystem.exists(
        spark, inner_dir
    )


def test_get_checkpoint_dir_raises_when_unset_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)


def test_recommended_config_preserves_explicit_session_settings(spark):
    with temporary_settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        assert (
            apply_recommended_config(spark).conf.get("spark.sql.files.openCostInBytes")
            == "1m"
        )
