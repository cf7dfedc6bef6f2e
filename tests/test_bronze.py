"""Tests for bronze ingestion and change log compaction."""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StringType

from eventlayers import Run, schemas
from eventlayers.operators import cdc, history
from eventlayers.plans import bronze
from eventlayers.queries import ingestion
from eventlayers.sources.dataset import get_input_table, load
from eventlayers.sources.tables import ParquetTable
from tests import awkward_dataset
from tests.equivalence import assert_same_rows
from tests.rows import list_data_files, make_raw_df, at_minute, record, values

FIRST, SECOND, THIRD = (Run.at(at_minute(minute)) for minute in (600, 700, 800))


def test_late_update_is_ingested_and_rerun_is_idempotent(spark, lake):
    bronze.ingest_records(
        make_raw_df(spark, record("ann"), record("bo", 90)), lake.bronze, FIRST
    )
    initial_files = list_data_files(lake.bronze.folder)
    update = record("ann", op="U", changed=30)
    for run in (SECOND, SECOND, THIRD):
        bronze.ingest_records(
            make_raw_df(spark, record("ann"), update, update), lake.bronze, run
        )

    expected = [
        ("ann", "I", FIRST.run_id),
        ("ann", "U", SECOND.run_id),
        ("bo", "I", FIRST.run_id),
    ]
    assert values(lake.bronze.read(), "user_id", "op", "run_id") == expected
    assert initial_files < list_data_files(lake.bronze.folder)


@pytest.mark.parametrize(
    ("lookback", "admitted"),
    [(timedelta(hours=1), ["edge"]), (None, ["edge", "old", "timeless"])],
)
def test_lookback_boundary_is_inclusive(spark, lake, lookback, admitted):
    bronze.ingest_records(make_raw_df(spark, record("newest", 60)), lake.bronze, FIRST)
    late_df = make_raw_df(
        spark,
        record("edge", 0),
        record("old", -0.01),
        record("timeless", timestamp="unknown"),
    )
    assert bronze.ingest_records(late_df, lake.bronze, SECOND, lookback) == 3 - len(
        admitted
    )
    assert values(lake.bronze.read({(SECOND.run_id,)}), "user_id") == admitted


def test_future_dated_event_does_not_block_next_run(spark, lake):
    bronze.ingest_records(
        make_raw_df(spark, record("ann", timestamp="2026-03-01T00:00:00Z")),
        lake.bronze,
        FIRST,
    )
    assert (
        bronze.ingest_records(
            make_raw_df(spark, record("bo"), record("cy")), lake.bronze, SECOND
        )
        == 0
    )
    assert values(lake.bronze.read(), "user_id") == ["ann", "bo", "cy"]


@pytest.mark.parametrize(
    "failing_step", ["tables.ParquetTable.replace_partitions", "journal.Journal.close"]
)
def test_landing_files_are_ingested_exactly_once_after_crash(
    lake, tmp_path, failing_step
):
    def write_and_ingest(file_name, user_id, run):
        (tmp_path / "in" / file_name).write_text(json.dumps(record(user_id)))
        bronze.ingest_landing_folder(
            str(tmp_path / "in"), lake.bronze, lake.corrupt_documents, run
        )

    (tmp_path / "in").mkdir()
    write_and_ingest("a [1] 100%.json", "ann", FIRST)
    with patch(
        f"eventlayers.sources.{failing_step}", side_effect=SystemExit
    ), pytest.raises(SystemExit):
        write_and_ingest("b.jsonl", "bo", SECOND)
    write_and_ingest("a [1] 100%.json", "never read", THIRD)
    write_and_ingest("copy.json", "ann", FIRST)

    expected = [
        ("ann", FIRST.run_id),
        ("ann", f"{FIRST.run_id}_1"),
        ("bo", SECOND.run_id),
    ]
    assert values(lake.bronze.read(), "user_id", "run_id") == expected


def test_undeclared_fields_are_preserved_at_any_depth(spark, tmp_path):
    def flatten_json(path, value):
        if isinstance(value, dict | list):
            for key, child in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from flatten_json([*path, str(key)], child)
        elif value is not None:
            yield ".".join(path), value if isinstance(value, str) else json.dumps(value)

    undeclared_json = r"""{"v": "old", "v": "1", "Page": "'q", "": "", "n": null, "é\n": "[\"{\\",
        "big": 12345678901234567890123,
        "context": {"w": 1, "w": 2.5, "e": {}, "deep": [[true, null, {"'x": "null"}], []]}, "tags": ["a", "{}"]}"""
    content = f'[{{"user_id": "ann", "source": "upstream", "pk": "own", {undeclared_json[1:]}, {{"amount": "7 EUR", "v": 3}}]'
    files = [
        {
            "file_id": 1,
            "file_path": "a.json",
            "landed_at": at_minute(0),
            "content": content,
        }
    ]
    fields_df = ingestion.bronze_undeclared_fields(
        spark, awkward_dataset.write(tmp_path, {"raw_files": files})
    )
    assert values(fields_df, "field_path", "field_value") == sorted(
        [*flatten_json([], json.loads(undeclared_json)), ("v", "3")], key=str
    )


def test_event_time_watermark_is_exclusive_after_initial_load(spark, lake):
    initial_records = [record("a", 10), record("timeless", timestamp=None)]
    bronze.ingest_by_event_time(
        make_raw_df(spark, *initial_records), lake.bronze, FIRST
    )
    for run in (SECOND, THIRD):
        bronze.ingest_by_event_time(
            make_raw_df(spark, *initial_records, record("tie", 10), record("b", 11)),
            lake.bronze,
            run,
        )
    assert values(lake.bronze.read(), "user_id") == ["a", "b", "timeless"]


def test_unreadable_bronze_table_raises_instead_of_reloading(spark, lake):
    corrupt_file = Path(lake.bronze.folder, "run_id=20250101_000000", "part-0.parquet")
    corrupt_file.parent.mkdir(parents=True)
    # Synthetic file that is deliberately not valid Parquet.
    corrupt_file.write_text("no footer in here")
    with pytest.raises(Py4JJavaError):
        bronze.ingest_records(make_raw_df(spark, record("ann")), lake.bronze, FIRST)
    assert len(list_data_files(lake.bronze.folder)) == 1


def test_rerun_does_not_duplicate_quarantined_documents(lake, tmp_path):
    (tmp_path / "in").mkdir()
    # Two identical synthetic files, deliberately truncated.
    for file_name in ("a.json", "b.json"):
        (tmp_path / "in" / file_name).write_text(f"[{json.dumps(record('ann'))}, {{")
    for run in (FIRST, SECOND):
        bronze.ingest_landing_folder(
            str(tmp_path / "in"), lake.bronze, lake.corrupt_documents, run
        )
    assert [
        Path(path).name for path in values(lake.corrupt_documents.read(), "file_path")
    ] == ["a.json", "b.json"]
    assert lake.bronze.read().isEmpty()


def test_schema_evolution_reads_new_column_as_null_in_older_files(
    registered_lake, tmp_path
):
    lake = registered_lake
    landing_dir = tmp_path / "in"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text(json.dumps(record("ann", app_version="1")))
    bronze.ingest_landing_folder(
        str(landing_dir), lake.bronze, lake.corrupt_documents, FIRST
    )
    initial_files = list_data_files(lake.bronze.folder)

    (landing_dir / "b.json").write_text(json.dumps(record("bo", app_version="2")))
    evolved_table = replace(
        lake.bronze,
        schema=schemas.extend_schema(schemas.BRONZE, app_version=StringType()),
    )
    bronze.ingest_landing_folder(
        str(landing_dir), evolved_table, lake.corrupt_documents, SECOND
    )

    assert values(evolved_table.read_by_name(), "user_id", "app_version") == [
        ("ann", None),
        ("bo", "2"),
    ]
    assert initial_files < list_data_files(evolved_table.folder)


def test_union_of_accepted_and_rejected_rows_equals_input(
    spark, awkward_data, tmp_path
):
    raw_df = load(spark, awkward_data, "raw_changes")
    accepted_table = ParquetTable(spark, str(tmp_path / "accepted"), raw_df.schema)
    rejected_table = ParquetTable(
        spark,
        str(tmp_path / "rejected"),
        schemas.extend_schema(raw_df.schema, reasons=StringType()),
    )
    bronze.validate_records(raw_df, accepted_table, rejected_table)
    assert_same_rows(
        accepted_table.read().union(rejected_table.read().drop("reasons")).toArrow(),
        raw_df.toArrow(),
    )


def test_compaction_preserves_state_and_is_idempotent(spark, awkward_data, tmp_path):
    log_table = get_input_table(spark, awkward_data, "bronze_events")
    horizon = ingestion.COMPACTION_HORIZON
    compacted_df = bronze.write_compacted_copy(
        log_table, str(tmp_path / "copy"), horizon
    ).read()
    assert compacted_df.count() < log_table.read().count()
    assert_same_rows(
        cdc.get_live_events(compacted_df).toArrow(),
        cdc.get_live_events(log_table.read()).toArrow(),
    )
    assert_same_rows(
        history.compact(compacted_df, horizon).toArrow(), compacted_df.toArrow()
    )
    with pytest.raises(FileExistsError):
        bronze.write_compacted_copy(log_table, str(tmp_path / "copy"), horizon)


def test_preview_returns_ten_model_input_rows(spark, small_data):
    preview_df = ingestion.model_input_preview(spark, small_data)
    assert preview_df.count() == 10
    assert preview_df.exceptAll(ingestion.model_inputs(spark, small_data)).isEmpty()
