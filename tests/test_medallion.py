"""End-to-end tests for the medallion pipeline, failure recovery and the CLI."""

import json
from unittest.mock import patch

import pytest

from eventlayers import Lake, Run, cli
from eventlayers.plans import medallion
from eventlayers.plans.quality import QualityGateError
from tests.rows import list_data_files, make_raw_df, record, values

FIRST, SECOND, THIRD = (Run.at(f"2025-07-0{day}T06:00") for day in (2, 3, 4))

INSERTS = [
    record("ann", page="/home"),
    record("bo", 4, event_type="purchase", amount=19.5),
]
CORRECTIONS = [
    record("ann", op="U", changed=2, page="/home?ref=mail"),
    INSERTS[1] | {"op": "D"},
    record("ann", 9),
]
FINAL_COUNTS = [("ann", 2, 0)]
FINAL_ROWS = {"bronze": 5, "silver": 2, "gold": 3}


def _count_catalog_rows(lake):
    return {layer: getattr(lake, layer).read_by_name().count() for layer in FINAL_ROWS}


def _read_gold_counts(lake, run):
    return values(
        lake.gold.read({(run.day,)}), "user_id", "click_count", "purchase_count"
    )


def test_rerun_is_idempotent_across_all_layers(spark, registered_lake):
    lake = registered_lake
    medallion.run_from_records(make_raw_df(spark, *INSERTS), lake, FIRST)
    medallion.run_from_records(make_raw_df(spark, *CORRECTIONS), lake, SECOND)
    files_before_rerun = list_data_files(lake.bronze.folder), list_data_files(
        lake.silver.folder
    )

    medallion.run_from_records(make_raw_df(spark, *CORRECTIONS), lake, SECOND)

    assert (
        list_data_files(lake.bronze.folder),
        list_data_files(lake.silver.folder),
    ) == files_before_rerun
    assert (
        _read_gold_counts(lake, SECOND) == FINAL_COUNTS
        and _count_catalog_rows(lake) == FINAL_ROWS
    )


@pytest.mark.parametrize(
    "failing_step",
    [
        "eventlayers.plans.silver.merge_pending_runs",
        "eventlayers.sources.catalog.add_partitions",
        "eventlayers.sources.catalog.overwrite_with_nothing",
        "eventlayers.sources.catalog.drop_partitions",
        "eventlayers.plans.gold.write_snapshot",
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(spark, registered_lake, failing_step):
    lake = registered_lake
    medallion.run_from_records(make_raw_df(spark, *INSERTS), lake, FIRST)
    with patch(failing_step, side_effect=OSError("storage is away")), pytest.raises(
        OSError
    ):
        medallion.run_from_records(make_raw_df(spark, *CORRECTIONS), lake, SECOND)
    assert _read_gold_counts(lake, SECOND) == []
    assert medallion.find_unfinished_run(lake) == SECOND

    medallion.run_from_records(make_raw_df(spark, *CORRECTIONS), lake, SECOND)

    assert (
        _read_gold_counts(lake, SECOND) == FINAL_COUNTS
        and _count_catalog_rows(lake) == FINAL_ROWS
    )
    assert values(lake.audit_log.read(), "status") == ["FAILED", "SUCCESS", "SUCCESS"]
    assert medallion.find_unfinished_run(lake) is None


def test_next_run_recovers_killed_run_without_replaying_input(spark, lake):
    medallion.run_from_records(make_raw_df(spark, *INSERTS), lake, FIRST)
    with patch(
        "eventlayers.plans.silver.merge_pending_runs", side_effect=SystemExit
    ), pytest.raises(SystemExit):
        medallion.run_from_records(make_raw_df(spark, *CORRECTIONS), lake, SECOND)
    medallion.run_from_records(make_raw_df(spark), lake, THIRD)
    assert _read_gold_counts(lake, THIRD) == FINAL_COUNTS


def test_failed_quality_gate_blocks_gold_only_when_required(spark, lake):
    same_timestamp_df = make_raw_df(
        spark, record("ann"), record("ann", event_type="purchase")
    )
    with pytest.raises(QualityGateError):
        medallion.run_from_records(same_timestamp_df, lake, FIRST, require_quality=True)
    assert not lake.gold.exists()
    assert medallion.run_from_records(same_timestamp_df, lake, FIRST).rows_out == 1


def test_cli_runs_full_pipeline_and_individual_layers(spark, tmp_path):
    landing_dir = tmp_path / "in"
    lake_root = str(tmp_path / "lake")
    landing_dir.mkdir()

    def run_cli(command, *options):
        return cli.main([command, "--lake", lake_root, *options])

    (landing_dir / "a.json").write_text(json.dumps(INSERTS, indent=2))
    assert (
        run_cli("run", "--landing", str(landing_dir), "--at", "2025-07-02T06:00") == 0
    )
    (landing_dir / "b.jsonl").write_text("\n".join(map(json.dumps, CORRECTIONS)))
    assert (
        run_cli(
            "bronze",
            "--landing",
            str(landing_dir),
            "--at",
            "2025-07-03T06:00",
            "--lookback",
            "all",
        )
        == 0
    )
    assert run_cli("silver") == run_cli("quality", "--require-quality") == 0
    assert run_cli("gold", "--at", "2025-07-03T06:00") == 0
    assert (
        run_cli("backfill", "--first-day", "2025-07-04", "--last-day", "2025-07-04")
        == 0
    )
    assert (
        run_cli(
            "compact", "--horizon", "2025-08-01", "--output", str(tmp_path / "copy")
        )
        == 0
    )

    assert (
        _read_gold_counts(Lake.at(spark, lake_root), SECOND)
        == _read_gold_counts(Lake.at(spark, lake_root), THIRD)
        == FINAL_COUNTS
    )
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 3


def test_cli_preserves_extra_raw_fields(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(
        json.dumps(record("ann", app_version="2", tags=["new"]))
    )
    field_options = ["--extra-fields", "app_version string", "--keep-further-fields"]
    assert (
        cli.main(
            [
                "run",
                "--lake",
                str(tmp_path / "lake"),
                "--landing",
                str(tmp_path / "in"),
                *field_options,
            ]
        )
        == 0
    )
    bronze_row = spark.read.parquet(str(tmp_path / "lake" / "bronze")).first()
    assert (bronze_row.app_version, bronze_row.further_fields) == (
        "2",
        {"tags": '["new"]'},
    )


def test_cli_runs_named_query(spark, small_data, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "null_profile",
                "--data",
                small_data,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
