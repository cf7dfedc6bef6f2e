"""Tests for the data quality report and the quality gate that runs before publishing to Gold."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from eventlayers import Run
from eventlayers.operators import quality
from eventlayers.plans.quality import (
    QualityGateError,
    check_silver,
    publish_validated_snapshot,
    get_quarantine_table,
)
from eventlayers.sources.dataset import load
from tests.equivalence import assert_same_rows
from tests.rows import change, make_silver_df, values

RUN = Run.at("2025-07-02T06:00")


def _read_report(lake):
    (file,) = Path(lake.quality_report.folder).glob("*.json")
    return json.loads(file.read_text())


def test_report_is_overwritten_with_single_nested_record(spark, lake):
    lake.silver.append(make_silver_df(spark, change("a"), change("b", happened=1)))
    assert check_silver(lake.silver, lake.quality_report, Run.at("2025-07-01"))
    lake.silver.append(make_silver_df(spark, change("c", user_id=None)))
    assert not check_silver(lake.silver, lake.quality_report, RUN)

    report = _read_report(lake)
    assert report["null_checks"]["user_id"] == {"null_count": 1, "null_percent": 33.33}
    assert (report["distinct_users"], report["checked_at"]) == (
        2,
        "2025-07-02T06:00:00.000000Z",
    )


def test_empty_table_passes_quality_checks(spark, lake):
    lake.silver.append(make_silver_df(spark))
    assert check_silver(lake.silver, lake.quality_report, RUN)
    assert _read_report(lake)["null_checks"]["event_type"]["null_percent"] == 0.0


def test_duplicate_check_counts_groups_and_accepts_custom_key(spark):
    df = make_silver_df(
        spark,
        change("a"),
        change("b", event_type="purchase"),
        change("c", event_type="view"),
    )
    assert quality.compute_quality_summary(df).first().duplicate_records == 1
    assert (
        quality.compute_quality_summary(
            df, duplicate_key=[*quality.DUPLICATE_KEY, "event_type"]
        )
        .first()
        .passed
    )


def test_null_percent_rounds_half_to_even(spark):
    df = make_silver_df(spark, change("a", user_id=None), *[change("b")] * 799)
    assert (
        quality.compute_quality_summary(df).first().null_checks["user_id"].null_percent
        == 0.12
    )


def test_missing_and_mistyped_columns_fail_only_schema_check_but_block_publish(
    spark, lake
):
    df = (
        make_silver_df(spark, change("a"))
        .drop("run_id")
        .withColumns({"updated_at": lit("noon"), "note": lit(1)})
    )
    df.write.partitionBy(*lake.silver.partition_by).parquet(lake.silver.folder)
    assert not check_silver(lake.silver, lake.quality_report, RUN)
    findings = {
        finding["column_name"]: finding["status"]
        for finding in _read_report(lake)["schema_findings"]
    }
    assert findings == {"run_id": "missing", "updated_at": "mistyped", "note": "extra"}
    assert _read_report(lake)["passed"] and not _read_report(lake)["schema_passed"]
    with pytest.raises(QualityGateError):
        publish_validated_snapshot(lake.silver, lake.gold, lake.quality_report, RUN)


def test_quality_gate_blocks_publish_until_invalid_rows_are_quarantined(
    spark, lake, tmp_path
):
    lake.silver.append(
        make_silver_df(
            spark, change("a"), change("a"), change("timeless", happened=None)
        )
    )
    with pytest.raises(QualityGateError):
        publish_validated_snapshot(lake.silver, lake.gold, lake.quality_report, RUN)
    assert not lake.gold.exists() and not _read_report(lake)["passed"]

    quarantine = get_quarantine_table(lake.silver, str(tmp_path / "set_aside"))
    for _ in range(2):
        publish_validated_snapshot(
            lake.silver, lake.gold, lake.quality_report, RUN, quarantine
        )
    assert values(quarantine.read(), "pk", "reason") == [
        ("a", "duplicate"),
        ("timeless", "null_value"),
    ]
    assert (
        values(lake.gold.read(), "click_count") == [1] and _read_report(lake)["passed"]
    )


def test_valid_rows_pass_quality_gate_with_empty_quarantine(spark, lake, tmp_path):
    lake.silver.append(make_silver_df(spark, change("a")))
    quarantine = get_quarantine_table(lake.silver, str(tmp_path / "set_aside"))
    assert (
        publish_validated_snapshot(
            lake.silver, lake.gold, lake.quality_report, RUN, quarantine
        ).rows_out
        == 1
    )
    assert quarantine.read().isEmpty()


def test_split_by_quality_preserves_all_rows_with_many_duplicates(spark, awkward_data):
    df = load(spark, awkward_data, "silver_events").union(
        make_silver_df(spark, *[change("copied")] * 20_003)
    )
    valid_df, invalid_df = quality.split_by_quality(df)
    assert quality.compute_quality_summary(valid_df).first().passed
    assert_same_rows(valid_df.union(invalid_df.drop("reason")).toArrow(), df.toArrow())
