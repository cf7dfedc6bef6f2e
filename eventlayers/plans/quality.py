"""Data quality checks for Silver and the quality gate for publishing to Gold."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StringType, StructType

from eventlayers import schemas
from eventlayers.operators import quality
from eventlayers.plans.audit import SnapshotMetrics
from eventlayers.plans.gold import write_snapshot
from eventlayers.run import Run
from eventlayers.scratch import scratch_scope
from eventlayers.sources.records import JsonReport, Record
from eventlayers.sources.tables import ParquetTable


class QualityGateError(RuntimeError):
    """Raised when Silver fails its quality checks and nothing is published."""


def _read_and_check_schema(silver: ParquetTable) -> tuple[DataFrame, list[Record]]:
    """Return Silver's rows and any differences between its stored and declared schemas."""
    silver.require_whole()
    stored_schema = silver.stored_schema()
    schema_findings = [
        finding
        for finding in quality.compare_schema(stored_schema, silver.schema)
        if finding["status"] != "ok"
    ]
    # Use the stored type on a type mismatch, since the declared type could not decode the column.
    read_schema = StructType(
        [
            stored_schema[field.name] if field.name in stored_schema.names else field
            for field in silver.schema
        ]
    )
    return replace(silver, schema=read_schema).read(), schema_findings


def _write_quality_report(
    rows: DataFrame, schema_findings: list[Record], report: JsonReport, run: Run
) -> bool:
    summary = quality.compute_quality_summary(rows).first().asDict(recursive=True)
    schema_passed = all(finding["status"] == "extra" for finding in schema_findings)
    report.replace(
        summary
        | {
            "checked_at": run.time,
            "schema_findings": schema_findings,
            "schema_passed": schema_passed,
        }
    )
    return summary["passed"] and schema_passed


def check_silver(silver: ParquetTable, report: JsonReport, run: Run) -> bool:
    """Validate Silver, overwrite the report and return whether both the data and schema checks passed.

    `passed` covers the null and duplicate checks. `schema_passed` is false for missing columns or type
    mismatches; extra columns are allowed. Failed checks are reported without raising.
    """
    return _write_quality_report(*_read_and_check_schema(silver), report, run)


def get_quarantine_table(silver: ParquetTable, folder: str) -> ParquetTable:
    """Return the table of Silver rows excluded from each daily snapshot, with their rejection reason."""
    schema = schemas.extend_schema(
        silver.schema, reason=StringType(), training_date=DateType()
    )
    return ParquetTable(silver.spark, folder, schema, ("training_date",))


def publish_validated_snapshot(
    silver: ParquetTable,
    gold: ParquetTable,
    report: JsonReport,
    run: Run,
    quarantine: ParquetTable | None = None,
) -> SnapshotMetrics:
    """Write the daily snapshot from rows that pass the quality checks, or raise `QualityGateError`.

    If a `quarantine` table is given, failing rows are written to it and the remaining rows are revalidated.
    Silver itself is never modified.
    """
    with scratch_scope(silver.spark):
        rows, schema_findings = _read_and_check_schema(silver)
        passed = _write_quality_report(rows, schema_findings, report, run)
        if quarantine:
            rejected_rows = quarantine.read(partitions=())
            if not passed:
                rows, rejected_rows = quality.split_by_quality(rows)
                passed = _write_quality_report(rows, schema_findings, report, run)
            rejected_rows = rejected_rows.withColumn("training_date", lit(run.day))
            quarantine.replace_partitions(rejected_rows, [(run.day,)], cluster=False)
        if not passed:
            raise QualityGateError(f"Silver failed its checks; see {report.folder}.")
        return write_snapshot(rows, gold, run.day)
