"""Table definitions for each layer and the directory layout of the data lake."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from eventlayers import schemas
from eventlayers.sources.records import JsonLog, JsonReport
from eventlayers.sources.tables import ParquetTable


def bronze_table(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    extra_fields: Iterable[StructField] = (),
) -> ParquetTable:
    """Return the append-only change log, partitioned by `run_id` so that reading a single run is cheap."""
    return ParquetTable(
        spark, folder, StructType([*schemas.BRONZE, *extra_fields]), ("run_id",), name
    )


def corrupt_documents_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the quarantine table, which stores malformed input and its source for inspection and replay."""
    return ParquetTable(spark, folder, schemas.CORRUPT_DOCUMENTS)


def silver_table(
    spark: SparkSession, folder: str, name: str | None = None
) -> ParquetTable:
    """Return the table holding the current version of each event, partitioned by type and date."""
    return ParquetTable(
        spark, folder, schemas.SILVER, schemas.SILVER_PARTITIONING, name
    )


def gold_table(
    spark: SparkSession, folder: str, name: str | None = None
) -> ParquetTable:
    """Return the user feature table, with one snapshot per training date."""
    return ParquetTable(spark, folder, schemas.GOLD, ("training_date",), name)


def audit_log(spark: SparkSession, folder: str) -> JsonLog:
    """Return the audit log, with one record per Gold publish attempt."""
    return JsonLog(spark, folder, schemas.AUDIT)


def quality_report(spark: SparkSession, folder: str) -> JsonReport:
    """Return the report holding the latest Silver data quality results."""
    return JsonReport(spark, folder, schemas.QUALITY_REPORT)


@dataclass(frozen=True)
class Lake:
    """The tables, logs and reports that an end-to-end pipeline run reads and writes."""

    bronze: ParquetTable
    corrupt_documents: ParquetTable
    silver: ParquetTable
    merged_runs: JsonLog
    undone_runs: JsonLog
    quality_report: JsonReport
    gold: ParquetTable
    audit_log: JsonLog
    erasures: JsonLog

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        extra_fields: Iterable[StructField] = (),
    ) -> Lake:
        """Return a lake with the standard layout under `root`. If `database` is set, layers are also catalog tables.

        Bronze also stores the raw `extra_fields`. Include `schemas.FURTHER_FIELDS` to capture all undeclared fields.
        """

        def qualify_name(table: str) -> str | None:
            return f"{database}.{table}" if database else None

        return cls(
            bronze=bronze_table(
                spark, f"{root}/bronze", qualify_name("bronze_events"), extra_fields
            ),
            corrupt_documents=corrupt_documents_table(
                spark, f"{root}/corrupt_documents"
            ),
            silver=silver_table(spark, f"{root}/silver", qualify_name("silver_events")),
            merged_runs=JsonLog(spark, f"{root}/merged_runs", schemas.MERGED_RUNS),
            undone_runs=JsonLog(spark, f"{root}/undone_runs", schemas.ROLLED_BACK_RUNS),
            quality_report=quality_report(spark, f"{root}/quality_report"),
            gold=gold_table(spark, f"{root}/gold", qualify_name("gold_user_features")),
            audit_log=audit_log(spark, f"{root}/audit_log"),
            erasures=JsonLog(spark, f"{root}/erasures", schemas.ERASURES),
        )

    def register(self) -> None:
        """Register the named layers in the catalog and recover any partitions left unregistered by a crash."""
        for layer in (self.bronze, self.silver, self.gold):
            if layer.name:
                layer.register()
