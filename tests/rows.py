"""Test helpers for building input rows and inspecting results and data files."""

from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from eventlayers import schemas
from eventlayers.run import utc
from eventlayers.sources.tables import ParquetTable

START = utc("2025-07-01T12:00:00")


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def change(
    pk: str,
    op: str | None = "I",
    changed: float | None = 0,
    happened: float | None = 0,
    **fields,
) -> dict:
    """Build a Bronze CDC row. `changed` (update time) and `happened` (event time) are minutes from `START`."""
    event_time = None if happened is None else at_minute(happened)
    return {
        "pk": pk,
        "user_id": "ann",
        "event_type": "click",
        "op": op,
        "updated_at": None if changed is None else at_minute(changed),
        "event_timestamp": event_time,
        "event_date": event_time and event_time.date(),
        "feature_hash": f"{pk}-{op}-{changed}",
        "run_id": "20250701_120000",
        "ingestion_ts": START,
    } | fields


def make_bronze_df(spark: SparkSession, *changes: dict) -> DataFrame:
    return make_df(spark, changes, schemas.BRONZE)


def make_silver_df(spark: SparkSession, *changes: dict) -> DataFrame:
    return make_df(spark, changes, schemas.SILVER)


def record(
    user: str | None,
    happened: float = 0,
    op: str | None = "I",
    changed: float | None = None,
    **fields,
) -> dict:
    """Build a raw input record. `happened` (event time) and `changed` (update time) are minutes from `START`."""
    return {
        "user_id": user,
        "event_type": "click",
        "timestamp": at_minute(happened).isoformat(),
        "op": op,
        "updated_at": None if changed is None else at_minute(changed).isoformat(),
    } | fields


def make_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, records, schemas.RAW_RECORD)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or multiple columns as tuples, sorted by string representation."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    return sorted((row[0] if len(columns) == 1 else row for row in rows), key=str)


def list_data_files(folder: str) -> set[str]:
    """Return relative data file paths. Spark uses new file names on each write, so unchanged paths mean no rewrite."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def crash_during_swap(target_table: ParquetTable) -> AbstractContextManager:
    """Simulate a crash after the old partitions of `target_table` are deleted, before any new ones are in place."""
    original_swap = ParquetTable._swap

    def fail_mid_swap(table, df, scope, cluster):
        if table.folder != target_table.folder:
            return original_swap(table, df, scope, cluster)
        original_swap(table, df.limit(0), scope, cluster)
        raise OSError("killed")

    return patch.object(ParquetTable, "_swap", fail_mid_swap)
