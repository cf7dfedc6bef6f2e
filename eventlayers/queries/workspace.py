"""Temporary output locations and fixed run times for the named queries."""

from collections.abc import Iterable
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from eventlayers.lake import Lake
from eventlayers.run import Run
from eventlayers.scratch import create_scratch_dir
from eventlayers.sources import archive, catalog
from eventlayers.sources.dataset import load
from eventlayers.sources.tables import ParquetTable

# Each dataset table is a snapshot as of a different time. These are the next runs after those snapshots.
SILVER_RUN = Run.at("2025-06-30T06:00:00")
BRONZE_RUN = Run.at("2025-07-28T06:00:00")
INGEST_RUN = Run.at("2025-08-04T06:00:00")


def make_temp_path(spark: SparkSession, name: str) -> str:
    """Return a scratch path that does not exist yet."""
    return f"{create_scratch_dir(spark, 'table')}/{name}"


def create_temp_database(spark: SparkSession) -> str:
    """Create a uniquely named database to isolate a query's tables, and return its name."""
    database = f"eventlayers_{uuid4().hex}"
    catalog.create_database(spark, database, make_temp_path(spark, "database"))
    return database


def create_temp_lake(
    spark: SparkSession,
    *,
    registered: bool = False,
    extra_fields: Iterable[StructField] = (),
) -> Lake:
    """Create an empty lake. If `registered` is true, its layers are catalog tables."""
    return Lake.at(
        spark,
        create_scratch_dir(spark, "lake"),
        create_temp_database(spark) if registered else None,
        extra_fields,
    )


def make_temp_table(
    df: DataFrame, name: str, partition_by: tuple[str, ...] = ()
) -> ParquetTable:
    """Define a temporary table with the schema of `df`, without writing any data."""
    return ParquetTable(
        df.sparkSession, make_temp_path(df.sparkSession, name), df.schema, partition_by
    )


def register_in_temp_database(table: ParquetTable, name: str) -> ParquetTable:
    """Register an existing table in a new temporary database and return the registered table."""
    registered_table = replace(
        table, name=f"{create_temp_database(table.spark)}.{name}"
    )
    registered_table.register()
    return registered_table


def restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the dataset's archived files to a temporary landing directory and return its path."""
    landing_dir = create_scratch_dir(spark, "landing")
    archive.restore_files(load(spark, data_dir, "raw_files"), landing_dir)
    return landing_dir
