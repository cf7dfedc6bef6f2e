"""Load input tables from a dataset directory, where each is stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from eventlayers import schemas
from eventlayers.sources.tables import ParquetTable

TABLE_SCHEMAS = {
    "raw_files": schemas.RAW_FILES,
    "raw_changes": schemas.RAW_CHANGES,
    "enriched_events": schemas.ENRICHED_EVENTS,
    "bronze_events": schemas.BRONZE,
    "silver_events": schemas.SILVER,
    "audit_runs": schemas.AUDIT,
}


def get_input_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    return ParquetTable(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return get_input_table(spark, data_dir, name).read()
