"""Streaming ingestion: load landing files into Bronze and deduplicate a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from eventlayers import schemas
from eventlayers.operators import documents, ingest
from eventlayers.plans.bronze import quarantine_corrupt_documents, get_record_schema
from eventlayers.run import Run
from eventlayers.sources import landing
from eventlayers.sources.tables import ParquetTable
from eventlayers.streaming.batches import StreamConfig
from eventlayers.streaming.state import deduplicate_stream


def ingest_landing_folder(
    landing_folder: str,
    bronze_table: ParquetTable,
    quarantine_table: ParquetTable,
    config: StreamConfig,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each landing file into Bronze exactly once, regardless of the age of its records.

    Each batch is a separate run with its own partition, so a replay overwrites its earlier output.
    """
    if bronze_table.partition_by[-1:] != ("run_id",):
        raise ValueError(
            "Bronze must be partitioned by run_id for a replayed batch to replace itself."
        )

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return documents.parse_documents(
            landing.with_read_order(batch_df), get_record_schema(bronze_table)
        )

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        bronze_table.recover()
        quarantine_corrupt_documents(parsed_df, quarantine_table)
        if batch_time := ingest.get_watermark(parsed_df, "batch_time"):
            records = documents.explode_records(
                parsed_df, landing.SOURCE_METADATA_COLUMNS
            )
            bronze_table.replace_partitions(
                ingest.to_bronze_rows(records, Run.at(batch_time, f"_{batch_id}")),
                cluster=False,
            )

    landing_stream = landing.stream_documents(
        bronze_table.spark, landing_folder, max_files_per_batch
    )
    return config.start(
        landing_stream.withColumn("batch_time", current_timestamp()),
        process_batch,
        prepare=parse_batch,
    )


def get_distinct_changes_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the table of deduplicated changes, partitioned by the batch in which each first appeared."""
    return ParquetTable(spark, folder, schemas.DISTINCT_CHANGES, ("batch_id",))


def deduplicate_changes(
    records: DataFrame, output_table: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Write each change once, regardless of its timestamp format or how late its duplicates arrive."""

    def process_batch(new_changes: DataFrame, batch_id: int) -> None:
        output_table.replace_partitions(
            new_changes.withColumn("batch_id", lit(batch_id)), cluster=False
        )

    changes = ingest.with_cdc_columns(records).select(
        *(name for name in output_table.schema.names if name != "batch_id")
    )
    return config.start(deduplicate_stream(changes), process_batch)
