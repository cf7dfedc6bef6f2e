"""End-to-end medallion pipeline runs: initial load, scheduled runs and failure recovery."""

from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from eventlayers.functions.aggregates import total
from eventlayers.lake import Lake
from eventlayers.operators.features import COUNT_COLUMNS
from eventlayers.plans import medallion
from eventlayers.plans.bronze import get_file_claim_journal
from eventlayers.queries.ingestion import LOOKBACK
from eventlayers.queries.workspace import (
    INGEST_RUN,
    restore_landing_folder,
    create_temp_lake,
)
from eventlayers.run import Run
from eventlayers.scratch import create_scratch_dir, stage
from eventlayers.sources.archive import restore_files
from eventlayers.sources.dataset import load

DRILL_RUNS = tuple(Run.at(day) for day in ("2025-07-30", "2025-08-02", "2025-08-05"))
SCHEDULED_RUNS = tuple(
    Run.at(f"2025-{day}T06:00") for day in ("07-30", "08-02", "08-04", "08-05")
)

# No file system is registered for this URI scheme, so using it simulates a Silver storage outage.
_UNREACHABLE_FOLDER = "unreachable://silver"


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON files into an empty lake and return Gold with the quality check result."""
    lake = create_temp_lake(spark, registered=True)
    medallion.run_from_landing_folder(
        restore_landing_folder(spark, data_dir), lake, INGEST_RUN
    )
    return lake.gold.read_by_name().withColumn(
        "quality_passed", lit(lake.quality_report.read().first().passed)
    )


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold after a scheduled run loads a new batch into existing Bronze and Silver tables."""
    lake = create_temp_lake(spark)
    lake.bronze.append_copy(load(spark, data_dir, "bronze_events"))
    lake.silver.append_copy(load(spark, data_dir, "silver_events"))
    medallion.run_from_records(
        load(spark, data_dir, "raw_changes"), lake, INGEST_RUN, LOOKBACK
    )
    return lake.gold.read()


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots of three runs. The second fails on a Silver storage outage and is restarted."""
    records = load(spark, data_dir, "raw_changes")
    lake = create_temp_lake(spark)
    outage_lake = replace(lake, silver=replace(lake.silver, folder=_UNREACHABLE_FOLDER))

    def run_pipeline(run: Run, target_lake: Lake) -> None:
        medallion.run_from_records(
            records.filter(col("landed_at") < run.time), target_lake, run
        )

    first_run, second_run, third_run = DRILL_RUNS
    run_pipeline(first_run, lake)
    with suppress(Py4JJavaError):
        run_pipeline(second_run, outage_lake)
    run_pipeline(medallion.find_unfinished_run(lake), lake)
    run_pipeline(third_run, lake)
    return lake.gold.read().select(
        "training_date",
        "user_id",
        *COUNT_COLUMNS,
        "last_event_timestamp",
        "days_since_last_event",
    )


def _summarize_run(run: Run, lake: Lake, prior_corrupt_count: int) -> DataFrame:
    """Return one row with the run's ingestion counts and each layer's row count after the run."""
    claim_journal = get_file_claim_journal(lake.bronze)
    is_current_run = col("run_id") == run.run_id
    row_count = count("*")
    metric_dfs = [
        claim_journal.rows(claim_journal.closed_entries()).agg(
            count_if(is_current_run).alias("new_files")
        ),
        lake.bronze.read_by_name()
        .filter(is_current_run)
        .agg(row_count.alias("appended_rows")),
        lake.corrupt_documents.read().agg(
            (row_count - prior_corrupt_count).alias("corrupt_documents")
        ),
        lake.bronze.read_by_name().agg(row_count.alias("bronze_rows")),
        lake.silver.read_by_name().agg(row_count.alias("silver_rows")),
        lake.gold.read_by_name({(run.day,)}).agg(
            row_count.alias("gold_users"),
            F.sum("click_count").alias("clicks"),
            F.sum("purchase_count").alias("purchases"),
        ),
    ]
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return stage(
        counts.agg(
            lit(run.run_id).alias("run_id"),
            *(total(name).alias(name) for name in counts.columns),
        )
    )


def medallion_new_file_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion and layer row counts for each of four scheduled runs on a growing landing folder."""
    pending_files = load(spark, data_dir, "raw_files")
    landing_dir = create_scratch_dir(spark, "landing")
    lake = create_temp_lake(spark, registered=True)
    run_summaries = []
    for run in SCHEDULED_RUNS:
        restore_files(pending_files.filter(col("landed_at") < run.time), landing_dir)
        pending_files = pending_files.filter(col("landed_at") >= run.time)
        prior_corrupt_count = lake.corrupt_documents.read_or_empty().count()
        medallion.run_from_landing_folder(landing_dir, lake, run)
        run_summaries.append(_summarize_run(run, lake, prior_corrupt_count))
    return reduce(DataFrame.union, run_summaries)
