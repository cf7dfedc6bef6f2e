"""Ingestion and maintenance jobs for the Bronze change log."""

import logging
from collections.abc import Collection
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from eventlayers import schemas
from eventlayers.functions.digests import pack_digests, unpack_digests
from eventlayers.operators import cdc, documents, history, ingest
from eventlayers.run import Run, utc
from eventlayers.scratch import scratch_scope, stage
from eventlayers.sources import landing
from eventlayers.sources.inventory import find_partitions_with_keys, get_run_stats
from eventlayers.sources.journal import Journal
from eventlayers.sources.partitions import folder_of
from eventlayers.sources.tables import ParquetTable

logger = logging.getLogger(__name__)


def _build_lookback_filter(
    bronze: ParquetTable, run: Run, lookback: timedelta | None
) -> Column:
    """Build a predicate for rows within `lookback` of the latest change ingested by any other run."""
    if lookback is None:
        return lit(True)
    latest_updates = (
        stats.newest_update
        for stats in get_run_stats(bronze)
        if stats.run_id != run.run_id
    )
    return ingest.is_within_lookback(
        max(filter(None, latest_updates), default=None), lookback
    )


def _filter_and_observe_skipped(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, Observation]:
    """Return the rows matching `condition` and an Observation that counts skipped rows during the write."""
    observation = Observation()
    return (
        rows.observe(observation, count_if(~condition).alias("rows")).filter(condition),
        observation,
    )


def _report_skipped(
    observation: Observation, run: Run, lookback: timedelta | None
) -> int:
    if skipped_count := observation.get["rows"]:
        logger.warning(
            "Run %s skips %d changes that lie outside its lookback of %s.",
            run.run_id,
            skipped_count,
            lookback,
        )
    return skipped_count


def ingest_records(
    records: DataFrame,
    bronze: ParquetTable,
    run: Run,
    lookback: timedelta | None = None,
    rolled_back_ids: Collection[str] = (),
) -> int:
    """Append records to Bronze and return the number of distinct changes skipped by `lookback`.

    If Bronze does not exist, all records are loaded as is. An unreadable table raises an error, because
    a full reload would duplicate the history. Incremental loads deduplicate the records and append only
    new changes, so reruns are idempotent. Changes found only in rolled-back runs are treated as new.

    Changes of any age are accepted unless `lookback` is set. Note that a single change incorrectly dated
    in the future pushes all later batches outside the lookback window.
    """
    bronze.recover()
    if not bronze.exists():
        bronze.append(ingest.to_bronze_rows(records, run), cluster=False)
        return 0
    with scratch_scope(bronze.spark):
        projected = records.drop(
            *set(records.columns) - {*schemas.BRONZE.names, *bronze.schema.names}
        )
        # Stage before hashing: the records are read several times and are much smaller without the hash columns.
        rows = ingest.to_bronze_rows(stage(projected), run).select(*bronze.schema.names)
        lookback_filter = _build_lookback_filter(bronze, run, lookback)
        changes, observation = _filter_and_observe_skipped(
            ingest.distinct_changes(pack_digests(rows)), lookback_filter
        )
        keys = rows.filter(lookback_filter).select("pk")
        change_log = cdc.exclude_runs(
            bronze.read(find_partitions_with_keys(bronze, keys)), rolled_back_ids
        )
        bronze.append(
            unpack_digests(
                ingest.filter_new_changes(
                    changes, pack_digests(change_log), pack_digests(keys)
                )
            ),
            cluster=False,
        )
    return _report_skipped(observation, run, lookback)


def ingest_by_event_time(records: DataFrame, bronze: ParquetTable, run: Run) -> None:
    """Append records whose event time is after Bronze's high watermark.

    This avoids a shuffle, but is only suitable for feeds that never send late events, updates or deletes.
    """
    bronze.recover()
    watermark = ingest.get_watermark(bronze.read_or_empty(), "event_timestamp")
    rows = ingest.filter_after_watermark(
        ingest.to_bronze_rows(records, run), "event_timestamp", watermark
    )
    bronze.append(rows, cluster=False)


def quarantine_corrupt_documents(parsed: DataFrame, quarantine: ParquetTable) -> None:
    """Quarantine corrupt documents from staged, parsed landing data, skipping any already quarantined."""
    corrupt = documents.select_corrupt_documents(parsed)
    if quarantine.exists() and corrupt.isEmpty():
        return
    quarantine.append_missing(
        landing.with_line_numbers(corrupt, parsed),
        [*landing.SOURCE_METADATA_COLUMNS, "line_no"],
    )


def get_record_schema(bronze: ParquetTable) -> StructType:
    """Return the read schema for raw records: the standard fields plus any extra Bronze columns."""
    extra_fields = [
        field
        for field in bronze.schema
        if field.name not in (*schemas.BRONZE.names, *landing.SOURCE_METADATA_COLUMNS)
    ]
    return StructType([*schemas.RAW_RECORD, *extra_fields])


def get_file_claim_journal(bronze: ParquetTable) -> Journal:
    """Return the journal of landing files claimed by each run. A claim stays open until its files are ingested."""
    return Journal(bronze.spark, bronze.beside("files"), schemas.INGESTED_FILES)


def ingest_landing_folder(
    landing_folder: str,
    bronze: ParquetTable,
    quarantine: ParquetTable,
    run: Run,
    lookback: timedelta | None = None,
) -> int:
    """Ingest all unprocessed landing files and return the number of records skipped by `lookback`.

    Files are tracked by path and must not change after landing. Each run claims its files before writing
    its own partition, so the next run can retry it after a crash without duplicating rows.
    Malformed input never fails the job. To ingest a new optional field, add it to Bronze's schema.
    Existing files are not rewritten and return null for the new column.
    """
    if bronze.partition_by != ("run_id",):
        raise ValueError(
            "Bronze must be partitioned by run_id for an unfinished run to replace itself."
        )
    bronze.recover()
    journal = get_file_claim_journal(bronze)
    skipped_count = sum(
        _ingest_claim(claim, bronze, quarantine, lookback)
        for claim in journal.open_entries()
    )

    existing_partitions = bronze.files_by_folder()
    candidate_ids = (
        f"{run.run_id}_{attempt}" if attempt else run.run_id for attempt in count()
    )
    run_id = next(
        run_id
        for run_id in candidate_ids
        if folder_of((run_id,)) not in existing_partitions
    )
    new_files = landing.list_files(bronze.spark, landing_folder).join(
        journal.rows(journal.closed_entries()), "path", "anti"
    )
    claim = journal.add(
        new_files.withColumn("run_id", lit(run_id)), [run.time.isoformat(), run_id]
    )
    return skipped_count + _ingest_claim(claim, bronze, quarantine, lookback)


def _ingest_claim(
    claim: str,
    bronze: ParquetTable,
    quarantine: ParquetTable,
    lookback: timedelta | None,
) -> int:
    journal = get_file_claim_journal(bronze)
    run_timestamp, run_id = journal.note(claim)
    run = Run(utc(run_timestamp), run_id)
    raw_documents = landing.with_read_order(landing.read_files(journal.rows([claim])))
    with scratch_scope(bronze.spark):
        parsed = stage(
            documents.parse_documents(raw_documents, get_record_schema(bronze))
        )
        quarantine_corrupt_documents(parsed, quarantine)
        rows = ingest.to_bronze_rows(
            documents.explode_records(parsed, landing.SOURCE_METADATA_COLUMNS), run
        )
        rows, observation = _filter_and_observe_skipped(
            rows, _build_lookback_filter(bronze, run, lookback)
        )
        bronze.replace_partitions(rows, cluster=False)
    journal.close(claim)
    return _report_skipped(observation, run, lookback)


def validate_records(
    records: DataFrame, accepted: ParquetTable, rejected: ParquetTable
) -> None:
    """Append valid records to `accepted` and invalid records, with all their `reasons`, to `rejected`."""
    validated = ingest.with_rejection_reasons(records)
    rejected.append(validated.filter(col("reasons") != ""))
    accepted.append(validated.filter(col("reasons") == ""), cluster=False)


def write_compacted_copy(
    bronze: ParquetTable, folder: str, horizon: datetime
) -> ParquetTable:
    """Copy the change log to a new table partitioned by event date, compacting history before `horizon`."""
    target = ParquetTable(bronze.spark, folder, bronze.schema, ("event_date",))
    if target.exists():
        raise FileExistsError(
            f"A compacted copy needs a new folder, but {folder!r} exists."
        )
    target.append(history.compact(bronze.read(), horizon))
    return target
