"""Tests for streaming correctness with out-of-order, failed and replayed micro-batches."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from eventlayers import schemas
from eventlayers.queries import common_sql, streams
from eventlayers.sources.tables import ParquetTable
from eventlayers.streaming import layers, visits
from eventlayers.streaming.batches import StreamConfig, deliveries, replay
from tests.equivalence import assert_same_rows, run_sql, get_reference_sql
from tests.rows import change, make_df, make_bronze_df, at_minute, record, values

CRASH_MESSAGE = "crash made up for the test"

BRONZE_BY_FILE_SQL = f"""
SELECT file_id, pk, user_id, event_type, event_timestamp, updated_at, op, page, amount
FROM {common_sql.bronze_rows(common_sql.RECORDS, "file_id,")}"""


@pytest.fixture
def crash_in_second_batch():
    """Fail the second micro-batch after its writes but before its commit, then restart the stream."""
    original_start, crashes = StreamConfig.start, []

    def start_with_crash(config, stream, apply, **options):
        def apply_and_crash(batch_df, batch_id):
            apply(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError(CRASH_MESSAGE)

        query = original_start(config, stream, apply_and_crash, **options)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            crashes.append(CRASH_MESSAGE in str(error))
            return original_start(config, stream, apply, **options)
        return query

    with patch.object(StreamConfig, "start", start_with_crash):
        yield
    assert crashes == [True]


@pytest.mark.usefixtures("crash_in_second_batch")
@pytest.mark.parametrize(
    "query",
    [
        streams.stream_change_dedup,
        streams.stream_silver_upsert,
        streams.stream_gold_features,
        streams.stream_hourly_activity,
        streams.stream_quality_monitor,
        streams.stream_user_sessions,
        streams.stream_clicks_before_purchase,
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_data, query):
    assert_same_rows(
        query(spark, awkward_data).toArrow(),
        run_sql(get_reference_sql(query), awkward_data),
    )


@pytest.mark.usefixtures("crash_in_second_batch")
def test_landing_files_are_ingested_into_bronze_exactly_once(spark, awkward_data):
    bronze_df = streams.stream_bronze_ingest(spark, awkward_data)
    assert_same_rows(
        bronze_df.drop("run_id").toArrow(), run_sql(BRONZE_BY_FILE_SQL, awkward_data)
    )
    assert bronze_df.select("run_id").distinct().count() == 3


def test_deliveries_assigns_each_row_to_exactly_one_batch(spark):
    df = make_df(
        spark,
        [{"n": n, "at": at_minute(n) if n else None} for n in range(9)],
        "n int, at timestamp",
    )
    batches = [values(batch_df, "n") for batch_df in deliveries(df, col("at"))]
    assert len(batches) == 3 and sum(batches, []) == list(range(9))


def test_tombstones_persist_across_batches(spark, lake):
    versions = [
        ("stays dead", "D", 9),
        ("revived", "D", 1),
        ("stays dead", "U", 5),
        ("revived", "U", 5),
    ]
    change_log = make_bronze_df(
        spark,
        *(
            change(*version, ingestion_ts=at_minute(n))
            for n, version in enumerate(versions)
        ),
    )
    replay(
        change_log,
        col("ingestion_ts"),
        lambda stream, config: layers.maintain_silver(stream, lake.silver, config),
        2,
    )
    assert values(lake.silver.read(), "pk") == ["revived"]


def _make_events_df(spark, *batches):
    rows = [
        record("ann", minute, landed_at=at_minute(n))
        for n, batch in enumerate(batches)
        for minute in batch
    ]
    return make_df(spark, rows, schemas.RAW_CHANGES)


def test_late_events_merge_multi_day_sessions_despite_crash_between_partitions(
    spark, tmp_path
):
    changes_table = visits.get_session_changes_table(spark, str(tmp_path / "changes"))
    sessions_table = visits.get_sessions_table(spark, str(tmp_path / "sessions"))
    duration_minutes = 4 * 24 * 60
    events_df = _make_events_df(
        spark,
        range(0, duration_minutes, 60),
        range(30, duration_minutes, 60),
        [duration_minutes] * 96,
    )
    crashes = []

    def start_with_crash(stream, config):
        with patch.object(
            ParquetTable, "_empty", side_effect=RuntimeError(CRASH_MESSAGE)
        ):
            try:
                visits.maintain_sessions(
                    stream, changes_table, sessions_table, config
                ).awaitTermination()
            except StreamingQueryException as error:
                crashes.append(CRASH_MESSAGE in str(error))
        return visits.maintain_sessions(stream, changes_table, sessions_table, config)

    replay(events_df, col("landed_at"), start_with_crash)
    assert crashes == [True]
    actual = values(
        sessions_table.read(), "session_start", "session_end", "event_count"
    )
    assert actual == [(at_minute(0), at_minute(duration_minutes), 193)]
