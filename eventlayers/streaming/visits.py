"""Streaming sessionization and click-to-purchase attribution for out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when
from pyspark.sql.types import BooleanType, LongType
from pyspark.sql.streaming import StreamingQuery

from eventlayers import schemas
from eventlayers.functions.events import is_click, is_purchase
from eventlayers.functions.times import (
    DAY,
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from eventlayers.operators.commerce import clicks_before_purchases
from eventlayers.operators.ingest import EVENT_KEY_COLUMNS, filter_complete_events
from eventlayers.operators.keys import filter_by_keys
from eventlayers.operators.sessions import (
    SESSION_GAP,
    merge_partial_sessions,
    build_partial_sessions,
)
from eventlayers.scratch import stage
from eventlayers.sources.tables import ParquetTable
from eventlayers.streaming.batches import StreamConfig
from eventlayers.streaming.state import deduplicate_stream

CLICK_LOOKBACK = timedelta(minutes=30)

_SESSION_KEY = ["user_id", "session_start"]


def _get_user_days_in_range(
    events: DataFrame, lookback: timedelta, lookahead: timedelta, date_column: str
) -> DataFrame:
    """Return a (`user_id`, `date_column`) row for each date from `lookback` before each event to `lookahead` after it."""
    dates = sequence(
        utc_date(shift_timestamp("event_timestamp", -lookback)),
        utc_date(shift_timestamp("event_timestamp", lookahead)),
    )
    return events.select("user_id", explode(dates).alias(date_column))


def get_sessions_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the sessions table, partitioned by `start_date`, which is null for sessions longer than a day (bots).

    Any session near an event is therefore in the partitions of the last few days or in the null partition.
    """
    return ParquetTable(spark, folder, schemas.SESSIONS, ("start_date",))


def get_session_changes_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the changelog table of the sessions each batch added (`is_added`) and those they replaced."""
    schema = schemas.extend_schema(
        schemas.SESSIONS, is_added=BooleanType(), batch_id=LongType()
    )
    return ParquetTable(spark, folder, schema, ("batch_id",))


def _compute_session_changes(
    new_events: DataFrame, sessions_table: ParquetTable, gap: timedelta
) -> DataFrame:
    candidate_partitions = sessions_table.partitions_of(
        _get_user_days_in_range(new_events, DAY + gap, gap, "start_date")
    ) | {(None,)}
    existing_sessions = filter_by_keys(
        sessions_table.read(candidate_partitions), new_events, ["user_id"]
    )
    is_at_most_one_day = micros_between("session_start", "session_end") <= to_micros(
        DAY
    )
    merged_sessions = (
        merge_partial_sessions(
            existing_sessions.drop("start_date").unionByName(
                build_partial_sessions(new_events, gap)
            ),
            gap,
        )
        .withColumn("start_date", when(is_at_most_one_day, utc_date("session_start")))
        .select(*existing_sessions.columns)
    )
    signed_sessions = existing_sessions.withColumn("sign", lit(-1)).union(
        merged_sessions.withColumn("sign", lit(1))
    )
    changed_sessions = (
        signed_sessions.groupBy(*existing_sessions.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
    return changed_sessions.withColumn("is_added", col("sign") > 0)


def maintain_sessions(
    records: DataFrame,
    changes_table: ParquetTable,
    sessions_table: ParquetTable,
    config: StreamConfig,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a sessions table, including open sessions. A late event may extend a session or merge two.

    Merging events into sessions is not idempotent, so each batch first logs its changes to
    `changes_table`. A replay reapplies the logged changes instead of recomputing them.
    """

    def process_batch(new_events: DataFrame, batch_id: int) -> None:
        sessions_table.recover()
        if changes_table.read({(batch_id,)}).isEmpty():
            new_changes = _compute_session_changes(new_events, sessions_table, gap)
            changes_table.replace_partitions(
                new_changes.withColumn("batch_id", lit(batch_id)), cluster=False
            )
        changes = changes_table.read({(batch_id,)})
        sessions_table.replace_keys(
            changes.select(*_SESSION_KEY),
            changes.filter("is_added"),
            sessions_table.partitions_of(changes),
        )

    return config.start(
        deduplicate_stream(filter_complete_events(records).select(*EVENT_KEY_COLUMNS)),
        process_batch,
    )


def get_shopping_events_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the click and purchase history table. It may contain duplicates, which readers count once."""
    return ParquetTable(spark, folder, schemas.SHOPPING_EVENTS, ("event_date",))


def get_purchase_clicks_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(spark, folder, schemas.PURCHASE_CLICKS, ("purchase_date",))


def _read_events_for_user_days(
    events_table: ParquetTable, user_days: DataFrame
) -> DataFrame:
    """Read the stored events for the given (user, date) pairs."""
    return filter_by_keys(
        events_table.read(events_table.partitions_of(user_days)),
        user_days,
        user_days.columns,
    )


def match_clicks_to_purchases(
    clicks: DataFrame,
    purchases: DataFrame,
    events_table: ParquetTable,
    matches_table: ParquetTable,
    config: StreamConfig,
    lookback: timedelta = CLICK_LOOKBACK,
) -> StreamingQuery:
    """Match each purchase to the user's clicks in the preceding `lookback` window, regardless of arrival order.

    A stream-stream join would emit every click-purchase pair for a high-volume user. Instead, each
    batch is appended to `events_table`, and matches are recomputed for the affected (user, date) pairs.
    """

    def process_batch(events: DataFrame, _: int) -> None:
        matches_table.recover()
        events_table.append(
            events.withColumn("event_date", utc_date("event_timestamp"))
        )
        affected_user_days = _get_user_days_in_range(
            events, timedelta(0), lookback, "event_date"
        )
        affected_purchases = stage(
            _read_events_for_user_days(events_table, affected_user_days).filter(
                is_purchase()
            )
        )
        candidate_clicks = _read_events_for_user_days(
            events_table,
            _get_user_days_in_range(
                affected_purchases, lookback, timedelta(0), "event_date"
            ),
        ).filter(is_click())
        matches = clicks_before_purchases(
            affected_purchases.union(candidate_clicks), lookback
        )
        matches = stage(
            matches.withColumn("purchase_date", utc_date("purchase_timestamp"))
        )
        matches_table.replace_keys(
            matches.select("user_id", "purchase_timestamp"),
            matches,
            matches_table.partitions_of(matches),
        )

    click_events = (
        filter_complete_events(clicks).filter(is_click()).select(*EVENT_KEY_COLUMNS)
    )
    purchase_events = (
        filter_complete_events(purchases)
        .filter(is_purchase())
        .select(*EVENT_KEY_COLUMNS)
    )
    return config.start(
        click_events.union(purchase_events),
        process_batch,
        prepare=lambda batch_df: batch_df.distinct(),
    )
