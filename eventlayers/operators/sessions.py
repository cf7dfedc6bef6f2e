"""Sessionization: split each user's events into sessions wherever inactivity exceeds a gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by

from eventlayers.functions.events import is_click, is_purchase
from eventlayers.functions.times import to_micros, micros_between, period_index
from eventlayers.operators.cdc import filter_behavioural_events
from eventlayers.operators.features import sortable_event_struct

SESSION_GAP = timedelta(minutes=30)

_COUNT_COLUMNS = ("event_count", "click_count", "purchase_count")


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Pre-aggregate events to one row per user and tumbling window of length `gap`.

    Events in the same window always share a session. With the default gap, each user has at most 48 rows
    per day regardless of event volume, which keeps later per-user window functions safe from skew.
    """
    return (
        events.groupBy("user_id", period_index("event_timestamp", gap).alias("period"))
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            *extra_aggs,
            count("*").alias("event_count"),
            count_if(is_click()).alias("click_count"),
            count_if(is_purchase()).alias("purchase_count"),
        )
        .drop("period")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    gap: timedelta = SESSION_GAP,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge each user's partial or complete sessions that overlap or are within `gap` of each other."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (
        micros_between(max_prior_end, "session_start") > to_micros(gap)
    )
    numbered = partial_sessions.withColumn("opens_session", is_new_session).withColumn(
        "session_no", count_if("opens_session").over(user_window).cast("int")
    )
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *extra_aggs,
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )


def build_user_sessions(silver: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its start and end times, entry and exit event types, and event counts."""
    boundary_aggs = [
        F.min(sortable_event_struct()).alias("entry"),
        F.max(sortable_event_struct()).alias("exit"),
    ]
    partial_sessions = build_partial_sessions(
        filter_behavioural_events(silver), gap, boundary_aggs
    ).withColumns({name: col(name)["event_type"] for name in ("entry", "exit")})
    type_aggs = [
        min_by("entry", "session_start").alias("entry_type"),
        max_by("exit", "session_end").alias("exit_type"),
    ]
    return merge_partial_sessions(partial_sessions, gap, type_aggs)
