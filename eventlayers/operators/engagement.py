"""Engagement metrics: active users, retention and top pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from eventlayers.functions.aggregates import total
from eventlayers.functions.events import cents, is_click, is_purchase, page_path
from eventlayers.functions.times import utc_date, week_start
from eventlayers.operators.cdc import get_live_events, filter_behavioural_events
from eventlayers.operators.features import daily_user_counts

_DIMENSIONS = ("event_date", "event_type", "device")


def activity_rollup(change_log: DataFrame) -> DataFrame:
    """Aggregate live event counts, exact distinct users and revenue over a cube of date, type and device.

    `rolled_up` is the grouping ID, a bitmask that distinguishes rolled-up dimensions from null values.
    Events are pre-aggregated per user so that the cube expands those rows instead of the raw events.
    """
    events = get_live_events(change_log, [*_DIMENSIONS, "user_id", "amount"])
    user_totals = events.groupBy(*_DIMENSIONS, "user_id").agg(
        count("*").alias("events"), total(cents(), is_purchase()).alias("revenue_cents")
    )
    cube = user_totals.cube(*_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("events").alias("events"),
        count_distinct("user_id").alias("users"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )
    return cube.select("rolled_up", *_DIMENSIONS, "events", "users", "revenue_cents")


def rolling_active_users(
    silver: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact active users per trailing window, and new users, for each date with activity.

    A user is counted on a date only through their latest visit on or before it. Visits can therefore
    be aggregated by date and by the gap to the next visit, which avoids a distinct count.
    """
    day, day_offset = col("day"), col("ahead")
    user_window = Window.partitionBy("user_id").orderBy(day)
    visits = daily_user_counts(silver).select(
        day,
        least(datediff(lead(day).over(user_window), day), lit(max(window_days))).alias(
            "wait"
        ),
        lag(day).over(user_window).isNull().alias("is_first"),
    )
    visit_counts = visits.groupBy("day", "wait", "is_first").agg(
        count("*").alias("users")
    )
    exploded = visit_counts.withColumn(
        "ahead", explode(sequence(lit(0), col("wait") - 1))
    )
    daily_counts = exploded.groupBy(
        date_add(day, day_offset).alias("activity_date")
    ).agg(
        *(
            total("users", day_offset < days).alias(f"active_{days}d")
            for days in window_days
        ),
        total("users", col("is_first") & (day_offset == 0)).alias("new_users"),
        bool_or(day_offset == 0).alias("is_active"),
    )
    return daily_counts.filter("is_active").drop("is_active")


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for cohorts defined by first active week.

    Both windows have at most one row per calendar week in each partition.
    """
    user_weeks = (
        filter_behavioural_events(silver)
        .groupBy("user_id", week_start(utc_date("event_timestamp")).alias("week"))
        .agg(bool_or(is_purchase()).alias("bought"))
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_counts = with_cohort.groupBy(
        "cohort_week", week_offset.alias("week_offset")
    ).agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "week_offset",
        cohort_users.alias("cohort_users"),
        "active_users",
        "buyers",
        (col("active_users") / cohort_users).alias("retention"),
    )


def get_live_clicks(change_log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `path` and `columns` for live page clicks. Query strings are stripped before the shuffle."""
    events = get_live_events(
        change_log.withColumn("path", page_path()), ["event_type", "path", *columns]
    )
    return events.filter(is_click() & col("path").isNotNull()).drop("event_type")


def top_pages(change_log: DataFrame, pages_per_day: int) -> DataFrame:
    """Return the most clicked paths per day. Spark also applies the rank limit before the window's shuffle."""
    clicks = get_live_clicks(change_log, ["user_id", "event_date"]).filter(
        col("event_date").isNotNull()
    )
    pages = clicks.groupBy("event_date", "path").agg(
        count("*").alias("clicks"), count_distinct("user_id").alias("users")
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("clicks"), desc("users"), "path"
    )
    ranked = pages.select(
        "event_date",
        row_number().over(rank_window).alias("page_rank"),
        "path",
        "clicks",
        "users",
    )
    return ranked.filter(col("page_rank") <= pages_per_day)
