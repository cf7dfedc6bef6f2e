"""Per-user features for analytics and models."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from eventlayers import schemas
from eventlayers.functions.aggregates import total
from eventlayers.functions.events import (
    ADD_TO_CART,
    cents,
    event_order,
    is_click,
    is_live,
    is_purchase,
)
from eventlayers.functions.times import DAY, age_in_days, shift_timestamp, utc_date
from eventlayers.operators import ordered
from eventlayers.operators.cdc import (
    drop_tombstones,
    get_live_events,
    filter_behavioural_events,
    get_matching_key_history,
)
from eventlayers.operators.keys import filter_by_keys
from eventlayers.scratch import stage

COUNT_COLUMNS = ("click_count", "purchase_count")
LAST_EVENT_COLUMNS = ("last_event_timestamp", "last_event_type", "last_feature_hash")


def sortable_event_struct() -> Column:
    """Return the event as a struct ordered so that `max` selects the latest event."""
    return struct(*event_order(), "event_type")


def activity_aggregates() -> list[Column]:
    """Return aggregates over a user's live rows: `COUNT_COLUMNS` and `last_event` (null if there are none)."""
    return [
        count_if(is_live() & is_click()).alias("click_count"),
        count_if(is_live() & is_purchase()).alias("purchase_count"),
        F.max(when(is_live(), sortable_event_struct())).alias("last_event"),
    ]


def last_event_columns(last_event: Column) -> list[Column]:
    """Extract `LAST_EVENT_COLUMNS` from a `sortable_event_struct`. All three come from the same row."""
    fields = ("event_timestamp", "event_type", "feature_hash")
    return [
        last_event[field].alias(name) for field, name in zip(fields, LAST_EVENT_COLUMNS)
    ]


def user_activity(silver: DataFrame) -> DataFrame:
    """Compute `activity_aggregates` for each user with a live row, using one scan, one shuffle and no join."""
    return drop_tombstones(silver).groupBy("user_id").agg(*activity_aggregates())


def current_features(silver: DataFrame) -> DataFrame:
    """Return each user's counts and last event, the features that do not depend on the current date."""
    return user_activity(silver).select(
        "user_id", *COUNT_COLUMNS, *last_event_columns(col("last_event"))
    )


def activity_by_date(silver: DataFrame) -> DataFrame:
    """Compute `activity_aggregates` per user and event date."""
    return (
        drop_tombstones(silver)
        .groupBy("user_id", "event_date")
        .agg(*activity_aggregates())
    )


def features_from_daily_activity(daily_activity: DataFrame) -> DataFrame:
    """Roll up the output of `activity_by_date` into `current_features`."""
    counts = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return daily_activity.groupBy("user_id").agg(
        *counts, *last_event_columns(F.max("last_event"))
    )


def activity_with_row_stats(silver: DataFrame) -> DataFrame:
    """Compute `activity_aggregates` per user, plus a row count and latest event time that include tombstones."""
    return silver.groupBy("user_id").agg(
        *activity_aggregates(),
        count("*").alias("rows"),
        F.max("event_timestamp").alias("newest"),
    )


def row_count_aggregates() -> list[Column]:
    """Return aggregates over `activity_with_row_stats` that count a snapshot's input and output rows."""
    return [total("rows").alias("rows_in"), count("last_event").alias("rows_out")]


def join_features(features: DataFrame, extra_features: DataFrame) -> DataFrame:
    """Left join two per-user feature tables on `user_id`. A null `user_id` never matches."""
    return features.join(extra_features, "user_id", "left")


def with_recency(activity: DataFrame, as_of: Column | date) -> DataFrame:
    """Unpack `last_event` and add its age in days.

    The null `user_id` row does not represent a single user, so it reports data freshness but no last event.
    """
    max_event_ts = col("last_event.event_timestamp")
    user_last_event = when(col("user_id").isNotNull(), col("last_event"))
    return activity.select(
        "*",
        max_event_ts.alias("max_event_timestamp"),
        *last_event_columns(user_last_event),
        age_in_days(user_last_event["event_timestamp"], as_of).alias(
            "days_since_last_event"
        ),
        age_in_days(max_event_ts, as_of).alias("data_freshness_days"),
    ).drop("last_event")


def to_snapshot(activity: DataFrame, training_date: Column | date) -> DataFrame:
    """Build the Gold snapshot for `training_date` from per-user `activity_aggregates`."""
    snapshot = with_recency(activity, training_date).withColumn(
        "training_date", lit(training_date)
    )
    return snapshot.select(*schemas.GOLD.names)


def daily_snapshots(
    silver: DataFrame, start_date: date, end_date: date, run_time: timedelta
) -> DataFrame:
    """Backfill Gold snapshots for the date range, as if a job had run daily at `run_time` after midnight.

    Silver is read once. Rows are pre-aggregated by user and the date they first became visible, so
    each window partition holds at most one row per day of the range.
    """
    next_run_date = utc_date(
        shift_timestamp("ingestion_ts", DAY - run_time - timedelta.resolution)
    )
    visible_from = greatest(next_run_date, lit(start_date))
    daily_increments = (
        drop_tombstones(silver)
        .withColumn("visible_from", visible_from)
        .filter(col("visible_from") <= end_date)
        .groupBy("user_id", "visible_from")
        .agg(*activity_aggregates())
    )
    user_window = Window.partitionBy("user_id").orderBy("visible_from")
    valid_until = coalesce(
        date_sub(lead("visible_from").over(user_window), 1), lit(end_date)
    )
    running_totals = daily_increments.select(
        "user_id",
        *(F.sum(name).over(user_window).alias(name) for name in COUNT_COLUMNS),
        F.max("last_event").over(user_window).alias("last_event"),
        sequence("visible_from", valid_until).alias("days"),
    )
    return to_snapshot(running_totals.withColumn("day", explode("days")), col("day"))


def daily_user_counts(silver: DataFrame) -> DataFrame:
    """Count events per user and active `day`. This limits skew, as even a bot has at most one row per day."""
    return (
        filter_behavioural_events(silver)
        .groupBy("user_id", utc_date("event_timestamp").alias("day"))
        .agg(
            count("*").alias("events"),
            count_if(is_click()).alias("clicks"),
            count_if(is_purchase()).alias("purchases"),
            count_if(col("event_type") == ADD_TO_CART).alias("cart_additions"),
        )
    )


def window_features(silver: DataFrame, as_of: date) -> DataFrame:
    """Compute activity in the 7 and 28 days before `as_of`, tenure, and the longest gap between visits."""
    day = col("day")
    daily = daily_user_counts(silver).filter(day < as_of)
    daily = daily.withColumn(
        "pause",
        datediff(day, lag(day).over(Window.partitionBy("user_id").orderBy(day))),
    )
    age = datediff(lit(as_of), day)
    return daily.groupBy("user_id").agg(
        *(
            total(name, age <= days).alias(f"{name}_{days}d")
            for name in ("clicks", "purchases")
            for days in (7, 28)
        ),
        count_if(age <= 28).cast("int").alias("active_days_28d"),
        F.max(age).alias("tenure_days"),
        F.max("pause").alias("longest_pause_days"),
    )


def spend_features(change_log: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features per buyer, after applying updates and deletes."""
    candidates = get_matching_key_history(change_log, is_purchase())
    purchases = get_live_events(
        candidates, ["user_id", "event_type", "event_timestamp", "amount"]
    ).filter(is_purchase())
    buyers = stage(
        purchases.groupBy("user_id").agg(
            count("*").alias("purchase_count"),
            F.sum(cents()).alias("total_cents"),
            F.max(cents()).alias("max_cents"),
            age_in_days(F.max("event_timestamp"), as_of).alias(
                "days_since_last_purchase"
            ),
        )
    )
    # A buyer exceeds a quintile cutoff if and only if at least that share of buyers spent strictly less.
    percentiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    distribution = ordered.with_cumulative_counts(buyers, [], "total_cents")
    cutoffs = distribution.agg(
        *ordered.exact_percentiles("total_cents", percentiles)
    ).first()
    quintile = sum(
        ((col("total_cents") > cutoff).cast("int") for cutoff in cutoffs), lit(1)
    )
    return buyers.withColumn("spend_quintile", quintile)


def point_in_time_features(inferences: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute features for each `user_id` and `inference_ts` from rows available strictly before that time.

    A row is available from the later of its event time and ingestion time. Events and inferences are
    unioned into one timeline per user, where running totals avoid joining each inference to its history.
    """
    available_from = greatest("event_timestamp", "ingestion_ts")
    history = (
        filter_by_keys(filter_behavioural_events(silver), inferences, ["user_id"])
        .groupBy("user_id", available_from.alias("moment"))
        .agg(*activity_aggregates(), lit(True).alias("is_history"))
    )
    requests = (
        inferences.select("user_id", col("inference_ts").alias("moment"))
        .dropna()
        .distinct()
    )
    timeline = ordered.with_window_measures(
        history.unionByName(
            requests.withColumn("is_history", lit(False)), allowMissingColumns=True
        ),
        ["user_id"],
        ["moment", "is_history"],
        clicks=ordered.running_agg(F.sum, "click_count"),
        purchases=ordered.running_agg(F.sum, "purchase_count"),
        newest=ordered.running_agg(F.max, "last_event"),
    )
    return timeline.filter(~col("is_history")).select(
        "user_id",
        col("moment").alias("inference_ts"),
        coalesce("clicks", lit(0)).alias("click_count"),
        coalesce("purchases", lit(0)).alias("purchase_count"),
        col("newest.event_timestamp").alias("last_event_timestamp"),
        col("newest.event_type").alias("last_event_type"),
        age_in_days("newest.event_timestamp", utc_date("moment")).alias(
            "days_since_last_event"
        ),
    )


def feature_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per user whose features changed, with the `action` and the `old` and `new` feature structs."""
    features = struct(*(name for name in new_df.columns if name != "user_id"))
    joined = old_df.select("user_id", features.alias("old")).join(
        new_df.select("user_id", features.alias("new")), "user_id", "full"
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).withColumn(
        "action", action
    )


def count_feature_deltas(changes: DataFrame) -> DataFrame:
    """Return new values and deltas for the `feature_changes` that affect a count or the last event timestamp."""
    tracked_cols = (*COUNT_COLUMNS, "last_event_timestamp")
    old, new = (
        struct(*(f"{side}.{name}" for name in tracked_cols)) for side in ("old", "new")
    )

    def compute_delta(count_col: str) -> Column:
        return coalesce(f"new.{count_col}", lit(0)) - coalesce(
            f"old.{count_col}", lit(0)
        )

    return changes.filter(old != new).select(
        "user_id",
        "action",
        *(f"new.{name}" for name in tracked_cols),
        compute_delta("click_count").alias("click_delta"),
        compute_delta("purchase_count").alias("purchase_delta"),
    )
