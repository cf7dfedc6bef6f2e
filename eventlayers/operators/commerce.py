"""Purchase funnels, click attribution and revenue restatement.

Purchases are matched to clicks on a single timeline per user instead of with a pairwise join, so the
cost scales with the number of events, even for a user with millions of both.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    struct,
    when,
)

from eventlayers.functions.aggregates import total
from eventlayers.functions.events import (
    campaign,
    cents,
    is_click,
    is_live,
    is_purchase,
    version_order,
)
from eventlayers.functions.times import (
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
)
from eventlayers.operators import ordered
from eventlayers.operators.cdc import (
    get_live_events,
    filter_behavioural_events,
    filter_valid_changes,
    get_matching_key_history,
)

WEEK = timedelta(hours=168)

# Sort order for equal timestamps: window start, click, window end. This makes both bounds inclusive.
_OPENS, _CLICK, _CLOSES = range(3)


def purchase_funnel(
    silver: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Count clickers, buyers within `conversion_window` and repeat buyers, grouped by first-click date."""
    event_time = col("event_timestamp")
    # One row for each user's first click and one per distinct purchase timestamp.
    funnel_events = (
        filter_behavioural_events(silver)
        .filter(is_click() | is_purchase())
        .groupBy("user_id", when(is_purchase(), event_time).alias("bought_at"))
        .agg(F.min(event_time).alias("event_timestamp"))
    )
    is_first_click = col("bought_at").isNull()
    first_clicks = ordered.with_window_measures(
        funnel_events,
        ["user_id"],
        [event_time, is_first_click],
        following=ordered.lead_row("bought_at"),
        last_purchase=ordered.group_agg(F.max, "bought_at"),
    ).filter(is_first_click)
    micros_to_purchase = micros_between(event_time, "following.bought_at")
    is_converted = micros_to_purchase <= to_micros(conversion_window)
    return first_clicks.groupBy(utc_date(event_time).alias("entry_date")).agg(
        count("*").alias("clickers"),
        count_if(is_converted).alias("buyers"),
        count_if(
            is_converted & (col("last_purchase") > col("following.bought_at"))
        ).alias("repeat_buyers"),
        (count_if(is_converted) / count("*")).alias("conversion_rate"),
        (avg(when(is_converted, micros_to_purchase)) / 1e6).alias(
            "mean_seconds_to_purchase"
        ),
    )


def attribute_purchases(change_log: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Attribute each live purchase to the buyer's last campaign click within `lookback`, if any (last touch)."""
    event_time = col("event_timestamp")
    with_campaign = change_log.withColumn("campaign", when(is_click(), campaign()))
    is_touch = col("campaign").isNotNull() & event_time.isNotNull()
    events = get_live_events(
        with_campaign,
        ["pk", "user_id", "event_type", "event_timestamp", "amount", "campaign"],
    )
    timeline = ordered.with_window_measures(
        events.filter(is_purchase() | is_touch),
        ["user_id"],
        [event_time, is_purchase(), "pk"],
        last_touch=ordered.running_agg(
            F.max, when(is_touch, struct(event_time, "pk", "campaign"))
        ),
    )
    attributed_click = when(
        micros_between("last_touch.event_timestamp", event_time) <= to_micros(lookback),
        col("last_touch"),
    )
    return timeline.filter(is_purchase()).select(
        col("pk").alias("purchase_pk"),
        "user_id",
        "amount",
        attributed_click["pk"].alias("click_pk"),
        attributed_click["event_timestamp"].alias("click_timestamp"),
        attributed_click["campaign"].alias("campaign"),
    )


def clicks_before_purchases(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Count the user's distinct clicks in the inclusive `lookback` window ending at each distinct purchase.

    Each purchase adds window start and end markers to the timeline. Its click count is the difference
    between the running counts at those two markers.
    """
    event_time = col("event_timestamp")
    marker_time = col("moment")
    marker_type = col("kind")
    marker_types = when(is_click(), lit([_CLICK])).when(
        is_purchase(), lit([_OPENS, _CLOSES])
    )
    markers = (
        events.select("user_id", "event_type", event_time)
        .distinct()
        .select("user_id", event_time, explode(marker_types).alias("kind"))
    )
    click_time = when(marker_type == _CLICK, marker_time)
    timeline = ordered.with_window_measures(
        markers.withColumn(
            "moment",
            when(
                marker_type == _OPENS, shift_timestamp(event_time, -lookback)
            ).otherwise(event_time),
        ),
        ["user_id"],
        [marker_time, marker_type],
        clicks_so_far=ordered.running_agg(F.sum, (marker_type == _CLICK).cast("int")),
        latest_click=ordered.running_agg(F.max, click_time),
        next_click=ordered.following_agg(F.min, click_time),
    )
    click_count = F.max("clicks_so_far") - F.min("clicks_so_far")
    return (
        timeline.filter(marker_type != _CLICK)
        .groupBy("user_id", event_time.alias("purchase_timestamp"))
        .agg(
            click_count.alias("clicks"),
            when(click_count > 0, F.min("next_click")).alias("first_click"),
            when(click_count > 0, F.max("latest_click")).alias("last_click"),
        )
    )


def revenue_restatement(change_log: DataFrame, report_time: timedelta) -> DataFrame:
    """Compare each date's originally reported purchases and revenue with their current values.

    A date is reported `report_time` after the following midnight. Changes are first deduplicated to the
    latest version per key and report date, so each window partition has at most one row per day.
    """
    changes = get_matching_key_history(filter_valid_changes(change_log), is_purchase())
    # The earliest date whose next-morning report includes the change.
    first_report = utc_date(shift_timestamp("ingestion_ts", -report_time))
    sale = when(is_live() & is_purchase(), struct("event_date", cents().alias("cents")))
    report_versions = changes.groupBy("pk", first_report.alias("first_report")).agg(
        F.max(struct(*version_order(), sale.alias("sale"))).alias("version")
    )
    report_window = Window.partitionBy("pk").orderBy("first_report")
    sale_history = report_versions.select(
        "first_report",
        lead("first_report").over(report_window).alias("next_report"),
        F.max("version").over(report_window)["sale"].alias("sale"),
    ).select("first_report", "next_report", "sale.*")
    event_date = col("event_date")
    is_current = col("next_report").isNull()
    is_reported = (col("first_report") <= event_date) & (
        is_current | (event_date < col("next_report"))
    )
    return (
        sale_history.filter(event_date.isNotNull() & (is_current | is_reported))
        .groupBy(event_date)
        .agg(
            count_if(is_reported).alias("reported_purchases"),
            count_if(is_current).alias("current_purchases"),
            total("cents", is_reported).alias("reported_cents"),
            total("cents", is_current).alias("current_cents"),
            (total("cents", is_current) - total("cents", is_reported)).alias(
                "restated_cents"
            ),
        )
    )
