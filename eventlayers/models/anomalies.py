"""Anomaly detection for non-human users, such as bots and test accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from eventlayers.functions.times import DAY, HOUR, period_index
from eventlayers.operators.cdc import filter_behavioural_events
from eventlayers.operators.features import join_features
from eventlayers.scratch import stage

# Features used in the anomaly score. Only high values are anomalous. Purchase volume is excluded
# because it would flag the best customers as bots.
SIGNALS = (
    "events",
    "active_days",
    "peak_hourly_events",
    "longest_day_hours",
    "hours_per_day",
    "rare_events",
)

# Anomaly score above which a user is flagged as unusual.
DEFAULT_THRESHOLD = 6.5

# An event type is rare (e.g. test traffic) if less than this fraction of users ever send it.
_RARE_TYPE_SHARE = 0.005

# Z-score of the 95th percentile of a normal distribution.
_Z_SCORE_P95 = 1.645

# Lower bound on the spread, so low-variance signals do not amplify small differences.
_MIN_SPREAD = 0.3


def _compute_activity_signals(events: DataFrame) -> DataFrame:
    day, hour = (period_index("event_timestamp", period) for period in (DAY, HOUR))
    hourly_counts = events.groupBy("user_id", day.alias("day"), hour).agg(
        count("*").alias("events")
    )
    daily_counts = hourly_counts.groupBy("user_id", "day").agg(
        F.sum("events").alias("events"),
        F.max("events").alias("peak"),
        count("*").alias("hours"),
    )
    return daily_counts.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        count("*").alias("active_days"),
        F.max("peak").alias("peak_hourly_events"),
        F.max("hours").alias("longest_day_hours"),
        avg("hours").alias("hours_per_day"),
    )


def _count_rare_events(events: DataFrame, num_users: int) -> DataFrame:
    type_counts = stage(
        events.groupBy("user_id", "event_type").agg(count("*").alias("events"))
    )
    rare_types = stage(
        type_counts.groupBy("event_type")
        .count()
        .filter(col("count") < num_users * _RARE_TYPE_SHARE)
    )
    return (
        type_counts.join(rare_types, "event_type", "left_semi")
        .groupBy("user_id")
        .agg(F.sum("events").alias("rare_events"))
    )


def score_users(silver: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Return each user's `SIGNALS`, `anomaly_score`, `main_signal` and `unusual` flag.

    Each signal is log-transformed and standardised using its median and a spread estimated from the
    95th percentile, both of which are robust to outliers. The anomaly score is the L2 norm of these
    z-scores, with negative values clipped to zero.
    """
    events = filter_behavioural_events(silver)
    activity = stage(_compute_activity_signals(events))
    user_signals = join_features(
        activity, _count_rare_events(events, activity.count())
    ).fillna({"rare_events": 0})
    percentiles = user_signals.agg(
        *(percentile_approx(log1p(name), [0.5, 0.95]).alias(name) for name in SIGNALS)
    ).first()
    z_scores = {}
    for name in SIGNALS:
        median, p95 = percentiles[name] or (0.0, 0.0)
        spread = max((p95 - median) / _Z_SCORE_P95, _MIN_SPREAD)
        z_scores[name] = greatest((log1p(name) - median) / spread, lit(0.0))

    score = sqrt(sum(value * value for value in z_scores.values()))
    top_signal = greatest(
        *(
            struct(z_scores[name].alias("excess"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return user_signals.select(
        "user_id",
        *SIGNALS,
        score.alias("anomaly_score"),
        when(score > 0, top_signal["name"]).alias("main_signal"),
        (score > threshold).alias("unusual"),
    )
