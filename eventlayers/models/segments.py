"""User segmentation with k-means on click, purchase and recency features."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count_if, lit, log1p, stddev_pop, struct

from eventlayers.functions.events import is_click, is_purchase
from eventlayers.functions.times import age_in_days, utc_date
from eventlayers.operators.cdc import filter_behavioural_events
from eventlayers.scratch import stage

FEATURES = ("click_count", "purchase_count", "days_since_last_event")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100
_CENTRE_TOLERANCE = 5e-3


def segment_users(silver: DataFrame, cutoff: date, num_segments: int = 5) -> DataFrame:
    """Compute each user's `FEATURES` before `cutoff` and assign a `segment` from their standardised logarithms.

    Many users have identical features, so the model is fitted on the distinct feature vectors,
    weighted by user count. The number of distinct vectors grows far more slowly than the table.
    """
    user_features = stage(
        filter_behavioural_events(silver)
        .filter(utc_date("event_timestamp") < cutoff)
        .groupBy("user_id")
        .agg(
            count_if(is_click()).alias("click_count"),
            count_if(is_purchase()).alias("purchase_count"),
            age_in_days(F.max("event_timestamp"), cutoff).alias(
                "days_since_last_event"
            ),
        )
    )
    log_features = [log1p(name) for name in FEATURES]
    stats = user_features.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    ).first()
    scaled = [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
        if has_variance
    ]
    if not scaled:
        return user_features.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*scaled))
    training_df = stage(user_features.groupBy(*FEATURES).count()).withColumn(
        "features", feature_vector
    )
    # Use random initialisation: the default favours outliers and would give a bot its own segment.
    k_means = KMeans(
        k=num_segments,
        initMode="random",
        maxIter=_MAX_ITERATIONS,
        tol=_CENTRE_TOLERANCE,
        weightCol="count",
        predictionCol="segment",
    )
    model = min(
        (k_means.setSeed(seed).fit(training_df) for seed in _SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    return model.transform(user_features.withColumn("features", feature_vector)).drop(
        "features"
    )
