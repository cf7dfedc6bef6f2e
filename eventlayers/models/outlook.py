"""Per-user purchase propensity, churn risk and click forecasts over a two-week horizon.

Each model is trained on earlier cutoffs whose labels were already known at the scoring cutoff, and is
then applied at the scoring cutoff. Later events are used only to report actual outcomes.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from eventlayers.functions.aggregates import total
from eventlayers.operators.features import daily_user_counts
from eventlayers.scratch import stage

HORIZON_DAYS = 14
RECENT_DAYS = 28

# Days from each training cutoff to the scoring cutoff. Must be at least the horizon to avoid label leakage.
_TRAINING_LAGS = (HORIZON_DAYS, HORIZON_DAYS + 7)

# The L2 penalty is a constant plus a prior, measured in examples, that decays as the training set grows.
_REGULARISATION = 1e-3
_PRIOR_EXAMPLES = 1.0

_HALF_LIFE_DAYS = 7


def _build_examples(daily_counts: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build one row per cutoff and previously seen user, with historical features and `future_` counts."""
    with_cutoffs = daily_counts.withColumn("cutoff", explode(lit(list(cutoffs))))
    age = datediff("cutoff", "day")
    is_past = age > 0
    is_recent = age.between(1, RECENT_DAYS)
    is_future = age.between(1 - HORIZON_DAYS, 0)
    examples = with_cutoffs.groupBy("user_id", "cutoff").agg(
        total("events", is_past).alias("event_count"),
        total("clicks", is_past).alias("click_count"),
        total("purchases", is_past).alias("purchase_count"),
        total("cart_additions", is_past).alias("cart_count"),
        total("clicks", age.between(1, HORIZON_DAYS)).alias("last_horizon_clicks"),
        total("clicks", is_recent).alias("recent_clicks"),
        total("purchases", is_recent).alias("recent_purchases"),
        count_if(is_recent).cast("int").alias("active_days"),
        total(F.pow(lit(0.5), age / _HALF_LIFE_DAYS), is_past).alias("momentum"),
        F.min(when(is_past, age)).alias("days_since_last_event"),
        F.max(age).alias("tenure_days"),
        *(
            total(metric, is_future).alias(f"future_{metric}")
            for metric in ("events", "clicks", "purchases")
        ),
    )
    return examples.filter(col("event_count") > 0)


def _feature_columns() -> dict[str, Column]:
    """Return the model features. All are rates or use a fixed window, so they do not drift as history grows."""
    observed_days = least("tenure_days", lit(RECENT_DAYS))

    def smoothed_log_share(count_col: str) -> Column:
        return log((col(count_col) + 0.5) / (col("event_count") + 10))

    log_columns = (
        "active_days",
        "momentum",
        "last_horizon_clicks",
        "recent_clicks",
        "recent_purchases",
    )
    return {f"log_{name}": log1p(name) for name in log_columns} | {
        "log_recency": log1p(least("days_since_last_event", lit(2 * RECENT_DAYS))),
        "log_observed_days": log(observed_days),
        "log_visit_rate": log1p(
            col("active_days") * HORIZON_DAYS / (observed_days + 7)
        ),
        "log_purchase_share": smoothed_log_share("purchase_count"),
        "log_cart_share": smoothed_log_share("cart_count"),
    }


def _fit_and_predict(
    silver: DataFrame, cutoff: date, population: Column, outcome: Column, family: str
) -> DataFrame:
    """Fit a GLM on `population` and return its `_build_examples` rows at `cutoff`, with `outcome` and `prediction`."""
    cutoffs = [cutoff - timedelta(days=lag) for lag in (0, *_TRAINING_LAGS)]
    features = _feature_columns()
    examples = (
        _build_examples(daily_user_counts(silver), cutoffs)
        .filter(population)
        .withColumns(features | {"outcome": outcome})
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(stage(examples))
    label = col("outcome").cast("double").alias("label")
    training_df = examples.filter(col("cutoff") < cutoff).select("features", label)
    scoring_df = examples.filter(col("cutoff") == cutoff)

    training_df.persist()
    try:
        num_examples, label_mean, has_variance = training_df.agg(
            count("*"), avg("label"), F.min("label") < F.max("label")
        ).first()
        if not has_variance:
            return scoring_df.withColumn("prediction", lit(label_mean or 0.0))
        estimator = GeneralizedLinearRegression(
            family=family, regParam=_REGULARISATION + _PRIOR_EXAMPLES / num_examples
        )
        return estimator.fit(training_df).transform(scoring_df)
    finally:
        training_df.unpersist()


def purchase_propensity(silver: DataFrame, cutoff: date) -> DataFrame:
    """Predict each known user's probability of purchasing within the horizon, using logistic regression."""
    predictions = _fit_and_predict(
        silver, cutoff, lit(True), col("future_purchases") > 0, "binomial"
    )
    return predictions.select(
        "user_id",
        "click_count",
        "purchase_count",
        "days_since_last_event",
        col("outcome").alias("purchased"),
        col("prediction").alias("score"),
    )


def churn_risk(silver: DataFrame, cutoff: date) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the whole horizon."""
    predictions = _fit_and_predict(
        silver, cutoff, col("active_days") > 0, col("future_events") == 0, "binomial"
    )
    return predictions.select(
        "user_id",
        "active_days",
        "days_since_last_event",
        col("outcome").alias("churned"),
        col("prediction").alias("risk"),
    )


def click_forecast(silver: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each known user's clicks within the horizon, fitting on a log scale so that bots do not dominate."""
    predictions = _fit_and_predict(
        silver, cutoff, lit(True), log1p("future_clicks"), "gaussian"
    )
    return predictions.select(
        "user_id",
        col("last_horizon_clicks").alias("recent_clicks"),
        col("future_clicks").alias("actual_clicks"),
        expm1(greatest("prediction", lit(0.0))).alias("predicted_clicks"),
    )
