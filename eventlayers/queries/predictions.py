"""Queries for model scores, segments and recommendations. Forecasts include the actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlayers.models import anomalies, outlook, recommendations, segments
from eventlayers.queries.workspace import SILVER_RUN
from eventlayers.run import utc
from eventlayers.sources.dataset import load

FORECAST_CUTOFF = date(2025, 6, 16)
RECOMMENDATION_CUTOFF = utc("2025-07-21")
PICKS_PER_USER = 10


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of purchasing within two weeks."""
    return outlook.purchase_propensity(
        load(spark, data_dir, "silver_events"), FORECAST_CUTOFF
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the next two weeks."""
    return outlook.churn_risk(load(spark, data_dir, "silver_events"), FORECAST_CUTOFF)


def user_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's click count for the next two weeks."""
    return outlook.click_forecast(
        load(spark, data_dir, "silver_events"), FORECAST_CUTOFF
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by clicks, purchases and recency."""
    return segments.segment_users(
        load(spark, data_dir, "silver_events"), SILVER_RUN.day
    )


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen pages per user and flag those the user later clicked."""
    return recommendations.backtest(
        load(spark, data_dir, "bronze_events"), RECOMMENDATION_CUTOFF, PICKS_PER_USER
    )


def unusual_user_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each user's browsing behaviour to detect bots and test accounts."""
    return anomalies.score_users(load(spark, data_dir, "silver_events"))
