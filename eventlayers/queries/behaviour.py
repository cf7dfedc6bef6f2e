"""User behaviour queries: sessions, retention, navigation and purchases."""

from pyspark.sql import DataFrame, SparkSession

from eventlayers.functions.times import HOUR
from eventlayers.operators import commerce, engagement, navigation, sessions
from eventlayers.sources.dataset import load

PAGES_PER_DAY = 10
REVENUE_REPORT_TIME = 6 * HOUR


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live events, users and revenue by date, event type and device, including all subtotals."""
    return engagement.activity_rollup(load(spark, data_dir, "bronze_events"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day active users for each day."""
    return engagement.rolling_active_users(load(spark, data_dir, "silver_events"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained users and buyers per week for each weekly cohort of new users."""
    return engagement.retention_cohorts(load(spark, data_dir, "silver_events"))


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked pages per day, after applying updates and deletes."""
    return engagement.top_pages(load(spark, data_dir, "bronze_events"), PAGES_PER_DAY)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events. More than 30 minutes of inactivity starts a new session."""
    return sessions.build_user_sessions(load(spark, data_dir, "silver_events"))


def click_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel from first click to purchase to repeat purchase, with time to convert."""
    return commerce.purchase_funnel(load(spark, data_dir, "silver_events"))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each live purchase to the buyer's last campaign click in the preceding seven days."""
    return commerce.attribute_purchases(load(spark, data_dir, "bronze_events"))


def daily_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue as reported the next morning with its value after all later corrections."""
    return commerce.revenue_restatement(
        load(spark, data_dir, "bronze_events"), REVENUE_REPORT_TIME
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation graph by counting page-to-page click transitions."""
    return navigation.count_page_transitions(load(spark, data_dir, "bronze_events"))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each page from the observed page transitions."""
    return navigation.compute_pagerank(load(spark, data_dir, "bronze_events"))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaching each page ends in a purchase."""
    return navigation.purchase_probability(load(spark, data_dir, "bronze_events"))


def clicks_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path from each page to a purchase in the navigation graph, if one exists."""
    return navigation.find_shortest_paths_to_purchase(
        load(spark, data_dir, "bronze_events")
    )
