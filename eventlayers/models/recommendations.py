"""Page recommendations based on the clicks of users with similar preferences.

A mixture model clusters users into preference groups: each group has its own click distribution over
pages, and a user is assigned to the group that maximises the likelihood of their clicks. Each user is
then recommended their group's top-ranked pages that they have not seen. There are no pairwise
comparisons of pages or users, so the cost scales with the number of distinct visits. Hot user and page
keys use broadcast joins, so their rows are not shuffled into a single task.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    log1p,
    max_by,
    posexplode,
    struct,
    transform,
)

from eventlayers.operators import ordered
from eventlayers.operators.engagement import get_live_clicks
from eventlayers.scratch import stage
from eventlayers.session import get_shuffle_partitions

PREFERENCE_GROUPS = 24

_REFINEMENT_ITERATIONS = 2

# Pseudo-count added to every group, distributed across pages in proportion to overall visits. This
# smooths small groups towards global popularity.
_PRIOR_VISITS = 300


@dataclass(frozen=True)
class _HotKeys:
    """Predicates for skewed user, page and rank keys. Each matches at most as many keys as shuffle partitions."""

    user: Column
    path: Column
    rank: Column

    @classmethod
    def of(cls, visits: DataFrame) -> Self:
        """Detect hot keys. Any other user or page has fewer visits than an average shuffle partition."""
        max_hot_keys = get_shuffle_partitions(visits.sparkSession)

        def is_hot_key(key: str) -> Column:
            top_keys = (
                visits.groupBy(key)
                .count()
                .orderBy(desc("count"), key)
                .limit(max_hot_keys)
                .collect()
            )
            return col(key).isin([row[key] for row in top_keys if row[key] is not None])

        return cls(
            is_hot_key("user_id"), is_hot_key("path"), col("rank") <= max_hot_keys
        )


def _skew_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], is_hot: Column
) -> DataFrame:
    """Join to a lookup table with unique keys, broadcasting the few rows matching `is_hot` to avoid skew."""
    hot_joined = df.filter(is_hot).join(broadcast(lookup.filter(is_hot)), join_keys)
    return hot_joined.union(df.filter(~is_hot).join(lookup, join_keys))


def _assign_initial_groups(
    visits: DataFrame, pages: DataFrame, groups: int
) -> DataFrame:
    """Group users by their most informative popular page. Users who visited no popular page go to group 0."""
    popular_paths = [
        page.path
        for page in pages.orderBy(desc("prior"), "path").limit(groups - 1).collect()
    ]
    group = array_position(lit(popular_paths).cast("array<string>"), col("path")).cast(
        "int"
    )
    # Lower-ranked pages have fewer visitors, so they are more informative and get more weight.
    weighted_clicks = col("clicks") * log1p(group)
    return visits.groupBy("user_id").agg(
        max_by(group, struct(weighted_clicks, group)).alias("group")
    )


def _refine_groups(
    visits: DataFrame,
    pages: DataFrame,
    assignments: DataFrame,
    groups: int,
    hot_keys: _HotKeys,
) -> DataFrame:
    """Reassign each user to the group that maximises the leave-one-out likelihood of their clicks."""
    assigned_visits = _skew_join(visits, assignments, ["user_id"], hot_keys.user)
    visitor_counts = [count_if(col("group") == group) for group in range(groups)]
    page_stats = stage(
        assigned_visits.groupBy("path")
        .agg(array(*visitor_counts).alias("visitors"))
        .join(pages, "path")
    )
    group_totals = page_stats.agg(
        *(F.sum(col("visitors")[group]) for group in range(groups))
    ).first()

    log_likelihoods = []
    for group, group_total in enumerate(group_totals):
        is_member = (col("group") == group).cast("int")
        log_numerator = F.sum(
            col("clicks") * log(col("visitors")[group] - is_member + col("prior"))
        )
        log_likelihoods.append(
            log_numerator
            - F.sum("clicks")
            * log((group_total or 0) + _PRIOR_VISITS - is_member * count("*"))
        )
    enriched_visits = _skew_join(assigned_visits, page_stats, ["path"], hot_keys.path)
    user_scores = enriched_visits.groupBy("user_id", "group").agg(
        array(*log_likelihoods).alias("fits")
    )
    # Compare with a tolerance so floating-point summation error does not break ties between groups.
    is_best = transform("fits", lambda score: score >= array_max("fits") - 1e-6)
    return user_scores.select(
        "user_id", (array_position(is_best, True) - 1).cast("int").alias("group")
    )


def _rank_pages(assigned_visits: DataFrame, pages: DataFrame, groups: int) -> DataFrame:
    """Rank all pages within each group by the group's visitor count plus the page's prior."""
    group_visits = assigned_visits.select("group", "path", lit(1).alias("visitors"))
    priors = pages.select(
        explode(lit(list(range(groups)))).alias("group"), "path", "prior"
    )
    scores = (
        group_visits.unionByName(priors, allowMissingColumns=True)
        .groupBy("group", "path")
        .agg((count("visitors") + F.max("prior")).alias("score"))
    )
    return ordered.with_window_measures(
        scores, ["group"], [-col("score"), "path"], rank=ordered.row_number()
    ).drop("score")


def _first_unseen_ranks(seen_ranks: DataFrame, picks: int) -> DataFrame:
    """Return each user's first `picks` ranks that are missing from `seen_ranks`, numbered by `pick_no`.

    The n-th unseen rank is n plus the number of seen ranks preceded by fewer than n unseen ranks.
    """
    numbered = ordered.with_window_measures(
        seen_ranks, ["user_id"], ["rank"], seen_no=ordered.row_number()
    )
    unseen_before = col("rank") - col("seen_no")
    ranks = array(
        *(
            pick_no + count_if(unseen_before < pick_no)
            for pick_no in range(1, picks + 1)
        )
    )
    user_ranks = numbered.groupBy("user_id", "group").agg(ranks.alias("ranks"))
    unseen_ranks = user_ranks.select(
        "user_id", "group", posexplode("ranks").alias("index", "rank")
    )
    return unseen_ranks.withColumn("pick_no", col("index") + 1).drop("index")


def recommend(
    clicks: DataFrame, picks: int, groups: int = PREFERENCE_GROUPS
) -> DataFrame:
    """Recommend the top `picks` unclicked paths for each user in `clicks`, ranked by `pick_no`."""
    visits = stage(clicks.groupBy("user_id", "path").agg(count("*").alias("clicks")))
    pages = stage(
        visits.groupBy("path").agg(
            (count("*") * _PRIOR_VISITS / visits.count()).alias("prior")
        )
    )
    assignments = stage(_assign_initial_groups(visits, pages, groups))
    hot_keys = _HotKeys.of(visits)
    for _ in range(_REFINEMENT_ITERATIONS):
        assignments = stage(
            _refine_groups(visits, pages, assignments, groups, hot_keys)
        )

    assigned_visits = _skew_join(visits, assignments, ["user_id"], hot_keys.user)
    rankings = stage(_rank_pages(assigned_visits, pages, groups))
    seen_ranks = _skew_join(
        assigned_visits, rankings, ["group", "path"], hot_keys.path
    ).select("user_id", "group", "rank")
    unseen_ranks = stage(_first_unseen_ranks(seen_ranks, picks))
    return _skew_join(unseen_ranks, rankings, ["group", "rank"], hot_keys.rank).select(
        "user_id", "pick_no", "path"
    )


def backtest(change_log: DataFrame, cutoff: datetime, picks: int) -> DataFrame:
    """Generate recommendations from clicks before `cutoff`, and flag each as a `hit` if it was clicked later."""
    event_time = col("event_timestamp")
    clicks = get_live_clicks(change_log, ["user_id", "event_timestamp"]).filter(
        event_time.isNotNull()
    )
    clicks = stage(
        clicks.select("user_id", "path", (event_time < cutoff).alias("is_history"))
    )
    holdout = (
        clicks.filter(~col("is_history"))
        .groupBy("user_id", "path")
        .agg(lit(True).alias("hit"))
    )
    recommendations = recommend(clicks.filter("is_history"), picks).join(
        holdout, ["user_id", "path"], "left"
    )
    return recommendations.select(
        "user_id", "pick_no", "path", col("hit").isNotNull().alias("hit")
    )
