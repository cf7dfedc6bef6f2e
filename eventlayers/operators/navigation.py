"""Clickstream analysis: page transitions and the per-page metrics derived from them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    when,
)

from eventlayers.functions.aggregates import total
from eventlayers.functions.events import is_click, is_purchase, page_path
from eventlayers.functions.times import to_micros, micros_between
from eventlayers.operators import graph, ordered
from eventlayers.operators.cdc import get_live_events
from eventlayers.operators.graph import with_shuffle_hint
from eventlayers.operators.sessions import SESSION_GAP
from eventlayers.scratch import stage

# PageRank damping factor: the probability of following a link instead of jumping to a random page.
DAMPING = 0.85

_IMPORTANCE_TOLERANCE = 2e-9
_PROBABILITY_TOLERANCE = 1e-11


def compute_click_outcomes(
    log: DataFrame, with_purchases: bool, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each live click's `user_id` and `path`, with the user's next action within `gap`.

    The action is a click on `next_path`, a purchase (`buys`, only if `with_purchases`), or otherwise an exit.
    """
    event_ts = col("event_timestamp")
    with_paths = log.withColumn("path", when(is_click(), page_path()))
    events = get_live_events(
        with_paths, ["pk", "user_id", "event_type", "event_timestamp", "path"]
    )
    is_step = col("path").isNotNull() | (is_purchase() & lit(with_purchases))
    steps = ordered.with_window_measures(
        events.filter(is_step & event_ts.isNotNull()).drop("event_type"),
        ["user_id"],
        [event_ts, "pk"],
        following=ordered.lead_row(event_ts, "path"),
    )
    next_step = when(
        micros_between(event_ts, "following.event_timestamp") <= to_micros(gap),
        col("following"),
    )
    return steps.filter(col("path").isNotNull()).select(
        "user_id",
        "path",
        next_step["path"].alias("next_path"),
        (next_step.isNotNull() & next_step["path"].isNull()).alias("buys"),
    )


def count_page_transitions(log: DataFrame) -> DataFrame:
    """Return the transition count, distinct users and share of outbound transitions for each pair of paths."""
    transitions = compute_click_outcomes(log, with_purchases=False).filter(
        col("next_path").isNotNull()
    )
    edges = transitions.groupBy(
        col("path").alias("from_path"), col("next_path").alias("to_path")
    ).agg(count("*").alias("transitions"), count_distinct("user_id").alias("users"))
    with_totals = ordered.with_window_measures(
        edges,
        ["from_path"],
        ["to_path"],
        leaving=ordered.group_agg(F.sum, "transitions"),
    )
    return with_totals.select(
        *edges.columns, (col("transitions") / col("leaving")).alias("share")
    )


def _build_page_graph(
    log: DataFrame, with_purchases: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the click outcome counts per path, and the transition counts (`moves`) from `path` to `next_path`."""
    outcomes = compute_click_outcomes(log, with_purchases)
    outcomes = stage(
        outcomes.groupBy("path", "next_path", "buys").agg(count("*").alias("moves"))
    )
    has_next_path = col("next_path").isNotNull()
    pages = outcomes.groupBy("path").agg(
        total("moves").alias("clicks"),
        total("moves", col("buys")).alias("direct_purchases"),
        total("moves", ~has_next_path & ~col("buys")).alias("exits"),
    )
    return stage(pages), outcomes.filter(has_next_path).drop("buys")


def _build_graph_input(
    transitions: DataFrame,
    source: str,
    target: str,
    weight: Column,
    pages: DataFrame,
    seed_value: Column,
) -> DataFrame:
    """Build the graph solver input: a weighted edge per transition and a seed row (null source) per page."""
    edges = transitions.select(
        col(source).alias("source"), col(target).alias("target"), weight.alias("weight")
    )
    seeds = pages.select(col("path").alias("target"), seed_value.alias("weight"))
    return edges.unionByName(seeds, allowMissingColumns=True)


def compute_pagerank(log: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank over the observed transitions, giving each path's long-run share of visits."""
    pages, transitions = _build_page_graph(log, with_purchases=False)
    transition_prob = damping * col("moves") / (col("clicks") - col("exits"))
    # Random jumps, including those from dangling nodes, are uniform, so rank is proportional to visits between jumps.
    edges = _build_graph_input(
        transitions.join(with_shuffle_hint(pages), "path"),
        "path",
        "next_path",
        transition_prob,
        pages,
        lit(1.0),
    )
    visits = graph.solve_flow(edges, _IMPORTANCE_TOLERANCE).toDF("path", "visits")
    total_visits = visits.agg(F.sum("visits")).first()[0]
    importance = (col("visits") / total_visits).alias("importance")
    return pages.join(with_shuffle_hint(visits), "path").select(
        "path", "clicks", importance
    )


def purchase_probability(log: DataFrame) -> DataFrame:
    """Compute each path's probability of a purchase before exit, treating observed transitions as a Markov chain."""
    pages, transitions = _build_page_graph(log, with_purchases=True)
    transition_prob = col("moves") / col("clicks")
    direct_prob = col("direct_purchases") / col("clicks")
    edges = _build_graph_input(
        transitions.join(with_shuffle_hint(pages), "path"),
        "next_path",
        "path",
        transition_prob,
        pages.filter(direct_prob > 0),
        direct_prob,
    )
    raw_probabilities = graph.solve_flow(edges, _PROBABILITY_TOLERANCE).toDF(
        "path", "chance"
    )
    probability = least(greatest("chance", lit(0.0)), lit(1.0)).alias(
        "purchase_probability"
    )
    return pages.join(with_shuffle_hint(raw_probabilities), "path", "left").select(
        *pages.columns, probability
    )


def find_shortest_paths_to_purchase(log: DataFrame) -> DataFrame:
    """Find the fewest observed transitions from each path to a purchase, and the next hop on that route."""
    pages, transitions = _build_page_graph(log, with_purchases=True)
    edges = _build_graph_input(
        transitions,
        "next_path",
        "path",
        lit(1),
        pages.filter(col("direct_purchases") > 0),
        lit(1),
    )
    distances = stage(graph.shortest_distances(edges).toDF("path", "distance"))
    next_hops = (
        transitions.join(
            with_shuffle_hint(distances.toDF("next_path", "remaining")), "next_path"
        )
        .groupBy("path")
        .agg(F.min(struct("remaining", "next_path"))["next_path"].alias("nearest"))
    )
    routes = pages.join(with_shuffle_hint(distances), "path", "left").join(
        with_shuffle_hint(next_hops), "path", "left"
    )
    return routes.select(
        "path", "distance", when(col("distance") > 1, col("nearest")).alias("next_path")
    )
