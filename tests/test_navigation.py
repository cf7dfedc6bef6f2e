"""Tests for page graph metrics, using dense linear algebra and breadth-first search as references."""

import re
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from eventlayers.operators import graph
from eventlayers.queries import behaviour, common_sql
from eventlayers.scratch import get_checkpoint_dir
from eventlayers.session import temporary_settings
from eventlayers.sources import filesystem
from tests import awkward_dataset
from tests.equivalence import run_sql
from tests.rows import change, collect_dicts, make_df, get_physical_plan

BUY, LEAVE = object(), object()


@pytest.fixture(scope="module")
def crawled_data(tmp_path_factory):
    """Write a crawler's long chain with a self-loop and a back edge, a hub, and pages with no path to a purchase."""
    pages_by_user = {
        "crawler": [f"/{n}" for n in (*range(30), 29, 29, 28, *range(29, 60))] + [None],
        "reader": [page for n in range(12) for page in ("/home", f"/help/{n}")],
        "buyer": ["/offer", "/59", None, "/thanks"],
    }
    rows = [
        change(
            f"{user_id}{n}",
            happened=n,
            user_id=user_id,
            page=page,
            event_type="click" if page else "purchase",
        )
        for user_id, pages in pages_by_user.items()
        for n, page in enumerate(pages)
    ]
    return awkward_dataset.write(
        tmp_path_factory.mktemp("crawled"), {"bronze_events": rows}
    )


@pytest.fixture(params=["medium_data", "awkward_data", "crawled_data", "empty_data"])
def data_dir(request, monkeypatch):
    if request.param == "crawled_data":
        monkeypatch.setattr(graph, "LINKS_PER_RELAY", 5)
    return request.getfixturevalue(request.param)


def _count_transitions(data_dir, with_purchases):
    """Return the sorted page paths and the transition counts from each to the next page, `BUY` or `LEAVE`."""
    events = run_sql(
        f"""SELECT user_id, epoch_us(event_timestamp) AS time, event_type, {common_sql.PATH} AS path
        FROM {common_sql.live_events_sql()} WHERE time IS NOT NULL
            AND (event_type = 'click' AND page IS NOT NULL OR event_type = 'purchase' AND {with_purchases})
        ORDER BY user_id, time, pk""",
        data_dir,
    ).to_pylist()
    transitions = Counter()
    for event, next_event in pairwise([*events, {"user_id": None}]):
        if event["event_type"] != "click":
            continue
        if (
            next_event["user_id"] != event["user_id"]
            or next_event["time"] - event["time"] > 1_800_000_000
        ):
            transitions[event["path"], LEAVE] += 1
        else:
            transitions[
                event["path"],
                next_event["path"] if next_event["event_type"] == "click" else BUY,
            ] += 1
    return sorted({path for path, _ in transitions}), transitions


def _build_transition_matrix(transitions, sources, targets):
    return np.array(
        [transitions[source, target] for source in sources for target in targets]
    ).reshape(len(sources), len(targets))


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    paths, transitions = _count_transitions(data_dir, with_purchases=False)
    rows = sorted(
        collect_dicts(behaviour.page_importance(spark, data_dir)),
        key=lambda row: row["path"],
    )
    assert [row["path"] for row in rows] == paths
    assert [row["clicks"] for row in rows] == _build_transition_matrix(
        transitions, paths, [*paths, LEAVE]
    ).sum(1).tolist()
    if paths:
        count_matrix = _build_transition_matrix(transitions, paths, paths)
        damped_probs = (
            0.85 * count_matrix / np.maximum(count_matrix.sum(1, keepdims=True), 1)
        )
        transition_probs = damped_probs + (
            1 - damped_probs.sum(1, keepdims=True)
        ) / len(paths)
        assert [row["importance"] for row in rows] == pytest.approx(
            np.linalg.matrix_power(transition_probs, 512)[0], rel=2e-8
        )


def test_purchase_probability_matches_absorbing_markov_chain(spark, data_dir):
    paths, transitions = _count_transitions(data_dir, with_purchases=True)
    count_matrix, (purchases, exits) = (
        _build_transition_matrix(transitions, paths, paths),
        _build_transition_matrix(transitions, paths, [BUY, LEAVE]).T,
    )
    clicks = count_matrix.sum(1) + purchases + exits
    expected = np.linalg.solve(np.diag(clicks) - count_matrix, purchases)
    distances = _compute_distances(transitions)

    rows = sorted(
        collect_dicts(behaviour.page_purchase_probability(spark, data_dir)),
        key=lambda row: row["path"],
    )

    assert [tuple(row.values())[:4] for row in rows] == list(
        zip(paths, clicks, purchases, exits)
    )
    assert [row["purchase_probability"] for row in rows] == pytest.approx(
        expected, abs=1e-9
    )
    assert all(
        row["purchase_probability"] == 0 for row in rows if row["path"] not in distances
    )


def _compute_distances(transitions):
    distances, frontier = {BUY: 0}, {BUY}
    while frontier := {
        path
        for path, target in transitions
        if target in frontier and path not in distances
    }:
        distances |= dict.fromkeys(frontier, max(distances.values()) + 1)
    return distances


def test_clicks_to_purchase_matches_bfs_shortest_paths(spark, data_dir):
    paths, transitions = _count_transitions(data_dir, with_purchases=True)
    distances = _compute_distances(transitions)

    def build_expected_row(path):
        distance = distances.get(path)
        next_hops = [
            target
            for target in paths
            if distance
            and transitions[path, target]
            and distances.get(target) == distance - 1
        ]
        return {
            "path": path,
            "distance": distance,
            "next_path": min(next_hops, default=None),
        }

    rows = sorted(
        collect_dicts(behaviour.clicks_to_purchase(spark, data_dir)),
        key=lambda row: row["path"],
    )
    assert rows == [build_expected_row(path) for path in paths]


def _make_ring_graph(spark, weight):
    edges = [(None, "a", 1.0), ("a", "b", weight), ("b", "a", weight)]
    columns = ("source", "target", "weight")
    return make_df(
        spark,
        (dict(zip(columns, edge)) for edge in edges),
        "source string, target string, weight double",
    )


def test_solver_preserves_session_config_and_cleans_up_checkpoints(spark):
    aqe_settings = []
    original_dot_products = graph._dot_products

    def dot_products_spy(sweep_df):
        aqe_settings.append(spark.conf.get("spark.sql.adaptive.enabled"))
        return original_dot_products(sweep_df)

    with patch.object(graph, "_dot_products", dot_products_spy):
        flow_df = graph.solve_flow(_make_ring_graph(spark, 0.5), tolerance=1e-12)
    assert set(aqe_settings) == {"true"} and not filesystem.glob(
        spark, f"{get_checkpoint_dir(spark)}/rdd-*"
    )
    assert dict(flow_df.collect()) == pytest.approx({"a": 4 / 3, "b": 2 / 3})


def test_non_converging_flow_raises(spark):
    with patch.object(graph, "_STALLED_SWEEPS", 2), pytest.raises(ArithmeticError):
        graph._propagate_residuals(
            _make_ring_graph(spark, 1.0), persevere=True, tolerance=1e-9
        )


def test_small_graph_step_caps_partitions_at_default_parallelism(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_RELAY", 5)
    edges_df = spark.range(1000).selectExpr(
        "nullif(id, 0) AS source", "id + 1 AS target", "0.5D AS weight"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        with graph._propagation_context(edges_df, graph._FLOW) as (initial_df, step, _):
            assert step(initial_df).rdd.getNumPartitions() <= max(
                2, spark.sparkContext.defaultParallelism
            )


def test_purchase_probability_caps_shuffle_partitions_at_default_parallelism(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_RELAY", 1)
    clicks = [change(f"c{n}", user_id=f"u{n}", page=f"/{n}") for n in range(200)]
    purchases = [
        change(f"p{n}", happened=1, user_id=f"u{n}", event_type="purchase")
        for n in range(200)
    ]
    data_dir = awkward_dataset.write(tmp_path, {"bronze_events": clicks + purchases})
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        with patch.object(
            graph, "side_session", wraps=graph.side_session
        ) as session_spy:
            rows = collect_dicts(behaviour.page_purchase_probability(spark, data_dir))
    assert [row["purchase_probability"] for row in rows] == [1] * 200
    assert int(session_spy.call_args.args[1]["spark.sql.shuffle.partitions"]) <= max(
        2, spark.sparkContext.defaultParallelism
    )


def test_sweeps_combine_steps_without_shuffle(spark, medium_data):
    plans, original_sweep = [], graph._sweep

    def sweep_spy(*args):
        plans.append(get_physical_plan(sweep_df := original_sweep(*args)))
        return sweep_df

    with patch.object(graph, "_sweep", sweep_spy):
        behaviour.page_purchase_probability(spark, medium_data)
    assert len(plans) > 1 and not any("Exchange" in plan for plan in plans)


def test_serialized_task_size_does_not_grow_across_sweep_steps(spark):
    task_sizes, original_sweep = [], graph._sweep
    serialize = spark._jvm.org.apache.commons.lang3.SerializationUtils.serialize

    def sweep_spy(solution_df, residual_df, step, *args):
        def step_spy(values_df):
            propagated_df = step(values_df)
            task_sizes.append(
                len(serialize(propagated_df._jdf.queryExecution().toRdd()))
            )
            return propagated_df

        return original_sweep(solution_df, residual_df, step_spy, *args)

    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with patch.object(graph, "_sweep", sweep_spy):
        flow_df = graph.solve_flow(_make_ring_graph(spark, 0.5), tolerance=1e-12)
    assert dict(flow_df.collect()) == pytest.approx({"a": 4 / 3, "b": 2 / 3})
    assert max(task_sizes[3:]) < 1.1 * max(task_sizes[:3])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def _get_broadcast_join_keys(stage_spy, result_df):
    """Return the first key of each broadcast hash join in the plans of the staged DataFrames and the result."""
    dfs = [call.args[0] for call in stage_spy.call_args_list] + [result_df]
    return [
        key
        for df in dfs
        for key in re.findall(r"BroadcastHashJoin \[(\w+)", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    "query",
    [
        behaviour.page_purchase_probability,
        behaviour.page_importance,
        behaviour.clicks_to_purchase,
    ],
)
def test_page_graph_queries_broadcast_only_hubs(spark, small_data, query):
    with patch.object(graph, "stage", wraps=graph.stage) as stage_spy:
        result_df = query(spark, small_data)
    assert _get_broadcast_join_keys(stage_spy, result_df) == ["source"]


def test_node_contraction_uses_no_broadcast_joins(spark):
    with patch.object(graph, "stage", wraps=graph.stage) as stage_spy:
        _, incoming_edges_df = graph._contract_independent_set(
            _make_ring_graph(spark, 0.5), graph._FLOW, seed=0
        )
    assert (
        incoming_edges_df.count() > 0
        and _get_broadcast_join_keys(stage_spy, incoming_edges_df) == []
    )
