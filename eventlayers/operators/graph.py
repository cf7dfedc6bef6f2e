"""Iterative value propagation over a graph, implemented with joins and aggregations.

The input is an edge list, `links`, with `source`, `target` and `weight`. An edge with a null source
sets its target's initial value. Results have `node` and `value` for each node that receives a value.

Each step propagates values by one hop, which suits the short paths of human users. Crawlers produce
chains of thousands of pages. When convergence is slow, low-degree nodes are contracted first, which
shortens every chain by a third per pass without changing the values of the remaining nodes.
"""

import operator
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from eventlayers.scratch import rolling_checkpoint, stage
from eventlayers.session import get_shuffle_partitions, side_session

# A node with a higher out-degree, such as the home page, is a hub. Its edges are salted across tasks.
LINKS_PER_RELAY = 5_000

# Target edges per task once every core has one. Each task of each step adds overhead on the driver.
_LINKS_PER_TASK = 250_000

# Steps between checkpoints and convergence checks, for the flow and shortest-path solvers respectively.
_STEPS_PER_SWEEP = 12
_STEPS_PER_LOOK = 4

_RESIDUALS = tuple(
    f"residual_{step_index}" for step_index in range(_STEPS_PER_SWEEP + 1)
)

# Slow-convergence thresholds: the fraction of the residual left after a sweep, and the steps in a search.
_SLOW_SWEEP = 0.2
_SLOW_SEARCH = 20

# Maximum in-degree and out-degree of a contracted node, which limits the number of shortcut edges added.
_MAX_BYPASSED_DEGREE = 4
_BYPASSES_PER_ATTEMPT = 4

# A flow is considered non-convergent if its residual has not decreased for this many sweeps.
_STALLED_SWEEPS = 20

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Semiring:
    """Defines how an edge weight is applied, the identity weight, and how incoming values are aggregated."""

    along: Callable[[Column, Column], Column]
    neutral: int
    combine: Callable[[Column | str], Column]
    without_loops: Callable[[DataFrame], DataFrame]


def with_shuffle_hint(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for `rows`, whose size grows with the graph. AQE can split skewed partitions.

    A broadcast join would send the whole DataFrame through the driver for every join.
    """
    return rows.hint("merge")


def _is_self_loop() -> Column:
    return col("source").eqNullSafe(col("target"))


def _eliminate_self_loops(links: DataFrame) -> DataFrame:
    """Fold self-loops into incoming edge weights. A self-loop only scales inflow, so it needs no iteration."""
    self_loops = links.filter(_is_self_loop()).select(
        "target", col("weight").alias("loop")
    )
    weight = col("weight") / (1 - coalesce("loop", lit(0.0)))
    other_links = links.filter(~_is_self_loop()).join(
        with_shuffle_hint(self_loops), "target", "left"
    )
    return stage(other_links.select("source", "target", weight.alias("weight")))


_FLOW = _Semiring(operator.mul, 1, F.sum, _eliminate_self_loops)
_DISTANCE = _Semiring(
    operator.add, 0, F.min, lambda links: links.filter(~_is_self_loop())
)


def _initial_values(links: DataFrame) -> DataFrame:
    return links.filter(col("source").isNull()).select(
        col("target").alias("node"), col("weight").alias("value")
    )


def _split_hubs(links: DataFrame, rule: _Semiring) -> DataFrame:
    """Return the node-to-node edges, with each hub's outgoing edges salted across relay nodes.

    A `source_relay` or `target_relay` of 0 refers to the original node.
    """
    links = links.dropna(subset="source")
    num_relays = ceil(F.count("*") / LINKS_PER_RELAY).cast("int")
    hubs = stage(
        links.groupBy("source")
        .agg(num_relays.alias("relays"))
        .filter(col("relays") > 1)
    )
    salted_links = links.join(hubs, "source", "left").selectExpr(
        "source",
        "coalesce(pmod(hash(target), relays) + 1, 0) AS source_relay",
        "target",
        "0 AS target_relay",
        "weight",
    )
    relay_links = hubs.select(
        "source",
        lit(0),
        "source",
        expr("explode(sequence(1, relays))"),
        lit(rule.neutral),
    )
    return salted_links.union(relay_links)


def _tasks_per_step(spark: SparkSession, links: int) -> int:
    min_tasks = min(spark.sparkContext.defaultParallelism, links // LINKS_PER_RELAY + 2)
    return min(
        get_shuffle_partitions(spark), max(min_tasks, links // _LINKS_PER_TASK + 2)
    )


@contextmanager
def _propagation_context(
    links: DataFrame, rule: _Semiring
) -> Iterator[tuple[DataFrame, _Transform, _Transform]]:
    """Yield the initial values by `node` and `relay`, a one-hop step function and a checkpoint function.

    The edges are partitioned by source once and cached. The initial values and each step's result are
    co-partitioned with them, so a step needs a single shuffle of partially aggregated values, and results
    from multiple steps combine without a shuffle, in one task per partition. Adaptive query execution
    (AQE) would replan every step and lose that partitioning, so the loop uses a session with AQE disabled.
    A lazy checkpoint keeps the next plan small and is never written if a downstream state is checkpointed.
    """
    spark = links.sparkSession
    partitions = _tasks_per_step(spark, links.count())
    loop_spark = side_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions),
        },
    )
    join_condition = (col("source") == col("node")) & (
        col("source_relay") == col("relay")
    )
    target_keys = [col("target").alias("node"), col("target_relay").alias("relay")]
    value_agg = rule.combine(rule.along(col("value"), col("weight"))).alias("value")
    initial = stage(
        _initial_values(links).withColumn("relay", lit(0)), loop_spark
    ).repartition(partitions, "node", "relay")
    cached_links = (
        stage(_split_hubs(links, rule), loop_spark)
        .repartition(partitions, "source", "source_relay")
        .persist()
    )

    def step(values: DataFrame) -> DataFrame:
        return (
            cached_links.join(values.hint("shuffle_hash"), join_condition)
            .groupBy(target_keys)
            .agg(value_agg)
        )

    try:
        with rolling_checkpoint(spark) as save_checkpoint:
            yield initial.checkpoint(eager=False), step, save_checkpoint
    finally:
        cached_links.unpersist()


def _relax_distances(links: DataFrame, persevere: bool) -> DataFrame | None:
    """Compute shortest distances by relaxing only the edges of nodes whose distance just improved.

    Return None if the step limit is reached before convergence. `persevere` disables the limit.
    """
    distance_aggs = [
        least(F.min("value"), F.min("offer")).alias("value"),
        F.min("value").alias("before"),
    ]
    has_improved = ~col("value").eqNullSafe(col("before"))
    with _propagation_context(links, _DISTANCE) as (distances, step, save_checkpoint):
        frontier = distances
        for _ in count() if persevere else range(_SLOW_SEARCH // _STEPS_PER_LOOK):
            for steps_left in reversed(range(_STEPS_PER_LOOK)):
                candidates = step(frontier).withColumnRenamed("value", "offer")
                relaxed = (
                    distances.unionByName(candidates, allowMissingColumns=True)
                    .groupBy("node", "relay")
                    .agg(*distance_aggs)
                )
                distances = (
                    relaxed.checkpoint(eager=False)
                    if steps_left
                    else save_checkpoint(relaxed)
                )
                frontier = distances.filter(has_improved)
            if frontier.isEmpty():
                return stage(distances, links.sparkSession)
    return None


def _sweep(
    settled: DataFrame, residual: DataFrame, step: _Transform, caches: ExitStack
) -> DataFrame:
    """Return each node's `settled` flow and `_RESIDUALS`: the current residual and the one after each step.

    Each step's result is cached until `caches` closes. Reading it directly from a lazy checkpoint would
    ship the plans of all earlier steps with every task, which would then report metrics for all of them.
    """
    parts = {"settled": settled, _RESIDUALS[0]: residual}
    for name in _RESIDUALS[1:]:
        residual = parts[name] = step(residual).checkpoint(eager=False).persist()
        caches.callback(residual.unpersist)
    labelled = (
        part.selectExpr("node", "relay", "value", f"'{name}' AS part")
        for name, part in parts.items()
    )
    pivot_aggs = [
        expr(f"sum(if(part = '{name}', value, 0D)) AS {name}") for name in parts
    ]
    return reduce(DataFrame.union, labelled).groupBy("node", "relay").agg(*pivot_aggs)


def _dot_products(sweep: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of a sweep's residuals. Only this small matrix is collected to the driver."""
    upper_indices = np.triu_indices(len(_RESIDUALS))
    gram = np.empty((len(_RESIDUALS), len(_RESIDUALS)))
    dot_exprs = [
        f"coalesce(sum({_RESIDUALS[left]} * {_RESIDUALS[right]}), 0D)"
        for left, right in zip(*upper_indices)
    ]
    gram[upper_indices] = gram.T[upper_indices] = sweep.selectExpr(*dot_exprs).first()
    return gram


def _extrapolation_weights(
    gram: np.ndarray, best_norm: float
) -> tuple[np.ndarray, float]:
    """Return weights for a sweep's iterates that sum to 1, and the resulting residual norm.

    The weights minimise that norm (reduced rank extrapolation), which saves most of the steps. If this
    does not halve `best_norm`, fall back to the last iterate, which always converges.
    """
    norms = np.sqrt(np.diag(gram))
    identity = np.eye(len(gram))
    if norms.all():
        regularised = gram / np.outer(norms, norms) + 1e-14 * identity
        weights = np.linalg.lstsq(regularised, 1 / norms, rcond=0)[0] / norms
        weights /= weights.sum()
        if (norm := np.sqrt(abs(weights @ gram @ weights))) < min(
            best_norm, norms.min()
        ) / 2:
            return weights, norm
    return identity[-1], norms[-1]


def _weighted_residuals(weights: np.ndarray) -> Column:
    return expr(
        " + ".join(
            f"{weight!r}D * {name}"
            for weight, name in zip(weights.tolist(), _RESIDUALS)
        )
    )


def _propagate_residuals(
    links: DataFrame, persevere: bool, tolerance: float
) -> DataFrame | None:
    """Propagate the residual flow until it is within `tolerance`.

    Return None if convergence is slow, unless `persevere` is set.
    """
    best_norm, stalled_sweeps = np.inf, 0
    with _propagation_context(links, _FLOW) as (residual, step, save_checkpoint):
        # Initialise with zeros to preserve the partitioning, which an empty DataFrame would lose.
        settled = residual.withColumn("value", lit(0.0))
        while stalled_sweeps < _STALLED_SWEEPS:
            with ExitStack() as caches:
                sweep = save_checkpoint(_sweep(settled, residual, step, caches))
            if not np.isfinite(gram := _dot_products(sweep)).all():
                break
            weights, norm = _extrapolation_weights(gram, best_norm)
            stalled_sweeps = 0 if norm < best_norm * (1 - 1e-9) else stalled_sweeps + 1
            best_norm = min(best_norm, norm)
            # Iterate k has accumulated residuals 0 to k - 1, and residual k remains.
            settled = sweep.withColumn(
                "value", col("settled") + _weighted_residuals(1 - weights.cumsum())
            )
            residual = sweep.withColumn("value", _weighted_residuals(weights))
            if residual.filter(
                F.abs("value") > tolerance * greatest("settled", lit(1.0))
            ).isEmpty():
                return stage(
                    settled.select("node", "relay", "value"), links.sparkSession
                )
            if not persevere and norm > _SLOW_SWEEP * np.sqrt(gram.max()):
                return None
    raise ArithmeticError("The flow does not die out, so its values cannot settle.")


def _contract_independent_set(
    links: DataFrame, rule: _Semiring, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Contract an independent set of low-degree nodes. Return the new edge list and those nodes' incoming edges."""
    endpoints = links.dropna(subset="source").selectExpr(
        "stack(2, source, true, target, false) AS (node, is_source)"
    )
    degree = greatest(count_if("is_source"), count_if(~col("is_source")))
    candidates = stage(
        endpoints.groupBy("node")
        .agg(degree.alias("degree"))
        .filter(col("degree") <= _MAX_BYPASSED_DEGREE)
    )

    def key_by(join_key: str, nodes: DataFrame) -> DataFrame:
        return with_shuffle_hint(nodes.select(col("node").alias(join_key)))

    conflicts = links.join(key_by("target", candidates), "target").join(
        key_by("source", candidates), "source"
    )
    # Break ties between adjacent candidates by seeded hash, deferring the higher one to a later pass.
    defer_source = xxhash64("source", lit(seed)) > xxhash64("target", lit(seed))
    deferred = conflicts.select(
        when(defer_source, col("source")).otherwise(col("target")).alias("node")
    )
    selected = stage(candidates.join(with_shuffle_hint(deferred), "node", "left_anti"))

    incoming = links.join(key_by("target", selected), "target", "left_semi")
    outgoing = links.join(key_by("source", selected), "source", "left_semi")
    shortcuts = (
        incoming.selectExpr("source", "target AS node", "weight AS first_leg")
        .join(
            with_shuffle_hint(
                outgoing.selectExpr("source AS node", "target", "weight")
            ),
            "node",
        )
        .select(
            "source",
            "target",
            rule.along(col("first_leg"), col("weight")).alias("weight"),
        )
    )
    remaining = links.join(key_by("target", selected), "target", "left_anti").join(
        key_by("source", selected), "source", "left_anti"
    )
    merged = (
        remaining.unionByName(shortcuts)
        .groupBy("source", "target")
        .agg(rule.combine("weight").alias("weight"))
    )
    return rule.without_loops(stage(merged)), incoming


def _solve(
    links: DataFrame,
    rule: _Semiring,
    solver: Callable[[DataFrame, bool], DataFrame | None],
) -> DataFrame:
    links = rule.without_loops(links.select("source", "target", "weight"))
    contractions: list[DataFrame] = []
    persevere = False
    while (values := solver(links, persevere)) is None:
        for _ in range(_BYPASSES_PER_ATTEMPT):
            links, incoming = _contract_independent_set(
                links, rule, seed=len(contractions)
            )
            contractions.append(incoming)
            if persevere := incoming.count() < _STEPS_PER_SWEEP:
                break

    values = values.filter(col("relay") == 0).select("node", "value")
    for incoming in reversed(contractions):
        propagated = incoming.join(
            with_shuffle_hint(values.withColumnRenamed("node", "source")), "source"
        ).select(
            col("target").alias("node"),
            rule.along(col("value"), col("weight")).alias("value"),
        )
        contributions = propagated.union(_initial_values(incoming))
        values = stage(
            values.union(contributions.groupBy("node").agg(rule.combine("value")))
        )
    return values


def shortest_distances(links: DataFrame) -> DataFrame:
    """Return the shortest-path distance to each reachable node, with no hop limit. Weights must be positive."""
    return _solve(links, _DISTANCE, _relax_distances)


def solve_flow(links: DataFrame, tolerance: float) -> DataFrame:
    """Solve the linear system where each node's value is its initial value plus the weighted sum of its sources.

    Edges must be unique by source and target, and the flow must decay to zero, as in an absorbing random
    walk. Each equation holds to within `tolerance`, which is relative for values above 1. Raises
    `ArithmeticError` if the flow does not converge.
    """
    return _solve(links, _FLOW, partial(_propagate_residuals, tolerance=tolerance))
