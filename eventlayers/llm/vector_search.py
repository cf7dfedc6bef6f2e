"""Exact top-k inner-product search over a pivot-distance index (iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are sorted
by distance and stored in shells of bounded size, which are scanned in smaller slices called annuli.
By the triangle inequality, the difference between the pivot distances of a query and a vector is a
lower bound on the distance between them. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, this gives an upper
bound on every score in an annulus.

A query first scans its home shell (the one it would be indexed in) to get a score threshold. It then
scans only the shells and annuli whose upper bound reaches that threshold. Neighbouring queries are
processed in blocks. On clustered data most shells are pruned. Unstructured data allows no pruning, and
the search then costs as much as a blocked matrix multiplication.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from eventlayers.llm.tasks import (
    Columns,
    bottom_k_sample,
    map_partitions,
    stage,
    workspace,
)
from eventlayers.operators import ordered

_ANNULUS_SIZE = 256
_PIVOT_REFINEMENTS = 4

# Relative tolerance that widens the pruning bounds so floating-point error cannot discard a valid result.
_PRUNING_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Non-finite components become null."""
    return transform(
        embedding,
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class PivotIndex:
    """Pivot-distance index over a table of `vec_id` and `vector` (an integer array).

    Rows are excluded from both the index and the queries if the id, the vector or any component is null,
    or if their scores could overflow 64 bits. Rows are deduplicated by id, keeping the greatest vector.
    Vectors of different lengths are zero-padded.
    """

    pivots: np.ndarray
    shells: DataFrame
    longest_squared: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 64,
        shell_size: int = 4096,
        sample_size: int = 8192,
    ) -> Self:
        """Index all valid rows, fitting the pivots on a sample of at most `sample_size` rows."""
        with workspace(vectors.sparkSession) as persist_result:
            valid_vectors = stage(_select_valid_vectors(vectors))
            sample = bottom_k_sample(
                valid_vectors.withColumn("draw", xxhash64("vec_id")),
                valid_vectors.count(),
                sample_size,
            )
            centroids = _choose_pivots(
                _to_matrix(sample.toArrow()["vector"].combine_chunks()).astype(float),
                pivots,
            )
            shells = persist_result(
                _assign_blocks(
                    _assign_pivots(valid_vectors, centroids), ["pivot"], shell_size
                )
                .groupBy("pivot", col("run").alias("shell"))
                .agg(
                    F.min("distance").alias("inner"),
                    F.max("squared").alias("longest_squared"),
                    sort_array(
                        collect_list(struct("distance", "vec_id", "squared", "vector"))
                    ).alias("members"),
                )
            )
        return cls(
            centroids, shells, shells.agg(F.max("longest_squared")).first()[0] or 0.0
        )

    def search(self, queries: DataFrame, k: int, block_size: int = 1024) -> DataFrame:
        """Find up to `k` vectors with the highest inner product for each query, excluding the query's own id.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties are broken by ascending `vec_id`.
        The result is empty if there are no queries or no indexed vectors.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        with workspace(queries.sparkSession) as persist_result:
            keyed_queries = stage(
                _assign_blocks(
                    _assign_pivots(_select_valid_vectors(queries), self.pivots),
                    [],
                    block_size,
                )
            )
            home_hits = stage(
                self._expand(
                    keyed_queries.withColumn("to_beat", lit(_NO_SCORE)), k, home=True
                )
            )
            thresholds = home_hits.groupBy(col("query_id").alias("vec_id")).agg(
                when(count("*") >= k, F.min("score")).alias("to_beat")
            )
            other_hits = self._expand(
                keyed_queries.join(thresholds, "vec_id", "left"), k, home=False
            )
            rank = row_number().over(
                Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
            )
            ranked = home_hits.union(other_hits).select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            return persist_result(ranked.filter(col("rank") <= k))

    def _directory(self) -> DataFrame:
        """Return the pivot-distance range [`lower`, `upper`) of each shell, without its vectors."""
        shells = self.shells.select("pivot", "shell", "inner")
        next_shells = shells.select(
            "pivot", (col("shell") - 1).alias("shell"), col("inner").alias("upper")
        )
        return shells.join(next_shells, ["pivot", "shell"], "left").select(
            "pivot",
            "shell",
            when(col("shell") > 0, col("inner")).otherwise(0.0).alias("lower"),
            coalesce("upper", lit(float("inf"))).alias("upper"),
        )

    def _visits(self, blocks: DataFrame, home: bool) -> DataFrame:
        """Return the shells that each query block must scan."""
        compute_ranges = partial(
            _compute_search_ranges,
            pivots=self.pivots,
            longest_squared=self.longest_squared,
            home=home,
        )
        search_ranges = map_partitions(
            blocks,
            compute_ranges,
            "run long, pivot int, nearest double, farthest double",
        )
        return search_ranges.join(self._directory(), "pivot").filter(
            "lower <= farthest AND upper >= nearest"
        )

    def _expand(self, queries: DataFrame, k: int, home: bool) -> DataFrame:
        query = struct("vec_id", "pivot", "distance", "squared", "vector", "to_beat")
        blocks = stage(queries.groupBy("run").agg(collect_list(query).alias("queries")))
        block_shell_pairs = (
            self._visits(blocks, home)
            .join(blocks, "run")
            .join(self.shells, ["pivot", "shell"])
        )
        scan = partial(_scan_shells, pivots=self.pivots, k=k, home=home)
        block_shell_pairs = block_shell_pairs.select(
            "pivot", "lower", "upper", "queries", "members"
        )
        return map_partitions(
            block_shell_pairs, scan, "query_id long, vec_id long, score long"
        )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    rows = rows.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_index_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            points = _to_matrix(batch["vector"]).astype(float)
            distances = _pivot_distances(points, pivots)
            yield {name: batch[name] for name in ("vec_id", "vector")} | {
                "pivot": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
                "squared": (points**2).sum(axis=1),
            }

    return map_partitions(
        vectors,
        compute_index_keys,
        "vec_id long, vector array<long>, pivot int, distance double, squared double",
    )


def _assign_blocks(
    keyed_vectors: DataFrame, partition_by: list[str], size: int
) -> DataFrame:
    """Split rows into blocks of `size` in index key order, storing the block number in `run`."""
    ranked = ordered.with_window_measures(
        keyed_vectors,
        partition_by,
        ["pivot", "distance", "vec_id"],
        rank=ordered.row_number(),
    )
    return ranked.withColumn("run", expr(f"(rank - 1) div {size}"))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute point-to-pivot distances from differences, since dot products lose precision for nearby points."""
    width = max(points.shape[1], pivots.shape[1])
    points, pivots = (
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])
        for matrix in (points, pivots)
    )
    return np.column_stack([np.linalg.norm(points - pivot, axis=1) for pivot in pivots])


def _choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Results are exact for any pivots, but centroids prune better."""
    if not len(sample):
        return np.zeros((1, 0))
    pivots = sample[:num_pivots]
    for _ in range(_PIVOT_REFINEMENTS):
        nearest = (
            _dot_products(sample, pivots) - (pivots**2).sum(axis=1) / 2
        ).argmax(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


class _Points:
    """NumPy representation of a query block or the vectors in a shell."""

    def __init__(self, rows: pa.StructArray) -> None:
        self.ids, self.distance, self.squared = (
            rows.field(n).to_numpy() for n in ("vec_id", "distance", "squared")
        )
        self.vectors = _to_matrix(rows.field("vector"))


class _Queries(_Points):
    def __init__(self, rows: pa.StructArray) -> None:
        super().__init__(rows)
        self.pivot = rows.field("pivot").to_numpy()
        self.to_beat = rows.field("to_beat").fill_null(_NO_SCORE).to_numpy()

    def radius(
        self,
        thresholds: np.ndarray,
        longest_squared: float,
        pivot_distances: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum distance from each query at which a vector can still reach its score threshold."""
        squared_radius = (self.squared + longest_squared) * (
            1 + _PRUNING_TOLERANCE
        ) - 2.0 * thresholds
        return (
            np.sqrt(np.maximum(squared_radius, 0))
            + _PRUNING_TOLERANCE * pivot_distances
        )

    def bisector_gap(self, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on each query's distance to any vector nearer the given pivot than the query's pivot."""
        return (pivot_distances - self.distance) / 2


def _compute_search_ranges(
    batches: Iterable[pa.RecordBatch],
    pivots: np.ndarray,
    longest_squared: float,
    home: bool,
) -> Iterator[Columns]:
    """Yield the pivot-distance range that may still contain results, for each query block and pivot."""
    for batch in batches:
        for block_id, rows in zip(batch["run"].to_pylist(), batch["queries"]):
            queries = _Queries(rows.values)
            if home:
                pivot_distances = queries.distance
                radius = 0.0
                is_candidate = np.arange(len(pivots))[:, None] == queries.pivot
            else:
                pivot_distances = _pivot_distances(queries.vectors, pivots).T
                radius = queries.radius(
                    queries.to_beat, longest_squared, pivot_distances
                )
                is_candidate = queries.bisector_gap(pivot_distances) <= radius
            candidate_pivots = np.flatnonzero(is_candidate.any(axis=1))
            yield {
                "run": np.full(len(candidate_pivots), block_id),
                "pivot": candidate_pivots,
                "nearest": np.where(is_candidate, pivot_distances - radius, np.inf).min(
                    axis=1
                )[candidate_pivots],
                "farthest": np.where(
                    is_candidate, pivot_distances + radius, -np.inf
                ).max(axis=1)[candidate_pivots],
            }


def _scan_shells(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, k: int, home: bool
) -> Iterator[Columns]:
    for batch in batches:
        for pivot, lower, upper, query_block, members in zip(*batch.columns):
            queries = _Queries(query_block.values)
            pivot = pivot.as_py()
            lower = lower.as_py()
            upper = upper.as_py()
            is_home = (
                (queries.pivot == pivot)
                & (lower <= queries.distance)
                & (queries.distance < upper)
            )
            if (is_home == home).any():
                queries = _Queries(query_block.values.filter(pa.array(is_home == home)))
                yield _scan_shell(
                    queries, _Points(members.values), pivots[pivot : pivot + 1], k
                )


def _scan_shell(
    queries: _Queries, shell: _Points, pivot: np.ndarray, k: int
) -> Columns:
    """Return each query's top `k` hits in a shell, scanning annuli nearest first and tightening the thresholds."""
    pivot_distances = _pivot_distances(queries.vectors, pivot)[:, 0]
    annuli = [
        slice(start, start + _ANNULUS_SIZE)
        for start in range(0, len(shell.ids), _ANNULUS_SIZE)
    ]
    extents = (shell.distance[annulus][[0, -1]] for annulus in annuli)
    lower_bounds = np.array(
        [
            np.maximum(inner - pivot_distances, pivot_distances - outer)
            for inner, outer in extents
        ]
    )
    # Matrix multiplication is fast in float64, and exact as long as no partial sum can reach 2**53.
    dtype = (
        float if queries.squared.max() * shell.squared.max() < 2.0**104 else np.int64
    )
    top_scores, candidates = np.repeat(queries.to_beat[:, None], k, axis=1), [
        np.empty((3, 0), np.int64)
    ]
    for annulus_idx in np.argsort(lower_bounds.sum(axis=1)):
        annulus, lower_bound = annuli[annulus_idx], np.maximum(
            lower_bounds[annulus_idx], queries.bisector_gap(pivot_distances)
        )
        active = np.flatnonzero(
            lower_bound
            <= queries.radius(
                top_scores[:, 0], shell.squared[annulus].max(), pivot_distances
            )
        )
        scores = _dot_products(
            queries.vectors[active].astype(dtype), shell.vectors[annulus].astype(dtype)
        ).astype(np.int64)
        scores[queries.ids[active, None] == shell.ids[annulus]] = _NO_SCORE
        top_scores[active] = np.partition(
            np.hstack([top_scores[active], scores]), -k, axis=1
        )[:, -k:]
        row, column = np.nonzero(
            scores >= np.maximum(top_scores[active, :1], _NO_SCORE + 1)
        )
        candidates.append(
            np.array([active[row], shell.ids[annulus][column], scores[row, column]])
        )
        if sum(hits.shape[1] for hits in candidates) > 4 * top_scores.size:
            candidates = [_top_k_per_query(np.hstack(candidates), top_scores[:, 0], k)]
    query_idx, vec_id, score = _top_k_per_query(
        np.hstack(candidates), top_scores[:, 0], k
    )
    return {"query_id": queries.ids[query_idx], "vec_id": vec_id, "score": score}


def _top_k_per_query(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top `k` hits that meet its threshold. Each column of `hits` is (query index, id, score)."""
    hits = hits[:, hits[2] >= thresholds[hits[0]]]
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]
