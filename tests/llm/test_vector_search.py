from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from eventlayers.llm.vector_search import PivotIndex, quantise
from tests.llm.corpora import to_multiset

VECTOR_SCHEMA = "vec_id long, vector array<long>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force(vectors: dict, queries: dict, k: int) -> Counter:
    result = Counter()
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        result.update(
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )
    return result


def test_matches_brute_force_with_ties_skew_and_unindexed_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (1500, 5)) * rng.integers(1, 4, (1500, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    queries = {i: vectors[i] for i in range(0, 1500, 20)} | {
        -1: [900, 0, 0, 0, -900],
        -2: [0] * 5,
    }
    index = PivotIndex.build(
        spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA),
        pivots=5,
        shell_size=300,
    )
    result_df = index.search(
        spark.createDataFrame(list(queries.items()), VECTOR_SCHEMA), k=7, block_size=16
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(vectors, queries, 7)
    assert index.shells.agg(F.max(size("members")), F.sum(size("members"))).first() == (
        300,
        1500,
    )


def test_search_prunes_most_shells_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = 1000 * np.eye(8, dtype=int)[rng.integers(0, 8, 1600)] + rng.integers(
        -9, 9, (1600, 8)
    )
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    visit_counts = []
    original_visits = PivotIndex._visits

    def count_visits(*args):
        visit_counts.append(original_visits(*args).count())
        return original_visits(*args)

    monkeypatch.setattr(PivotIndex, "_visits", count_visits)
    index = PivotIndex.build(df, pivots=32, shell_size=25)
    result_df = index.search(df.filter("vec_id < 40"), k=3, block_size=1)
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(
        vectors, {i: vectors[i] for i in range(40)}, 3
    )
    assert sum(visit_counts) < 0.3 * 40 * index.shells.count()


def test_handles_edge_cases_and_conflicting_columns(spark):
    valid_vectors = {
        1: [2**30 + 1, 3],
        2: [2**30 + 3, -1],
        3: [],
        4: [1, 2, 3, 4],
        5: [1, 2],
    }
    ignored_rows = [
        (5, [1, 1]),
        (5, [1, 2]),
        (None, [1, 1]),
        (6, None),
        (7, [1, None]),
        (8, [2**62, 0]),
    ]
    df = spark.createDataFrame([*valid_vectors.items(), *ignored_rows], VECTOR_SCHEMA)
    df = df.withColumns(
        dict.fromkeys(["pivot", "rank", "score", "distance", "run"], lit("clash"))
    )
    assert to_multiset(
        PivotIndex.build(df).search(df, k=20), *RESULT_COLUMNS
    ) == brute_force(valid_vectors, valid_vectors, 20)


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.02, -0.001, float("nan"), float("-inf"), None],)], "embedding array<float>"
    )
    assert df.select(quantise("embedding", 64)).first()[0] == [1, -1, None, None, None]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_search_returns_no_rows_without_neighbours(spark, rows):
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert PivotIndex.build(df).search(df, k=3).count() == 0
