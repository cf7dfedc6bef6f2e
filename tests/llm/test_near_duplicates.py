import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from eventlayers.llm import components, dart_minhash
from eventlayers.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# A band size of 1 produces large LSH buckets, and blocks of four split them into many tiles.
HIGH_COLLISION_OPTIONS = {
    "similarity": Similarity(bands=16, band_size=1),
    "block_bytes": 1 << 14,
}


def brute_force(rows: list[tuple]) -> Counter:
    def count_shingles(text: str | None) -> Counter:
        words = (text or "").encode().lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    multisets = [count_shingles(row[1]) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        smaller, larger = sorted((multisets[i], multisets[j]), key=len)
        intersection_size = (smaller & larger).total()
        if (
            intersection_size
            and intersection_size
            / (smaller.total() + larger.total() - intersection_size)
            >= 0.8
        ):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    representatives = [
        min(members, key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i))
        for members in clusters
    ]
    return Counter(
        (row[0], rows[representatives[i]][0], len(clusters[i]), representatives[i] == i)
        for i, row in enumerate(rows)
    )


def make_adversarial_corpus() -> list[tuple]:
    """Build rows with chained edits, variants around the similarity threshold, and texts sharing a long passage."""
    rng, texts = random.Random(0), []

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"e{rng.random()}"
        return " ".join(words)

    texts.append(generate_text(10, 200))
    for _ in range(30):
        texts.append(replace_random_words(texts[-1], 4))
    texts += [
        replace_random_words(generate_text(11, 200), rng.randrange(8))
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(12, 100)} {generate_text(100 + i, rng.randrange(5, 50))}"
        for i in range(50)
    ]
    texts += ["la " * count for count in (20, 100, 110, 400)]
    texts += [generate_text(13, 50), generate_text(13, 50).upper(), "a b", "a  B", "a"]
    return list(zip(rng.sample(range(900), len(texts)), texts))


def test_signature_match_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    for size, scale in [(1, 1.0), (3, 0.01), (40, 500.0), (5000, 2.0)]:
        elements = np.tile(rng.integers(0, 2**63, size, np.uint64), 2)
        weights = rng.exponential(scale, (2, size))
        left, right = dart_minhash.compute_signatures(
            elements, weights.reshape(-1), np.array([0, size, 2 * size]), 4096
        )
        assert (left == right).mean() == pytest.approx(
            weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
        )


@pytest.mark.parametrize(
    "settings", [{}, HIGH_COLLISION_OPTIONS], ids=["default", "crowded"]
)
def test_clusters_match_brute_force(spark, settings):
    rows = make_adversarial_corpus() + make_edge_case_rows()
    clusters = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), **settings
    )
    assert to_multiset(
        clusters, "doc_id", "class_id", "class_size", "kept"
    ) == brute_force(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (row[0],) for row in brute_force(make_edge_case_rows()) if row[3]
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), (500, 400), (7, 7)], "a long, b long"
    )
    assert dict(components.find_connected_components(edges).collect()) == dict.fromkeys(
        range(1, 300), 0
    ) | {500: 400}


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
