import random
from collections import Counter

import pytest

from eventlayers.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, iteratively redistributing the excess from sources capped by `max_repeats`."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in uncapped
            if scale * weights[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def test_targets_are_redistributed_and_met_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["B", "a", "b", "z10", "z2", "é", "￿", "😀", None]
    rows = [
        (i, generate_text(i, int(rng.lognormvariate(3, 1))), rng.choice(sources))
        for i in range(900)
    ]
    rows += [row for row in make_edge_case_rows() if len(row[1] or "") < 1000] + [
        (2000, None, "wordless")
    ]
    mix_args = (cyclic_weights([5, 2, 1]), 1.5, 2.0)
    plan = plan_mix(with_conflicting_columns(documents(spark, rows)), *mix_args)
    plan_rows = plan.collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)},
        1.5 * sizes.total(),
        2.0,
    )
    assert to_multiset(plan, "doc_id", "size") == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert all(
            abs(row.copies - target / max(1, sizes[source])) < 1 for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )

    repartitioned_plan = plan_mix(documents(spark, rows[::-1], partitions=1), *mix_args)
    assert to_multiset(repartitioned_plan, "doc_id", "taken") == to_multiset(
        plan, "doc_id", "taken"
    )


def test_targets_are_met_with_skewed_document_sizes(spark):
    weights = {"a": 0.3, "b": 0.9, "c": 1.05, "d": 1.5, None: 1.75}
    lengths = [3000, 600, 500] + [20 + i % 60 for i in range(100)]
    rows = [
        (i, generate_text(i, length), source)
        for source in weights
        for i, length in enumerate(lengths)
    ]
    sampled_sizes = Counter()
    for row in plan_mix(
        documents(spark, rows), named_weights(weights), total_share=1.1
    ).collect():
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - rate * sum(lengths)) < 80
        for source, rate in weights.items()
    )


def test_upsampling_preserves_rows_and_respects_max_repeats(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mixed_df = mix_sources(
        docs, named_weights({"b": 1, None: 3}), total_share=10, max_repeats=3
    )
    assert mixed_df.dtypes == docs.dtypes
    assert to_multiset(mixed_df, "doc_id", "text", "source") == Counter(
        3 * [row for row in make_edge_case_rows() if row[2] in ("b", None)]
    )


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), cyclic_weights([1])).count() == 0
