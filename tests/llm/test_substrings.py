import random
from collections import Counter

import pytest

from eventlayers.llm.corpus import select_keyed_texts
from eventlayers.llm.substrings import remove_repeated_passages, find_repeated_spans
from eventlayers.session import temporary_settings
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import get_physical_plan

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force(rows: list[tuple], window: int) -> Counter:
    doc_words = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    doc_ngrams = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for _, words in doc_words
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(doc_words, doc_ngrams):
        for ngram in ngrams if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    result = Counter()
    for (doc_id, words), ngrams in zip(doc_words, doc_ngrams):
        duplicate_starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            position for i in duplicate_starts for position in range(i, i + window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result[
            doc_id, len(words), len(removed_positions), " ".join(remaining_words)
        ] += 1
    return result


def make_overlapping_corpus(seed: int, vocabulary: int) -> list[tuple]:
    """Build documents by concatenating overlapping spans of earlier ones, producing a highly branched graph."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed, 200, vocabulary).split(),
        ["la"] * 120,
        ["la", "di"] * 70,
    ]
    for i in range(80):
        words = []
        for _ in range(rng.randrange(4)):
            source_words = rng.choice(texts)
            start = rng.randrange(len(source_words) + 1)
            words += (
                source_words[start : start + rng.randrange(150)]
                + generate_text(i, rng.randrange(3), vocabulary).split()
            )
        texts.append(words)
    return list(
        zip(
            rng.sample(range(1000), len(texts)),
            (rng.choice([" ", "\n", " \t"]).join(w) for w in texts),
        )
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(50, 5000), (7, 2), (1, 300)])
def test_matches_brute_force_on_branching_and_cyclic_graphs(spark, window, vocabulary):
    rows = make_overlapping_corpus(window, vocabulary)
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows), window), *RESULT_COLUMNS
    ) == brute_force(rows, window)


def test_merges_long_passage_into_one_span_and_ignores_passage_below_window_size(spark):
    passage = generate_text(1, 900)
    short = generate_text(2, 49)
    docs = documents(
        spark, [(1, f"a b {passage} c {short}"), (2, f"d {passage}"), (3, f"{short} e")]
    )
    spans = find_repeated_spans(select_keyed_texts(docs))
    assert to_multiset(spans, "doc_id", "start", "words", "first_doc_id") == Counter(
        [(2, 1, 900, 1)]
    )


def test_passage_removal_shuffles_spans_but_not_texts(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            remove_repeated_passages(
                documents(spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))])
            )
        )
    assert (
        "Bucketed: true" in plan
        and plan.count("Exchange") == 1
        and "text#" not in plan.partition("Exchange")[2]
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert to_multiset(result_df, *RESULT_COLUMNS) == brute_force(
        make_edge_case_rows(), 50
    )
    assert {
        row.doc_id: row.removed
        for row in result_df.filter("size(removed) > 0").collect()
    } == {1004: [(0, 70)]}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_empty_texts(spark, rows):
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows, 50)
