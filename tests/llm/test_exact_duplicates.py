import hashlib
from collections import Counter, defaultdict

import pytest

from eventlayers.llm.exact_duplicates import (
    chunk_texts,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    result = Counter()
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text).hexdigest()
        result.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return result


def make_near_duplicate_rows() -> list[tuple]:
    first = generate_text(7, 400)
    second = generate_text(8, 400)
    texts = [
        first + second,
        (first + second).upper(),
        second + first,
        first + second + " ",
        first,
        "é",
        "É",
        "K",
        "k",
    ]
    return list(enumerate(texts + [f"text {i % 40}" for i in range(60)]))


@pytest.mark.parametrize(
    "settings",
    [{}, {"chunk_bytes": 64, "fingerprint_bits": 2}],
    ids=["default", "colliding"],
)
def test_matches_brute_force_on_edge_cases_and_conflicting_columns(spark, settings):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    groups = find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)), **settings
    )
    assert to_multiset(groups, *RESULT_COLUMNS) == brute_force(rows)


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 20_000)
    chunked_df = chunk_texts(
        documents(spark, [(1, text), (2, f"New start. {text}")], partitions=1)
    )
    old_chunks, new_chunks = (
        [bytes(chunk) for chunk in row.chunks]
        for row in chunked_df.orderBy("doc_id").collect()
    )
    assert b"".join(old_chunks) == text.encode() and len(old_chunks) > 50
    assert len(set(new_chunks) - set(old_chunks)) <= 3


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (row[0],) for row in brute_force(make_edge_case_rows()) if row[3]
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
