from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from eventlayers.llm.perfect_hash import PerfectHash
from eventlayers.llm.token_store import TokenReader, TokenStore, get_store_keys
from eventlayers.session import temporary_settings
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("count", [0, 1, 65, 50_000])
def test_hash_function_is_minimal_perfect_and_compact(count):
    keys = np.column_stack([np.arange(count) // 3, np.arange(count) % 3]).astype(
        np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 1024


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 2), np.uint64))


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, plain_ids, end_id, id_type
):
    rows = make_edge_case_rows() + [
        (i, generate_text(i, i)) for i in reversed(range(200))
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    store_path = tmp_path / "a store"
    store = TokenStore.write(
        docs, vocabulary, end_id, str(store_path), shard_tokens=3000
    )
    stored_rows = sorted(
        store.read(get_store_keys(docs)).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]

    expected = Counter(
        (doc_id, (*plain_ids(text), end_id)) for doc_id, text, *_ in rows
    )
    assert (
        Counter(
            (row.doc_id, tuple(doc_tokens)) for row, doc_tokens in zip(stored_rows, ids)
        )
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()
    payload = b"".join(
        shard.read_bytes() for shard in sorted(store_path.glob("shards/*.bin"))
    )
    assert np.frombuffer(payload, id_type).tolist() == [
        token for doc_tokens in ids for token in doc_tokens
    ]

    reader = TokenReader(str(store_path))
    assert [reader[row.doc_id, row.copy].tolist() for row in stored_rows] == ids
    with pytest.raises(KeyError):
        reader[200]
    assert store.read(spark.range(195, 900).toDF("doc_id")).count() == 5


def test_task_failure_during_shard_write_does_not_corrupt_store(
    spark, tmp_path, vocabulary, plain_ids
):
    class FlakyVocabulary:
        size, calls = vocabulary.size, 0

        def encode(self, texts, end_id):
            self.calls += 1
            if self.calls == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")
            return vocabulary.encode(texts, end_id)

    text = "word " * 60_000
    docs = documents(spark, [(i, text) for i in range(10)])
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store = TokenStore.write(docs, FlakyVocabulary(), 2, str(tmp_path))
    ids = np.array([*plain_ids(text), 2], "<u4")
    assert len(list(tmp_path.glob("shards/*.bin"))) == 2
    actual = sorted(
        (row.doc_id, row.start, row.ids == ids.tobytes())
        for row in store.read(get_store_keys(docs)).collect()
    )
    assert actual == [(i, i * len(ids), True) for i in range(10)]


def test_empty_store_returns_no_rows_and_cannot_be_overwritten(
    spark, tmp_path, vocabulary
):
    store = TokenStore.write(documents(spark, []), vocabulary, 2, str(tmp_path))
    assert store.read(spark.range(5).toDF("doc_id")).count() == 0
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, [(1, "a")]), vocabulary, 2, str(tmp_path))
