from collections import Counter

import pytest

from eventlayers.llm import token_counts
from eventlayers.llm.token_counts import (
    TokenLedger,
    count_tokens,
    deleted,
    inserted,
    revision_deltas,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

TOKEN_COUNT_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"


def totals(ledger: TokenLedger) -> set:
    return set(map(tuple, ledger.totals().collect()))


def test_token_counts_match_reference_tokenizer_on_edge_cases(
    spark, vocabulary, plain_ids
):
    counts = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), vocabulary
    )
    expected = Counter(
        (i, source, vocabulary.version, len(plain_ids(text)))
        for i, text, source in make_edge_case_rows()
    )
    assert to_multiset(counts, "doc_id", "source", "tokenizer", "n_tokens") == expected


def test_delta_batches_update_totals_exactly_once(spark, tmp_path, vocabulary):
    def make_counts_df(*rows):
        return spark.createDataFrame(list(rows), TOKEN_COUNT_SCHEMA)

    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    assert ledger.commit(
        inserted(count_tokens(documents(spark, []), vocabulary)), "nothing"
    )
    assert totals(ledger) == set()
    first_batch = inserted(
        make_counts_df(
            ("a", "en", "v1", 5),
            ("a", "en", "v1", 5),
            (None, None, "v1", None),
            ("b", "de", "v1", 7),
        )
    )
    assert ledger.commit(first_batch, 0)
    assert ledger.commit(
        revision_deltas(
            make_counts_df(("a", "en", "v1", 5)), make_counts_df(("a", "en", "v2", 4))
        ),
        "re/count *",
    )
    assert ledger.commit(deleted(make_counts_df(("b", "de", "v1", 7))), 1)
    assert not TokenLedger(spark, ledger.folder).commit(first_batch, 0)
    with pytest.raises(ValueError, match="does not match"):
        ledger.commit(deleted(make_counts_df(("b", "de", "v1", 7))), 2)
    assert totals(ledger) == {
        ("a", "en", "v1", 1, 5),
        ("a", "en", "v2", 1, 4),
        (None, None, "v1", 1, 0),
    }


def test_commit_failing_before_marker_write_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("lost")

    ledger = TokenLedger(spark, str(tmp_path))
    deltas = inserted(spark.createDataFrame([("a", "en", "v1", 3)], TOKEN_COUNT_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(token_counts.filesystem, "write_text", fail_write)
        ledger.commit(deltas, "only")
    assert totals(ledger) == set()
    assert ledger.commit(deltas, "only") and totals(ledger) == {("a", "en", "v1", 1, 3)}
