import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlayers.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def collect_validated_sequences(pieces: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_best_fit_selects_bin_with_least_remaining_capacity():
    lengths = np.random.default_rng(0).integers(1, 101, 400)
    remaining_capacities = []
    for length in sorted(lengths.tolist(), reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((100 if best_fit is None else best_fit) - length)
    bin_loads = np.bincount(best_fit_decreasing(lengths, 100)[0], lengths)
    assert sorted(100 - bin_loads[bin_loads > 0]) == sorted(remaining_capacities)


def test_split_pack_and_assemble_preserve_tokens_on_edge_cases(
    spark, vocabulary, plain_ids
):
    rows = make_edge_case_rows() + [
        (1, " a" * 2047),
        (2, " a" * 2048),
        (3, " a" * 4095),
    ]
    rows += [(i, generate_text(i, 9 * i)) for i in range(4, 60)]
    packed_df = pack(
        tokenize_and_split(
            with_conflicting_columns(documents(spark, rows)), vocabulary, end_id=0
        ),
        group_items=64,
    )
    pieces = packed_df.collect()

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*plain_ids(text), 0], "<u4")
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -2048))):
            expected[
                doc_id,
                piece_index,
                max(0, stop - 2048),
                ids[max(0, stop - 2048) : stop].tobytes(),
            ] += 1
    assert (
        Counter(
            (piece.doc_id, piece.piece, piece.start, bytes(piece.ids))
            for piece in pieces
        )
        == expected
    )
    expected_sequences = {
        key: b"".join(piece.ids for piece in parts)
        for key, parts in collect_validated_sequences(pieces, 2048).items()
    }
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_multilevel_merge_yields_near_optimal_sequence_count(spark):
    lengths = np.random.default_rng(1).integers(1, 30, 3000).tolist()
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "item long, length long"
    )
    pieces_df = pieces_df.selectExpr("*", "'old' AS offset")
    packed_pieces = pack(pieces_df, capacity=1000, group_items=16, fan_in=4).collect()
    assert sorted((piece.item, piece.length) for piece in packed_pieces) == list(
        enumerate(lengths)
    )
    # Without merging, each of the 188 groups would emit a bin that is only a quarter full.
    assert len(collect_validated_sequences(packed_pieces, 1000)) <= 1.25 * math.ceil(
        sum(lengths) / 1000
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="between 1 and 10"):
        pack(spark.range(9, 12).toDF("length"), capacity=10)


def test_empty_input(spark, vocabulary):
    assert (
        assemble_sequences(
            pack(tokenize_and_split(documents(spark, []), vocabulary, end_id=0))
        ).count()
        == 0
    )
