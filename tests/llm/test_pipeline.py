import math
import zlib
from collections import Counter
from itertools import pairwise

import corpus_pipeline
from eventlayers.llm.queries import load
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(
    spark, small_data, tmp_path, plain_ids
):
    docs = load(spark, small_data, "documents")
    high_quality_df = docs.join(
        load(spark, small_data, "labels").filter("quality = 1"), "doc_id"
    ).filter("n_chars > 3000")
    text = " ".join(reversed(high_quality_df.orderBy("doc_id").first().text.split(" ")))
    injected_rows = [
        (500, text),
        (501, text),
        (502, f"{text} and more"),
        (503, "BUY$$$ NOW!! " * 200),
    ]
    docs = with_conflicting_columns(
        docs.unionByName(documents(spark, injected_rows + make_edge_case_rows()))
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, small_data)
        assert result_df.dtypes == docs.dtypes or name == "best_fit_packing"
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.collect()

    retained_ids = [
        {row.doc_id for row in rows} & {500, 501, 502, 503} for rows in outputs.values()
    ]
    assert retained_ids[:3] == [{500, 501, 502}, {501, 502}, {501}]
    assert set(
        Counter((row.doc_id, row.text) for row in outputs["source_mixing"]).values()
    ) <= {1, 2}
    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for row in outputs["source_mixing"]:
        expected_token_counts[row.doc_id] += len(plain_ids(row.text)) + 1
    for piece in outputs["best_fit_packing"]:
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == expected_token_counts
    assert len(
        {piece.sequence_id for piece in outputs["best_fit_packing"]}
    ) <= 1.02 * math.ceil(expected_token_counts.total() / 2048)


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_training_sequences_match_packing_layout(spark, small_data):
    layout = corpus_pipeline.run(spark, small_data)
    sequences = corpus_pipeline.build_training_sequences(spark, small_data)
    pieces = Counter()
    for sequence in sequences.collect():
        bounds = pairwise(
            [*(piece.offset for piece in sequence.pieces), sequence.length]
        )
        checksums = (
            zlib.crc32(sequence.ids[4 * start : 4 * stop]) for start, stop in bounds
        )
        pieces.update(
            (piece.doc_id, piece.piece, checksum)
            for piece, checksum in zip(sequence.pieces, checksums)
        )
    assert pieces == to_multiset(layout, "doc_id", "piece", "ids_crc32")
