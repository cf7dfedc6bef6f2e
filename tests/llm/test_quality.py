from collections import Counter

import pytest
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from eventlayers.llm.quality import QualityModel, co_train
from eventlayers.llm.queries import load
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_holdout_predictions_are_accurate_and_calibrated(spark, large_data):
    docs = load(spark, large_data, "documents")
    labels = load(spark, large_data, "labels")
    is_holdout = pmod(xxhash64("doc_id"), lit(2)) == 0
    model = co_train(docs, labels.where(~is_holdout), max_labelled=800)
    holdout = model.score(docs).join(labels.where(is_holdout), "doc_id").toPandas()
    assert (
        holdout.kept[holdout.quality == 1].mean() > 0.995
        and holdout.kept[holdout.quality == 0].mean() < 0.03
    )
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.005
    assert all(count > 0 for exchange in model.exchanged for count in exchange.values())


def test_content_view_learns_from_metadata_pseudo_labels(spark):
    """Labelled spam is uppercase. Unlabelled spam is numeric, so only the shared source metadata identifies it."""
    clean_rows = [
        (
            i,
            generate_text(i, 80).translate(str.maketrans("0123456789", "abcdefghij")),
            "press",
        )
        for i in range(400)
    ]
    uppercase_rows = [
        (1000 + i, text.upper(), "farm") for i, text, _ in clean_rows[:100]
    ]
    numeric_rows = [
        (2000 + i, generate_text(i, 80).replace("w", "7"), "farm") for i in range(300)
    ]
    docs = documents(spark, clean_rows + uppercase_rows + numeric_rows)
    labels = spark.createDataFrame(
        [(i, 1) for i in range(100)] + [(row[0], 0) for row in uppercase_rows],
        LABEL_SCHEMA,
    )

    def score_numeric_content(exchanges: int) -> float:
        scores = co_train(docs, labels, exchanges=exchanges).score(
            documents(spark, numeric_rows)
        )
        return scores.agg(avg("content_score")).first()[0]

    assert score_numeric_content(exchanges=2) < 0.5 < score_numeric_content(exchanges=0)


def test_handles_edge_case_rows_and_labels(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (i, generate_text(i, 50) if i % 4 else "$$$ " * i) for i in range(120)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(80)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (1003, 1),
        (9999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = co_train(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    scored_rows = model.score(docs).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.doc_id for row in scored_rows if not row.kept} & set(
        range(80, 120)
    ) == set(range(80, 120, 4))
    filtered_df = model.filter(docs)
    assert filtered_df.dtypes == docs.dtypes and to_multiset(
        filtered_df, "doc_id"
    ) == Counter((row.doc_id,) for row in scored_rows if row.kept)

    model.save(spark, str(tmp_path / "model.json"))
    assert (
        QualityModel.load(spark, str(tmp_path / "model.json")).score(docs).collect()
        == scored_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]], ids=["none", "one class"])
def test_keeps_all_documents_when_trained_without_negative_labels(spark, labels):
    docs = documents(spark, [(i, generate_text(i, 20)) for i in range(10)])
    assert (
        co_train(docs, spark.createDataFrame(labels, LABEL_SCHEMA)).filter(docs).count()
        == 10
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        co_train(docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
        .score(docs)
        .count()
        == 0
    )
