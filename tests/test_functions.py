"""Tests for timestamp handling, hashing and strict JSON parsing against the Python standard library."""

import hashlib
import json
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from eventlayers import Run
from eventlayers.functions import json_text
from eventlayers.functions.times import (
    parse_iso_timestamp,
    utc_date,
    whole_seconds_between,
)
from eventlayers.operators import documents, ingest
from eventlayers.run import utc
from tests.rows import make_raw_df, collect_dicts, make_df, record, values


def _evaluate(spark, texts, expression):
    df = make_df(spark, ({"text": text} for text in texts), "text string")
    return {
        row["text"]: row["result"]
        for row in collect_dicts(df.withColumn("result", expression))
    }


def test_iso_timestamps_parse_to_utc(spark):
    texts = [
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00",
        "2025-03-09T02:30",
        "2025-03-09T02:30+02",
        "2025-03-09T02:30:00.5-0530",
        "1969-12-31T23:59:59.999999+05:30",
        "20250617T140000Z",
        "20250617T1400-03",
        "2025-06-17T14:00:00,25",
    ]
    assert _evaluate(spark, texts, parse_iso_timestamp("text")) == {
        text: utc(text) for text in texts
    }


def test_invalid_timestamps_parse_to_null(spark):
    out_of_range = ["2025-02-30T00:00:00Z", "2025-03-09T24:61:00"]
    texts = [
        None,
        "",
        "2025",
        "2025-03-09",
        "now",
        "2025-03-09T02:30Z\n",
        *out_of_range,
    ]
    assert set(_evaluate(spark, texts, parse_iso_timestamp("text")).values()) == {None}


def test_pre_epoch_fractional_seconds_floor_to_previous_day_and_second(spark):
    before_epoch = lit(utc("1969-12-31T23:59:59.999999"))
    epoch = lit(utc("1970-01-01"))
    row = (
        spark.range(1)
        .select(utc_date(before_epoch), whole_seconds_between(epoch, before_epoch))
        .first()
    )
    assert tuple(row) == (date(1969, 12, 31), -1)


def test_run_id_and_day_use_utc():
    run = Run.at("2025-07-01T01:30:00+02:00")
    assert (run.run_id, run.day) == ("20250630_233000", date(2025, 6, 30))


def test_equivalent_timestamps_share_primary_key_but_not_feature_hash(spark):
    records = [
        record("ann", timestamp=text)
        for text in ("2025-07-01T12:00:00Z", "2025-07-01T14:00:00.000+02:00")
    ]
    bronze_df = ingest.to_bronze_rows(make_raw_df(spark, *records), Run.now())
    assert set(values(bronze_df, "pk")) == {
        hashlib.sha256(b"ann||click||1751371200000000").hexdigest()
    }
    assert len(set(values(bronze_df, "feature_hash"))) == 2


def test_amounts_are_hashed_without_scientific_notation(spark):
    texts = [
        "7.0",
        "12.35",
        "-0.5",
        "10000000.0",
        "123456789.25",
        "0.0005",
        "-0.0000000000000000001",
        "0.0",
    ]
    texts += ["-12345678.0", "150000000000000000000000000000.0"]
    hashed_df = ingest.with_feature_hash(
        make_raw_df(spark, *({"amount": float(text)} for text in texts))
    )
    assert values(hashed_df, "feature_hash") == sorted(
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    )


def test_supplied_primary_key_is_preserved(spark):
    bronze_df = ingest.to_bronze_rows(
        make_raw_df(spark, record("ann")).withColumn("pk", lit("own")), Run.now()
    )
    assert values(bronze_df, "pk") == ["own"]


def _python_record_count(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    records = value if isinstance(value, list) else [value]
    return len(records) if all(isinstance(item, dict) for item in records) else None


def test_valid_document_must_be_single_object_or_array_of_objects(spark):
    # Synthetic documents, most of them deliberately malformed.
    texts = [
        "{}",
        "[]",
        ' \n[{"a": 1}, {}]\r\n',
        '{"a": 1, "a": {"b": 1, "b": 2}}',
        '{"seal": [1], "failure": 2}',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]]",
        "[{}],[{}]",
        '[{}]],"parts":[[{}],[{}]',
        "[{},]",
        "[{},null]",
        "[[{}]]",
        "[{}, 1]",
        '[""]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "x\ty"}',
        '{"seal":"x\t,"b":1}',
        '{"a": "\\q"}',
        "{/* */}",
        "null",
        '"text"',
        "",
        "{}\f",
    ]
    counts = _evaluate(spark, texts, json_text.record_count(col("text")))
    assert counts == {text: _python_record_count(text) for text in texts}


_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.text('a"\\]}, é\n', max_size=4)
)
_OBJECTS = st.dictionaries(
    st.sampled_from(["a", "seal", "parts"]), _SCALARS | st.lists(_SCALARS, max_size=2)
)


@st.composite
def _corrupted_documents(draw):
    """Generate a JSON document with a possibly empty substring replaced by random syntax characters."""
    text = json.dumps(draw(_OBJECTS | st.lists(_OBJECTS, max_size=2)))
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text('[]{},:"\\ 0\t', max_size=2))
        + text[start + draw(st.integers(0, 2)) :]
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(_corrupted_documents(), min_size=25, max_size=25))
def test_validation_matches_python_on_corrupted_documents(session, texts):
    counts = _evaluate(session, texts, json_text.record_count(col("text")))
    assert counts == {text: _python_record_count(text) for text in texts}


def test_field_type_mismatch_preserves_other_fields(spark):
    text = '[{"amount": "12,50 EUR", "user_id": 42}, {"amount": {"a": 1}, "user_id": "b"}, {"amount": 7, "new": 1}]'
    records_df = documents.explode_records(
        documents.parse_documents(make_df(spark, [{"text": text}], "text string"))
    )
    assert values(records_df, "user_id", "amount") == [
        ("42", None),
        ("b", None),
        (None, 7.0),
    ]


def test_field_types_use_last_value_of_each_decoded_key(spark):
    text = r'{"a": 1, "a": "1", "b": null, "c": "true", "d": [{"x": 1, "x": 2}], "e": {}, "f": false, "\"": -1e3}'
    fields = json_text.field_types(json_text.parse_untyped_records(col("text"))[0])
    actual = [
        (field["field_name"], field["json_type"])
        for field in _evaluate(spark, [text], fields)[text]
    ]
    assert actual == list(
        zip(
            'abcdef"',
            ["string", "null", "string", "array", "object", "boolean", "number"],
        )
    )


def test_fields_are_excluded_by_exact_name(spark):
    text = """{"page": "/a", "Page": "x", "'page": 1, "page": null, "inner": {"page": 2}}"""
    fields = json_text.fields_as_json(
        json_text.parse_untyped_records(col("text"))[0], without=["page"]
    )
    actual = {
        field["name"]: field["json"] for field in _evaluate(spark, [text], fields)[text]
    }
    assert actual == {"Page": '"x"', "'page": "1", "inner": '{"page":2}'}
