"""Strict JSON parsing that runs entirely in the JVM.

A valid document is exactly one JSON object or one array of objects. Each such object is a record.
"""

import json
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'


def typed_literal(value: Any, data_type: DataType) -> Column:
    """Build a typed literal from nested lists and dicts, which `lit` does not support."""
    return from_json(
        lit(json.dumps(value, default=lambda dt: dt.isoformat())), data_type
    )


def is_blank(text: Column) -> Column:
    return text.rlike(rf"\A{_WHITESPACE}\z")


def _is_array(text: Column) -> Column:
    return text.rlike(rf"\A{_WHITESPACE}\[")


def _as_array(text: Column) -> Column:
    return when(_is_array(text), text).otherwise(concat(lit("["), text, lit("]")))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so it is evaluated once, however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def _parse_records_strict(text: Column, schema: StructType) -> Column:
    """Parse a document into records, returning null if it is invalid or has a type mismatch.

    `from_json` stops after the first value and ignores trailing content. To detect this, the document
    is wrapped in two sentinels derived from its own hash, so it cannot forge them. Both are parsed in the
    expected positions only if it is a single, complete value. The first string field of `schema` holds them.
    """
    sentinel_field = next(
        field.name for field in schema if field.dataType == StringType()
    )
    sentinel = xxhash64(text).cast("string")
    sentinel_parts = [lit(f'[{{{json.dumps(sentinel_field)}:"'), sentinel, lit('"}]')]
    wrapped_json = concat(
        lit('{"parts":['),
        *sentinel_parts,
        lit(","),
        _as_array(text),
        lit(","),
        *sentinel_parts,
        lit("]}"),
    )
    wrapper_schema = (
        StructType()
        .add("parts", ArrayType(ArrayType(schema)))
        .add("failure", StringType())
    )

    def unwrap_records(result: Column) -> Column:
        header, records, trailer = (get(result["parts"], index) for index in range(3))
        is_valid = (
            result["failure"].isNull()
            & (size(result["parts"]) == 3)
            & (size(header) + size(trailer) == 2)
            & (get(header, 0)[sentinel_field] == sentinel)
            & (get(trailer, 0)[sentinel_field] == sentinel)
            & forall(records, lambda record: record.isNotNull())
            & ((size(records) == 1) | _is_array(text))
        )
        return when(is_valid, records)

    return _evaluate_once(
        from_json(
            wrapped_json,
            wrapper_schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "failure"},
        ),
        unwrap_records,
    )


def record_count(text: Column) -> Column:
    """Count the records in a document, returning null if it is invalid."""
    return array_size(
        _parse_records_strict(text, StructType().add("seal", StringType()))
    )


def parse_records(text: Column, schema: StructType) -> Column:
    """Parse a document into records, returning null if it is invalid. Fields of the wrong type become null.

    Spark reports type mismatches and syntax errors the same way, so only documents with either are reparsed.
    """
    lenient_records = when(
        record_count(text).isNotNull(),
        from_json(text, ArrayType(schema), _STRICT_JSON_OPTIONS),
    )
    return coalesce(_parse_records_strict(text, schema), lenient_records)


def _mark_strings(valid_json: Column) -> Column:
    """Prefix the content of every JSON string with a single quote to distinguish "1" from 1 after parsing."""
    return regexp_replace(valid_json, _STRING_LITERAL, '"\'$1"')


def _marked_value_to_json(marked_value: Column) -> Column:
    """Convert a value parsed as a string from `_mark_strings` output back to JSON."""
    quoted = regexp_replace(
        to_json(array(substr(marked_value, lit(2)))), r"\A\[|\]\z", ""
    )
    unmarked = regexp_replace(marked_value, f"\"'{_STRING_LITERAL[1:]}", '"$1"')
    return when(marked_value.startswith("'"), quoted).otherwise(unmarked)


def _deduplicate_entries(untyped_record: Column) -> Column:
    """Return a record's marked map entries, keeping the last value for each duplicate key."""
    keys = map_keys(untyped_record)
    entries = map_entries(untyped_record)
    last_entries = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    return when(size(array_distinct(keys)) < size(keys), last_entries).otherwise(
        entries
    )


def fields_as_json(untyped_record: Column, without: Collection[str] = ()) -> Column:
    """Return a record's top-level fields as an array of (`name`, `json`) structs. JSON nulls become SQL nulls.

    Fields listed in `without` are filtered out before serialization, which is the expensive step.
    """
    entries = _deduplicate_entries(untyped_record)
    if without:
        entries = F.filter(
            entries, lambda entry: ~entry["key"].isin([f"'{name}" for name in without])
        )
    return transform(
        entries,
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("name"),
            _marked_value_to_json(entry["value"]).alias("json"),
        ),
    )


def members(valid_json: Column) -> Column:
    """Like `fields_as_json`, but for a serialized object or array (keyed by index). Return null for scalars."""
    fields = _evaluate_once(
        from_json(
            _mark_strings(valid_json), "map<string, string>", _STRICT_JSON_OPTIONS
        ),
        fields_as_json,
    )
    elements = transform(
        from_json(_mark_strings(valid_json), "array<string>", _STRICT_JSON_OPTIONS),
        lambda element, index: struct(
            index.cast("string").alias("name"),
            _marked_value_to_json(element).alias("json"),
        ),
    )
    return when(valid_json.startswith("{"), fields).when(
        valid_json.startswith("["), elements
    )


def scalar_text(valid_json: Column) -> Column:
    """Decode a JSON string, leaving numbers and booleans unchanged."""
    decoded = from_json(_as_array(valid_json), "array<string>", _STRICT_JSON_OPTIONS)[0]
    return when(valid_json.startswith('"'), decoded).otherwise(valid_json)


def parse_untyped_records(valid_json: Column) -> Column:
    """Parse a valid document into schemaless records for `field_types` and `fields_as_json`."""
    return from_json(
        _mark_strings(_as_array(valid_json)),
        "array<map<string, string>>",
        _STRICT_JSON_OPTIONS,
    )


def field_types(untyped_record: Column) -> Column:
    """Return the `field_name` and `json_type` of each top-level field in a record."""

    def infer_field_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "'", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    return transform(_deduplicate_entries(untyped_record), infer_field_type)
