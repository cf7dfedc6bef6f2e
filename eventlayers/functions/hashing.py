"""Hashing for a change record's event key and content hash."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    overlay,
    repeat,
    rtrim,
    sha2,
    substring_index,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StructField, TimestampType

# Delimiter between column values in the hash input.
SEPARATOR = "||"


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as a full-precision decimal (7.0, 12.35), avoiding scientific notation such as '1.0E7'."""
    text = number.cast("string")
    digits = rtrim(translate(substring_index(text, "E", 1), "-.", ""), lit("0"))
    point_position = substring_index(text, "E", -1).try_cast("int") + 1
    small_decimal = concat(lit("0."), repeat(lit("0"), -point_position), digits)
    padded = concat(digits, repeat(lit("0"), point_position + 1 - length(digits)))
    large_decimal = overlay(padded, lit("."), point_position + 1, 0)
    expanded = concat(
        when(number < 0, "-").otherwise(""),
        when(point_position > 0, large_decimal).otherwise(small_decimal),
    )
    return when(text.contains("E"), expanded).otherwise(text)


def _field_to_string(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, TimestampType):
        return unix_micros(value).cast("string")
    if isinstance(field.dataType, DoubleType):
        return _format_plain_decimal(value)
    return value.cast("string")


def digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the given columns of `df`, skipping nulls.

    Timestamps are hashed as epoch microseconds, so the result does not depend on their original format.
    """
    return sha2(
        concat_ws(SEPARATOR, *(_field_to_string(df.schema[name]) for name in columns)),
        256,
    )
