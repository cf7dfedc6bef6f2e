"""Temporary binary encoding of `pk` and `feature_hash` to reduce shuffle size.

The two hex digests make up most of a change record, and the shuffle codec cannot compress them. Packing
reduces each from 64 bytes to 33. The encoding preserves equality and sort order, even for strings
that are not valid digests, so joins and aggregations return the same rows with either representation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

DIGEST_COLUMNS = ("pk", "feature_hash")


def _pack_digest(name: str) -> Column:
    """Encode a hex digest as its 32 bytes followed by the tag byte 1.

    Any other string is encoded as the adjacent digest in sort order, a tag byte (0 if the string
    sorts before that digest, 2 if after) and the original bytes.
    """
    hex_prefix = f"regexp_extract({name}, '^[0-9a-f]{{0,64}}', 0)"
    adjacent_digest = f"""CASE
        WHEN length({hex_prefix}) = 64 OR {name} >= {hex_prefix} || 'g' THEN rpad({hex_prefix}, 64, 'f') || '02'
        WHEN {name} > {hex_prefix} || '9' THEN rpad({hex_prefix} || 'a', 64, '0') || '00'
        ELSE rpad({hex_prefix}, 64, '0') || '00' END"""
    is_digest = f"octet_length({name}) = 64 AND {name} RLIKE '^[0-9a-f]{{64}}'"
    return expr(
        f"if({is_digest}, unhex({name} || '01'), unhex({adjacent_digest}) || binary({name}))"
    )


def _unpack_digest(name: str) -> Column:
    return expr(
        f"if(substr({name}, 33, 1) = X'01', lower(hex(substr({name}, 1, 32))), string(substr({name}, 34)))"
    )


def _convert_digest_columns(
    df: DataFrame, source_type: str, convert: Callable[[str], Column]
) -> DataFrame:
    names = [
        name
        for name, dtype in df.dtypes
        if name in DIGEST_COLUMNS and dtype == source_type
    ]
    return df.withColumns({name: convert(name) for name in names}) if names else df


def pack_digests(df: DataFrame) -> DataFrame:
    """Encode any `DIGEST_COLUMNS` present in `df` as binary."""
    return _convert_digest_columns(df, "string", _pack_digest)


def unpack_digests(df: DataFrame, within: str | None = None) -> DataFrame:
    """Reverse `pack_digests`, including for digests nested in the struct column `within`."""
    for name in df.schema[within].dataType.names if within else ():
        if name in DIGEST_COLUMNS:
            df = df.withColumn(
                within, col(within).withField(name, _unpack_digest(f"{within}.{name}"))
            )
    return _convert_digest_columns(df, "binary", _unpack_digest)
