"""Encode partition values for directory names, filters and the catalog.

Strings can exceed the directory name length limit, and Spark writes empty strings to the null
partition, so only short, printable ASCII strings are used directly. Any other string is replaced by
an alias (two underscores plus its SHA-256), with the original stored in the data column `<column>_text`.
"""

import hashlib
import re
from collections.abc import Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, sha2, when

# Partition values in column order, and their encoded form in directory names.
Partition = tuple[Any, ...]
PartitionDir = tuple[str, ...]

ALIAS_PREFIX = "__"

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Printable ASCII that stays within the file name length limit even if every character is escaped.
_PLAIN_TEXT_PATTERN = rf"(?!{ALIAS_PREFIX})[ -~]{{1,64}}"


def text_column(column: str) -> str:
    """Return the name of the data column that stores the original value when partition `column` is aliased."""
    return f"{column}_text"


def folder_of(partition: Partition) -> PartitionDir:
    def encode_value(value: Any) -> str:
        if isinstance(value, str) and not re.fullmatch(_PLAIN_TEXT_PATTERN, value):
            return ALIAS_PREFIX + hashlib.sha256(value.encode()).hexdigest()
        return _NULL_PARTITION_NAME if value is None else str(value)

    return tuple(map(encode_value, partition))


def parse_partition_dir(path: str, depth: int) -> PartitionDir:
    """Parse the encoded partition values from the last `depth` segments of `path`."""
    return tuple(
        unquote(segment.partition("=")[2]) for segment in path.split("/")[-depth:]
    )


def encode_partition_columns(
    df: DataFrame, string_partition_columns: Sequence[str]
) -> DataFrame:
    """Alias string partition values for writing where needed, keeping the originals in `<column>_text`."""
    for column in string_partition_columns:
        needs_alias = ~col(column).rlike(rf"\A{_PLAIN_TEXT_PATTERN}\z")
        df = df.withColumn(text_column(column), when(needs_alias, col(column)))
        df = df.withColumn(
            column,
            coalesce(concat(lit(ALIAS_PREFIX), sha2(text_column(column), 256)), column),
        )
    return df


def build_partition_specs(
    partition_dirs: Collection[PartitionDir], columns: Sequence[str]
) -> list[dict[str, str | None]]:
    return [
        dict(
            zip(
                columns,
                (
                    None if value == _NULL_PARTITION_NAME else value
                    for value in partition_dir
                ),
            )
        )
        for partition_dir in partition_dirs
    ]


def build_partition_glob(
    partition_dirs: Collection[PartitionDir], columns: Sequence[str]
) -> str:
    """Build a relative glob that matches all of `partition_dirs`, and possibly other partitions."""
    segments = []
    for column, values in zip(columns, zip(*partition_dirs)):
        # Use a wildcard for any characters that Spark might escape in directory names.
        patterns = sorted({re.sub(r"[^A-Za-z0-9_-]+", "*", value) for value in values})
        segments.append(f"{column}={{{','.join(patterns)}}}")
    return "/".join(segments)


def build_partition_filter(
    partition_dirs: Collection[PartitionDir], columns: Sequence[str]
) -> Column:
    """Build an exact partition pruning filter that uses a single set lookup for any number of partitions."""
    depth = max(map(len, partition_dirs), default=0)
    encoded_values = [
        coalesce(col(column).cast("string"), lit(_NULL_PARTITION_NAME))
        for column in columns[:depth]
    ]
    return concat_ws("\n", *encoded_values).isin(
        ["\n".join(partition_dir) for partition_dir in partition_dirs]
    )
