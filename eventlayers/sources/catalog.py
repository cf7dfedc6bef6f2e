"""SQL helpers that keep external catalog tables in sync with their storage locations."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import compress, product
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from eventlayers.sources.filesystem import qualify_path
from eventlayers.sources.partitions import ALIAS_PREFIX, text_column

PartitionSpec = Mapping[str, Any]


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _build_partition_clauses(
    specs: Sequence[PartitionSpec],
) -> tuple[list[str], dict[str, str | None]]:
    """Build PARTITION clauses and their bind parameters. Values come from data, so they are never interpolated."""
    distinct_values = dict.fromkeys(value for spec in specs for value in spec.values())
    markers = {value: f"v{index}" for index, value in enumerate(distinct_values)}
    spec_strings = (
        ", ".join(
            f"{_quote_identifier(column)} = :{markers[value]}"
            for column, value in spec.items()
        )
        for spec in specs
    )
    params = {
        marker: None if value is None else str(value)
        for value, marker in markers.items()
    }
    return [f"PARTITION ({spec_string})" for spec_string in spec_strings], params


def create_database(
    spark: SparkSession, database: str, folder: str | None = None
) -> None:
    """Create the database if it does not exist, at `folder` if given or in the session's warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
    if folder:
        spark.sql(f"{statement} LOCATION ?", [folder])
    else:
        spark.sql(statement)


def create_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Create the external table and its database if they do not exist."""
    if database := name.rpartition(".")[0]:
        create_database(spark, database)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION ?",
        [qualify_path(spark, folder)],
    )


def create_unaliased_view(
    spark: SparkSession,
    view: str,
    table: str,
    columns: Sequence[str],
    string_partition_columns: Sequence[str],
) -> None:
    """Create a view over `table` that replaces partition value aliases with the original strings.

    Aliased and unaliased partitions use separate UNION ALL branches, so filters on unaliased values
    still benefit from partition pruning.
    """
    branches = []
    for alias_flags in product((False, True), repeat=len(string_partition_columns)):
        aliased_columns = set(compress(string_partition_columns, alias_flags))
        select_exprs = [
            f"{_quote_identifier(text_column(name) if name in aliased_columns else name)} AS {_quote_identifier(name)}"
            for name in columns
        ]
        predicates = [
            f"startswith({_quote_identifier(name)}, '{ALIAS_PREFIX}') IS {'' if name in aliased_columns else 'NOT'} TRUE"
            for name in string_partition_columns
        ]
        branches.append(
            f"SELECT {', '.join(select_exprs)} FROM {_quote_identifier(table)} WHERE {' AND '.join(predicates)}"
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(view)} AS {' UNION ALL '.join(branches)}"
    )


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table. On exit, drop the table but keep its files."""
    name = f"eventlayers_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def bucketed_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keys: Sequence[str],
    buckets: int,
) -> Iterator[str]:
    """Yield the name of a temporary bucketed table at `folder`. Spark only tracks bucketing in the catalog."""
    storage_clause = f"CLUSTERED BY ({', '.join(map(_quote_identifier, keys))}) INTO {buckets:d} BUCKETS LOCATION ?"
    with passing_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {storage_clause}",
            [qualify_path(spark, folder)],
        )
        yield name


def validate_table_location(spark: SparkSession, name: str, folder: str) -> None:
    """Raise ValueError if the table is registered at a location other than `folder`."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {_quote_identifier(name)}").collect()
    }
    location = details.get("Location", "")
    if qualify_path(spark, folder) not in {
        qualify_path(spark, path) for path in (location, unquote(location)) if path
    }:
        raise ValueError(
            f"Table {name} is registered at {location!r}, not at {folder!r}."
        )


def add_new_columns(spark: SparkSession, name: str, schema: StructType) -> bool:
    """Add the columns in `schema` that are missing from the table, and return whether any were added."""
    existing_columns = spark.table(name).columns
    if new_fields := [field for field in schema if field.name not in existing_columns]:
        spark.sql(
            f"ALTER TABLE {_quote_identifier(name)} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )
    return bool(new_fields)


def add_partitions(
    spark: SparkSession, name: str, specs: Sequence[PartitionSpec]
) -> None:
    if specs:
        clauses, params = _build_partition_clauses(specs)
        spark.sql(
            f"ALTER TABLE {_quote_identifier(name)} ADD IF NOT EXISTS {' '.join(clauses)}",
            params,
        )


def drop_partitions(
    spark: SparkSession, name: str, specs: Sequence[PartitionSpec]
) -> None:
    if specs:
        clauses, params = _build_partition_clauses(specs)
        spark.sql(
            f"ALTER TABLE {_quote_identifier(name)} DROP IF EXISTS {', '.join(clauses)}",
            params,
        )


def overwrite_with_nothing(
    spark: SparkSession, name: str, schema: StructType, spec: PartitionSpec
) -> None:
    """Truncate a partition with an empty static overwrite. Dynamic overwrite cannot empty a partition."""
    (clause,), params = _build_partition_clauses([spec])
    nulls = ", ".join("NULL" for field in schema if field.name not in spec)
    spark.sql(
        f"INSERT OVERWRITE {_quote_identifier(name)} {clause} SELECT {nulls} WHERE false",
        params,
    )
