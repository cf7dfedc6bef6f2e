"""Data quality checks on Silver, with helpers to find and quarantine failing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from eventlayers import schemas
from eventlayers.functions.aggregates import max_row_by, total
from eventlayers.functions.events import DELETE, op_rank
from eventlayers.operators.keys import filter_by_keys
from eventlayers.scratch import stage

# Columns that must not be null, and the composite key that must be unique.
REQUIRED_COLUMNS = ("user_id", "event_type", "event_timestamp")
DUPLICATE_KEY = ("user_id", "event_timestamp")

_COPIES_PER_CHUNK = 10_000


def compare_schema(
    actual: StructType, expected: StructType
) -> list[dict[str, str | None]]:
    """Return one result per column in either schema, with status 'ok', 'missing', 'extra' or 'mistyped'."""
    expected_types, actual_types = (
        {f.name: f.dataType.simpleString() for f in s} for s in (expected, actual)
    )

    def get_status(name: str) -> str:
        if name not in actual_types:
            return "missing"
        if name not in expected_types:
            return "extra"
        return "ok" if expected_types[name] == actual_types[name] else "mistyped"

    return [
        {
            "column_name": name,
            "expected_type": expected_types.get(name),
            "actual_type": actual_types.get(name),
            "status": get_status(name),
        }
        for name in expected_types | actual_types
    ]


def compute_quality_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    duplicate_key: Sequence[str] = DUPLICATE_KEY,
) -> DataFrame:
    """Compute quality metrics and a `passed` flag in a single scan, for the whole table or per `by` group.

    Counts roll up from duplicate groups to users to the total. A null `user_id` counts as one user, and
    `duplicate_records` counts duplicate groups, not their extra rows.
    """
    if "user_id" not in duplicate_key:
        raise ValueError("The duplicate key must include user_id.")
    conditions = {f"null_{name}": col(name).isNull() for name in required_columns} | {
        "tombstones": col("op") == DELETE
    }
    sums = [total(name).alias(name) for name in ("total_rows", *conditions)]
    key_counts = df.groupBy(*dict.fromkeys([*by, *duplicate_key])).agg(
        count("*").alias("total_rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    user_counts = key_counts.groupBy(*by, "user_id").agg(
        *sums, count_if(col("total_rows") > 1).alias("duplicates")
    )
    metrics = user_counts.groupBy(*by).agg(
        *sums,
        count("*").alias("distinct_users"),
        total("duplicates").alias("duplicate_records"),
    )
    violation_count = sum(
        (col(f"null_{name}") for name in required_columns), col("duplicate_records")
    )
    return metrics.withColumn("passed", violation_count == 0)


def _build_null_checks(required_columns: Sequence[str]) -> Column:
    checks = []
    for name in required_columns:
        null_count = col(f"null_{name}")
        null_percent = coalesce(
            bround(try_divide(null_count * 100, "total_rows"), 2), lit(0.0)
        )
        checks += [
            lit(name),
            struct(null_count.alias("null_count"), null_percent.alias("null_percent")),
        ]
    return create_map(*checks).alias("null_checks")


def compute_quality_summary(
    df: DataFrame,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    duplicate_key: Sequence[str] = DUPLICATE_KEY,
) -> DataFrame:
    """Return a one-row quality summary with `null_checks` keyed by column. An empty table passes."""
    return compute_quality_metrics(df, (), required_columns, duplicate_key).select(
        "total_rows",
        "distinct_users",
        _build_null_checks(required_columns),
        "duplicate_records",
        "passed",
    )


def null_profile(
    df: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Run only the null checks, returning one row per column. Each task shuffles a single row of counts."""
    null_counts = (
        count_if(isnull(name)).alias(f"null_{name}") for name in required_columns
    )
    return flatten_null_checks(
        df.agg(count("*").alias("total_rows"), *null_counts).select(
            _build_null_checks(required_columns)
        )
    )


def flatten_null_checks(report: DataFrame) -> DataFrame:
    """Explode the `null_checks` of a quality summary or report into one row per checked column."""
    other_columns = [name for name in report.columns if name != "null_checks"]
    checks = report.select(
        explode("null_checks").alias("column_name", "check"), *other_columns
    )
    return checks.select("column_name", "check.*", *other_columns)


def compute_partition_quality(silver: DataFrame) -> DataFrame:
    """Run the quality checks per partition to find the partitions that need rebuilding."""
    return compute_quality_metrics(silver, by=schemas.SILVER_PARTITIONING).select(
        *schemas.SILVER_PARTITIONING,
        "total_rows",
        "distinct_users",
        col("null_user_id").alias("null_user_ids"),
        col("null_event_timestamp").alias("null_timestamps"),
        "tombstones",
        "duplicate_records",
        "passed",
    )


def find_duplicate_groups(silver: DataFrame) -> DataFrame:
    """Return the groups counted by `duplicate_records`, each with its cause.

    A first pass over the two key columns finds the few duplicate groups, so only their hashes are shuffled.
    """
    duplicate_keys = silver.groupBy(*DUPLICATE_KEY).count().filter(col("count") > 1)
    versions = (
        filter_by_keys(silver, duplicate_keys, DUPLICATE_KEY)
        .groupBy(*DUPLICATE_KEY, "pk", "feature_hash")
        .agg(
            count("*").alias("copies"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
    )
    pk_count = count_distinct("pk")
    version_count = count("*")
    cause = (
        when(pk_count > 1, "different_events")
        .when(version_count > 1, "old_versions")
        .otherwise("copies")
    )
    groups = versions.groupBy(*DUPLICATE_KEY).agg(
        F.sum("copies").alias("row_count"),
        pk_count.alias("distinct_keys"),
        version_count.alias("distinct_versions"),
        cause.alias("cause"),
        F.min("first_run").alias("first_run_id"),
        F.max("last_run").alias("last_run_id"),
    )
    return groups.filter(col("row_count") > 1)


def _skew_safe_except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Compute `df.exceptAll(other_df)` without replicating all copies of a row in a single task."""
    signed = df.withColumn("_copies", lit(1)).unionByName(
        other_df.withColumn("_copies", lit(-1))
    )
    copies = col("_copies")
    remaining = (
        signed.groupBy(*df.columns)
        .agg(F.sum(copies).alias("_copies"))
        .filter(copies > 0)
    )
    chunks = remaining.withColumn(
        "_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_CHUNK)))
    )
    chunk_end = least(copies, col("_first") + (_COPIES_PER_CHUNK - 1))
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    return repartitioned.withColumn(
        "_copy", explode(sequence("_first", chunk_end))
    ).select(*df.columns)


def split_by_quality(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split Silver into valid, deduplicated rows and rejected rows tagged with a `reason`.

    Deduplication keeps the most recently updated row for each user and event timestamp.
    """
    is_complete = least(*(col(name).isNotNull() for name in REQUIRED_COLUMNS))
    complete_rows = silver.filter(is_complete)
    dedup_order = ["updated_at", op_rank(), "pk", "feature_hash", "ingestion_ts"]
    deduplicated = stage(
        complete_rows.groupBy(*DUPLICATE_KEY)
        .agg(
            max_row_by(silver.columns, dedup_order).alias("row"),
            (count("*") > 1).alias("had_rivals"),
        )
        .select("row.*", "had_rivals")
    )
    valid_rows = deduplicated.drop("had_rivals")
    retained_duplicates = deduplicated.filter("had_rivals")
    rejected_duplicates = _skew_safe_except_all(
        filter_by_keys(complete_rows, retained_duplicates, DUPLICATE_KEY),
        retained_duplicates.drop("had_rivals"),
    )
    incomplete_rows = silver.filter(~is_complete).withColumn(
        "reason", lit("null_value")
    )
    return valid_rows, incomplete_rows.unionByName(
        rejected_duplicates.withColumn("reason", lit("duplicate"))
    )
