"""Join helpers for per-key aggregates that stay eligible for Spark's skew join optimization.

Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from a shuffle.
Aggregating by the join key would let the join reuse that shuffle, sending all rows of a hot key to one task.
Grouping by a struct of the keys hides that partitioning, at the cost of reshuffling the aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct key with its `aggregates`, suitable for joining to skewed data."""
    key_struct = struct(*keys).alias("_key")
    grouped = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return grouped.select("_key.*", *grouped.columns[1:])


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose `keys` appear in `keys_df`, using a null-safe semi join."""
    distinct_keys = aggregate_by_key(keys_df, keys).toDF(
        *(f"_wanted_{key}" for key in keys)
    )
    return df.join(
        distinct_keys,
        [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys],
        "left_semi",
    )


def filter_by_key_hashes(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `filter_by_keys`, but shuffle only 8-byte hashes of `keys_df`. Hash collisions may add extra rows."""
    hashed_df, hashed_keys_df = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, keys_df)
    )
    return filter_by_keys(hashed_df, hashed_keys_df, ["_key_hash"]).drop("_key_hash")
