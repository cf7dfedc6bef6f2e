"""Spark session settings for performance tuning. None of them affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that can only be set at application startup.
STARTUP_CONFIG = {
    # A run generates more classes than the default cache size of 100, so many would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RECOMMENDED_CONFIG = {
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Landing files are tiny. At the default of 4 MB, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "128k",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming queries never evict keys, so store their state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Registering a table would otherwise list every file to gather statistics that no job uses.
    "spark.sql.hive.gatherFastStats": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_recommended_config(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any that are already set."""
    for key, value in _RECOMMENDED_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def side_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session in the same application, applying `settings` over the inherited config."""
    new_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in (inherited_settings | settings).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd, which halves the size of hex digests that Snappy cannot compress."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
