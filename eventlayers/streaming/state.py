"""Stateful streaming operators backed by Spark's state store.

No watermark is set, because duplicates and stale changes can arrive arbitrarily late. State is kept
in aggregations, so map-side partial aggregation reduces hot keys before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` returns the same rows but shuffles every copy of a row to one task. In a streaming
    query, `current_timestamp` is the batch timestamp, which stays the same when the batch is replayed.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    distinct_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return distinct_df.filter("_is_new").drop("_is_new")
