"""Helpers for starting streaming jobs and replaying stored tables as streams."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from eventlayers.scratch import create_scratch_dir, scratch_scope, stage

DEFAULT_DELIVERIES = 3


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, such as '5 minutes', the query processes all available data and stops. A
    checkpoint is tied to the query's output tables: reset both or neither.
    """

    checkpoint_folder: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed after a crash.

        Each batch is first transformed by `prepare` and staged. This runs stateful operators exactly once
        and gives `process_batch` a static DataFrame in the caller's session, with adaptive query execution.
        """
        spark = stream_df.sparkSession

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                process_batch(stage(prepare(batch_df), spark), batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint_folder).start()


def deliveries(
    df: DataFrame, arrival_time: Column, max_batches: int = DEFAULT_DELIVERIES
) -> Iterator[DataFrame]:
    """Split `df` into at most `max_batches` batches of similar size, ordered by `arrival_time` with nulls first."""
    arrival_seconds = unix_seconds(arrival_time)
    quantiles = [index / max_batches for index in range(max_batches)]
    boundaries = sorted(
        set(
            (
                df.agg(percentile_approx(arrival_seconds, quantiles, 100)).first()[0]
                or []
            )[1:]
        )
    )
    batch_index = sum(
        (when(arrival_seconds > boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )
    for index in range(len(boundaries) + 1):
        yield df.filter(batch_index == index)


def replay(
    df: DataFrame,
    arrival_time: Column,
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
    max_batches: int = DEFAULT_DELIVERIES,
) -> None:
    """Replay stored rows through a streaming job in at most `max_batches` batches, in arrival order.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    with scratch_scope(spark):
        input_dir = create_scratch_dir(spark, "inbox")
        config = StreamConfig(create_scratch_dir(spark, "progress"))
        for batch_df in deliveries(df, arrival_time, max_batches):
            batch_df.write.mode("append").parquet(input_dir)
            start_query(
                spark.readStream.schema(df.schema).parquet(input_dir), config
            ).awaitTermination()
