"""Incremental updates to Silver and user features from a stream of Bronze changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlayers.operators import cdc
from eventlayers.plans.feature_store import FeatureStore
from eventlayers.sources.tables import ParquetTable
from eventlayers.streaming.batches import StreamConfig


def maintain_silver(
    changes: DataFrame, silver_table: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Populate a new Silver table and keep it in sync with non-deleted events. Changes may arrive out of order.

    Tombstones are retained in streaming state. Each batch idempotently applies the latest version of
    its keys, reading and rewriting only the partitions that those keys have ever belonged to.
    """

    def process_batch(versions: DataFrame, _: int) -> None:
        silver_table.recover()
        affected_partitions = silver_table.partitions_of(
            cdc.get_version_partitions(versions)
        )
        silver_table.replace_keys(
            versions.select("pk"), cdc.drop_tombstones(versions), affected_partitions
        )

    return config.start(
        cdc.newest_versions(
            changes, silver_table.schema.names, silver_table.partition_by
        ),
        process_batch,
    )


def maintain_features(
    changes: DataFrame, store: FeatureStore, config: StreamConfig
) -> StreamingQuery:
    """Populate a new feature store and keep it up to date. Tombstones are retained in streaming state."""

    def process_batch(versions: DataFrame, _: int) -> None:
        store.apply(versions)

    return config.start(store.newest_versions(changes), process_batch)
