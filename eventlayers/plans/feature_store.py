"""Incrementally maintained user features, with update cost that scales with the batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from eventlayers import schemas
from eventlayers.functions.aggregates import max_row_by
from eventlayers.operators import cdc, features
from eventlayers.scratch import stage
from eventlayers.sources.tables import ParquetTable

_VERSIONED_FEATURES_SCHEMA = schemas.extend_schema(
    schemas.CURRENT_FEATURES, version=LongType()
)


@dataclass(frozen=True)
class FeatureStore:
    """A user feature store backed by three tables in one folder.

    `events` stores live events by date, so deleting a user's last event can fall back to the previous one.
    `days` aggregates them by user and date. Each batch recomputes only the affected dates and appends
    users with changed features as a new partition of `versions`. Once there are more than `max_versions`
    partitions, they are compacted into one.
    """

    spark: SparkSession
    folder: str
    max_versions: int = 32

    @property
    def events(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/events", schemas.SILVER, ("event_date",)
        )

    @property
    def days(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/days", schemas.USER_DAYS, ("event_date",)
        )

    @property
    def versions(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.folder}/versions",
            _VERSIONED_FEATURES_SCHEMA,
            ("version",),
        )

    def read(self) -> DataFrame:
        """Return one row of features per user with a live event. No column depends on the current date."""
        latest_row = max_row_by(
            [*features.COUNT_COLUMNS, *features.LAST_EVENT_COLUMNS], ["version"]
        ).alias("newest")
        user_features = self.versions.read_or_empty().groupBy("user_id").agg(latest_row)
        return user_features.select("user_id", "newest.*").dropna(subset="click_count")

    def newest_versions(self, changes: DataFrame) -> DataFrame:
        """Reduce a change stream or full key history to the latest version per key, as input for `apply`."""
        return cdc.newest_versions(
            changes, self.events.schema.names, self.events.partition_by
        )

    def load(self, change_log: DataFrame) -> DataFrame:
        """Load the full history of the keys in `change_log` and return the feature changes."""
        return self.apply(stage(self.newest_versions(change_log)))

    def refresh(self, batch: DataFrame, change_log: DataFrame) -> DataFrame:
        """Apply a batch already present in `change_log` and return the feature changes. Scans the log once."""
        return self.load(cdc.get_changed_key_history(change_log, batch))

    def apply(self, latest_versions: DataFrame) -> DataFrame:
        """Upsert the staged output of `newest_versions` and return the staged `features.feature_changes`.

        Each step recomputes values instead of accumulating deltas, so replaying a batch is idempotent.
        `days` is written last so that, until then, it can still identify users with stale features.
        """
        self.events.recover()
        self.versions.recover()
        affected_dates = self.events.partitions_of(
            cdc.get_version_partitions(latest_versions)
        )
        self.events.replace_keys(
            latest_versions.select("pk"),
            cdc.drop_tombstones(latest_versions),
            affected_dates,
        )
        recomputed_days = stage(
            features.activity_by_date(self.events.read(affected_dates))
        )

        row_counts = (
            self.days.read(affected_dates)
            .unionByName(recomputed_days)
            .groupBy(*recomputed_days.columns)
            .count()
        )
        affected_users = stage(
            row_counts.filter(col("count") == 1).select("user_id").distinct()
        )
        daily_activity = (
            self.days.read_except(affected_dates)
            .unionByName(recomputed_days)
            .join(affected_users, "user_id", "left_semi")
        )
        existing_features = self.read().join(affected_users, "user_id", "left_semi")
        changes = stage(
            features.feature_changes(
                existing_features, features.features_from_daily_activity(daily_activity)
            )
        )

        if not changes.isEmpty():
            self._add_version(changes.select("user_id", "new.*"))
        if not affected_users.isEmpty():
            self.days.replace_partitions(recomputed_days, affected_dates)
        return changes

    def _add_version(self, user_features: DataFrame) -> None:
        existing_versions = [int(name) for (name,) in self.versions.files_by_folder()]
        next_version = lit(max(existing_versions, default=0) + 1).cast("long")
        self.versions.append(
            user_features.withColumn("version", next_version), cluster=False
        )
        if len(existing_versions) >= self.max_versions:
            partitions = self.versions.partitions_of(self.versions.read())
            self.versions.rewrite(
                self.read().withColumn("version", next_version), partitions
            )
