"""A Parquet table with a declared schema, a partition layout and an optional catalog name."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_distinct,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from eventlayers.functions.digests import pack_digests, unpack_digests
from eventlayers.session import get_parquet_codec
from eventlayers.sources import catalog, filesystem
from eventlayers.sources.journal import Journal
from eventlayers.sources.partitions import (
    PartitionDir,
    Partition,
    build_partition_specs,
    parse_partition_dir,
    folder_of,
    build_partition_glob,
    build_partition_filter,
    text_column,
    encode_partition_columns,
)
from eventlayers.sources.records import records_to_df

logger = logging.getLogger(__name__)

# Rows sorted by partition produce about (tasks + partitions) files. Rebalance above this multiple of that count.
_MAX_SALT_BUCKETS = 4


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table in the data lake.

    Plain Parquet has no transactions, so a table supports only one writer at a time. Writes keep the
    catalog entry in sync if the table has a `name`. With string partition columns, that name is a view
    exposing the original partition values, and the underlying partitioned table is `<name>_stored`.
    Only partition lists are collected to the driver, where Spark holds them anyway to plan a scan.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    name: str | None = None

    @property
    def stored_name(self) -> str | None:
        """The name of the catalog table that tracks the partitions."""
        return (
            f"{self.name}_stored"
            if self.name and self._text_partitioning
            else self.name
        )

    @property
    def rewrites(self) -> Journal:
        """The write-ahead journal holding the new contents of partitions being rewritten."""
        return Journal(self.spark, self.beside("rewrites"), self.schema)

    def beside(self, suffix: str) -> str:
        """Return a sibling path of the table's folder, for storing auxiliary state."""
        return f"{self.folder.rstrip('/')}_{suffix}"

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.folder)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the full table, or only `partitions`, which need not exist and may omit trailing columns.

        Files in other partitions are never listed.
        """
        if partitions is None:
            return self._present(self._scan())
        return self.read_folders(set(map(folder_of, partitions)))

    def read_except(self, partitions: Collection[Partition]) -> DataFrame:
        """Read all rows outside `partitions`."""
        if not self.exists():
            return self._no_rows()
        return self._present(
            self._scan().filter(
                ~build_partition_filter(
                    set(map(folder_of, partitions)), self.partition_by
                )
            )
        )

    def read_folders(self, partition_dirs: Collection[PartitionDir]) -> DataFrame:
        paths = [
            filesystem.escape_glob(path)
            for path in self._locate(partition_dirs).values()
        ]
        return self._present(self._scan(paths)) if paths else self._no_rows()

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist. An unreadable table still fails."""
        return self.read() if self.exists() else self._no_rows()

    def read_by_name(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like `read`, but through the catalog, which prunes the file listing to `partitions`."""
        if partitions is None:
            return self.spark.table(self.name).select(*self.schema.names)
        return self._within(self.spark.table(self.stored_name), partitions)

    def stored_schema(self) -> StructType:
        """Return the schema of the stored files. Runs a Spark job to merge all Parquet footers."""
        try:
            merged_schema = (
                self.spark.read.option("mergeSchema", True).parquet(self.folder).schema
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.schema
        fields = [
            field
            for field in merged_schema
            if field.name not in map(text_column, self._text_partitioning)
        ]
        # Partition directory names are untyped, so use the declared types.
        return StructType(
            [self.schema[f.name] if f.name in self.partition_by else f for f in fields]
        )

    def files_by_folder(self) -> dict[PartitionDir, list[str]]:
        """Return the data file names in each partition directory."""
        files_by_dir = defaultdict(list)
        for path in sorted(filesystem.list_input_files(self.read_or_empty())):
            parent_dir, _, file_name = path.rpartition("/")
            files_by_dir[
                parse_partition_dir(parent_dir, len(self.partition_by))
            ].append(file_name)
        return files_by_dir

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the table partitions that the rows of `df` belong to, in one pass without a shuffle."""
        observation = Observation()
        self._observed(df.select(*self.partition_by), observation).write.format(
            "noop"
        ).mode("append").save()
        return set(map(tuple, observation.get["partitions"]))

    def belonging_to(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> DataFrame:
        """Filter `df` to the rows that this table would store in `partitions`."""
        return self._within(
            encode_partition_columns(df, self._text_partitioning), partitions
        )

    def register(self) -> None:
        """Register the table and all its stored partitions in the catalog. Idempotent."""
        if self._is_registered():
            catalog.add_new_columns(self.spark, self.stored_name, self._file_schema)
        else:
            catalog.create_table(
                self.spark,
                self.stored_name,
                self.folder,
                self._file_schema,
                self.partition_by,
            )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.stored_name)
        self._define_view()
        self.spark.catalog.refreshTable(self.stored_name)

    def append(self, df: DataFrame, *, cluster: bool = True) -> None:
        """Append `df` as new files.

        `cluster` first rebalances each partition into well-sized files, splitting large partitions
        across tasks. Disable it to skip the shuffle when all rows belong to one partition.
        """
        self.require_whole()
        self._write(df, "append", cluster)

    def append_copy(self, stored_df: DataFrame) -> None:
        """Append rows that are cheap to read twice, rebalancing only if they would produce too many small files."""
        output_files = stored_df.select(
            spark_partition_id().alias("task"),
            struct(*self.partition_by).alias("place"),
        )
        needs_rebalance = count("*") > _MAX_SALT_BUCKETS * (
            count_distinct("task") + count_distinct("place")
        )
        self.append(
            stored_df, cluster=output_files.distinct().agg(needs_rebalance).first()[0]
        )

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose keys are not already in the table, so reruns are idempotent."""
        self.append(
            df.join(
                self.read_or_empty().select(*key_columns),
                list(key_columns),
                "left_anti",
            )
        )

    def replace_partitions(
        self, df: DataFrame, scope: Collection[Partition] = (), *, cluster: bool = True
    ) -> None:
        """Overwrite the partitions present in `df` and clear any other partitions in `scope`.

        Dynamic overwrite alone would leave stale rows in partitions with no new data. A crash can lose
        a partition until the job is rerun, so use `rewrite` if `df` is derived from this table.
        """
        self.require_whole()
        self._swap(df, set(map(folder_of, scope)), cluster)

    def rewrite(self, df: DataFrame, scope: Collection[Partition] = ()) -> None:
        """Like `replace_partitions`, but the rows are first put somewhere safe, for `recover` to find."""
        self.require_whole()
        partition_dirs = sorted(map(folder_of, scope))
        with self.rewrites.holding(self._clustered(df), partition_dirs) as entry:
            self._swap(self.rewrites.rows([entry]), partition_dirs, cluster=False)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Jobs that write to the table call this before reading it."""
        for entry in self.rewrites.open_entries():
            self._swap(
                self.rewrites.rows([entry]),
                list(map(tuple, self.rewrites.note(entry))),
                cluster=False,
            )
            self.rewrites.close(entry)
            logger.warning(
                "Finished an interrupted rewrite of %s. The copy in %s can be removed.",
                self.folder,
                entry,
            )

    def require_whole(self) -> None:
        """Raise if a rewrite is in progress or was interrupted, since partitions may be missing."""
        if self.rewrites.open_entries():
            raise RuntimeError(
                f"A rewrite of {self.folder} is running or was cut short. Let its job finish first."
            )

    def replace_keys(
        self, keys_df: DataFrame, updates_df: DataFrame, scope: Collection[Partition]
    ) -> None:
        """Delete the existing rows that match `keys_df` and insert `updates_df`.

        Only the partitions in `scope` are rewritten, so it must cover both the old and the new rows.
        The table is created if missing, even if there are no rows to write.
        """
        if not self.exists():
            self.replace_partitions(updates_df)
        elif scope:
            unchanged_df = unpack_digests(
                pack_digests(self.read(scope)).join(
                    pack_digests(keys_df), keys_df.columns, "left_anti"
                )
            )
            self.rewrite(
                unchanged_df.unionByName(updates_df.select(*self.schema.names)), scope
            )

    @property
    def _text_partitioning(self) -> list[str]:
        return [
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        ]

    @property
    def _file_schema(self) -> StructType:
        original_value_fields = [
            StructField(text_column(name), StringType())
            for name in self._text_partitioning
        ]
        return StructType([*self.schema, *original_value_fields])

    def _no_rows(self) -> DataFrame:
        return records_to_df(self.spark, [], self.schema).limit(0)

    def _locate(
        self, partition_dirs: Collection[PartitionDir]
    ) -> dict[PartitionDir, str]:
        """Map each existing directory in `partition_dirs` to its path."""
        if not (requested_dirs := set(partition_dirs)):
            return {}
        paths = filesystem.glob(
            self.spark,
            f"{self.folder}/{build_partition_glob(requested_dirs, self.partition_by)}",
        )
        depth = max(map(len, requested_dirs))
        return {
            partition_dir: path
            for path in paths
            if (partition_dir := parse_partition_dir(path, depth)) in requested_dirs
        }

    def _scan(self, paths: Sequence[str] = ()) -> DataFrame:
        reader = self.spark.read.schema(self._file_schema)
        return (
            reader.option("basePath", self.folder).parquet(*paths)
            if paths
            else reader.parquet(self.folder)
        )

    def _present(self, stored_df: DataFrame) -> DataFrame:
        original_values = {
            name: coalesce(text_column(name), name).alias(name)
            for name in self._text_partitioning
        }
        return stored_df.select(
            *(original_values.get(name, name) for name in self.schema.names)
        )

    def _within(
        self, stored_df: DataFrame, partitions: Collection[Partition]
    ) -> DataFrame:
        return self._present(
            stored_df.filter(
                build_partition_filter(
                    set(map(folder_of, partitions)), self.partition_by
                )
            )
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return unpack_digests(pack_digests(df).hint("rebalance", *self.partition_by))

    def _observed(self, df: DataFrame, observation: Observation) -> DataFrame:
        return df.observe(
            observation, collect_set(struct(*self.partition_by)).alias("partitions")
        )

    def _is_registered(self) -> bool:
        """Return whether this table is in the catalog. Raise if its name conflicts with another object."""
        for name in dict.fromkeys([self.stored_name, self.name]) if self.name else ():
            if self.spark.catalog.tableExists(name):
                catalog.validate_table_location(self.spark, name, self.folder)
                if name != self.stored_name:
                    raise ValueError(
                        f"Drop the external table {name}, whose name a view of true texts has to take."
                    )
                return True
        return False

    def _define_view(self) -> None:
        if string_columns := self._text_partitioning:
            catalog.create_unaliased_view(
                self.spark,
                self.name,
                self.stored_name,
                self.schema.names,
                string_columns,
            )

    def _swap(
        self, df: DataFrame, scope: Collection[PartitionDir], cluster: bool
    ) -> None:
        if not self.partition_by:
            raise ValueError(
                f"The table at {self.folder!r} has no partitions to replace."
            )
        if stale_dirs := set(scope) - self._write(df, "overwrite", cluster):
            self._empty(stale_dirs)

    def _write(self, df: DataFrame, mode: str, cluster: bool) -> set[PartitionDir]:
        """Write `df`, update the catalog, and return the partition directories written to."""
        is_registered = self._is_registered()
        if cluster:
            df = self._clustered(df)
        observation = Observation()
        if self.partition_by:
            df = self._observed(df, observation)
        writer = encode_partition_columns(
            df.select(*self.schema.names), self._text_partitioning
        ).write
        writer = writer.options(
            partitionOverwriteMode="dynamic", compression=get_parquet_codec(self.spark)
        )
        writer.parquet(self.folder, mode, list(self.partition_by))
        written_dirs = (
            set(map(folder_of, observation.get["partitions"]))
            if self.partition_by
            else set()
        )

        if is_registered:
            if catalog.add_new_columns(self.spark, self.stored_name, self._file_schema):
                self._define_view()
            catalog.add_partitions(
                self.spark,
                self.stored_name,
                build_partition_specs(written_dirs, self.partition_by),
            )
            self.spark.catalog.refreshTable(self.stored_name)
        elif self.name:
            self.register()
        return written_dirs

    def _empty(self, partition_dirs: Collection[PartitionDir]) -> None:
        """Overwrite `partition_dirs` with no rows, removing them from both storage and the catalog."""
        if specs := build_partition_specs(
            self._locate(partition_dirs), self.partition_by
        ):
            # Use a temporary table with only these partitions to avoid listing the full table after each overwrite.
            with catalog.passing_name(self.spark) as temp_table:
                catalog.create_table(
                    self.spark,
                    temp_table,
                    self.folder,
                    self._file_schema,
                    self.partition_by,
                )
                catalog.add_partitions(self.spark, temp_table, specs)
                for spec in specs:
                    catalog.overwrite_with_nothing(
                        self.spark, temp_table, self._file_schema, spec
                    )
        if self.name:
            catalog.drop_partitions(
                self.spark,
                self.stored_name,
                build_partition_specs(partition_dirs, self.partition_by),
            )
            self.spark.catalog.refreshTable(self.stored_name)
