"""Helpers for running vectorized code in Spark tasks and staging intermediate tables that survive executor loss."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlayers.scratch import create_scratch_dir, scratch_scope, get_checkpoint_dir
from eventlayers.session import get_shuffle_partitions, temporary_settings
from eventlayers.sources.catalog import bucketed_table
from eventlayers.sources.filesystem import locate

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Bytes of text per slice. Vectorized code needs tens of bytes of memory for each byte of text.
SLICE_BYTES = 1 << 20

_STAGING_CONF = {
    # Once a table is written, its upstream shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    filesystem, path = locate(
        spark, f"{get_checkpoint_dir(spark)}/eventlayers-{uuid4().hex}.zip"
    )
    with closing(filesystem.create(path, False)) as stream:
        stream.write(buffer.getvalue())
    filesystem.deleteOnExit(path)
    context.addPyFile(path.toString())
    _shipped_contexts.add(context)


def slice_batch(
    batch: pa.RecordBatch, texts: Sequence[str], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batch` with about `limit` bytes in the `texts` columns. Rows are never split."""
    row_overhead = 256
    sizes = row_overhead + sum(
        pc.binary_length(batch[name]).to_numpy().astype(np.int64) for name in texts
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, stop - start)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, data_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns by name. NumPy uint64 hashes are reinterpreted as int64."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    texts: Sequence[str] = ("text",),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to all rows in slices of about `limit` bytes of text."""

    def process_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(func, slice_batch(batch, texts, limit))

    return map_partitions(df, process_slices, schema)


def _materialize_parquet(df: DataFrame, folder: str) -> DataFrame:
    with temporary_settings(df.sparkSession, _STAGING_CONF):
        df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and clean up its shuffle files."""
    return _materialize_parquet(df, create_scratch_dir(df.sparkSession, "stage"))


def stage_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage a DataFrame aggregated by `keys` as a bucketed table, so joins on those keys do not reshuffle it."""
    spark = df.sparkSession
    folder = create_scratch_dir(spark, "buckets")
    n_buckets = get_shuffle_partitions(spark)
    with bucketed_table(
        spark, folder, df.schema, keys, n_buckets
    ) as table_name, temporary_settings(spark, _STAGING_CONF):
        df.write.insertInto(table_name)
        return spark.table(table_name)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up tables staged in the block on exit. Yields a function that saves one result for use after the block."""
    folder = create_scratch_dir(spark, "result")
    with scratch_scope(spark):
        yield lambda result: _materialize_parquet(result, folder)


def bottom_k_sample(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Return up to `sample_size` rows with the lowest `draw` values, which must be distinct 64-bit hashes.

    The `row_count` input rows are prefiltered to about twice the sample size, so the cost of the final
    sort does not grow with the input.
    """
    threshold = (
        min(2**64 * (2 * sample_size + 50) // max(row_count, 1), 2**64 - 1) - 2**63
    )
    return df.where(col("draw") <= threshold).orderBy("draw").limit(sample_size)
