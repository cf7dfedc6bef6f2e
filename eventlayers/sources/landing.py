"""Read raw JSON files from a landing directory as documents.

A document is one line of a JSON Lines file or the entire content of any other file. Documents are
read as text and parsed later, because Spark's JSON reader accepts the leading records of a truncated
file and ignores anything after the first value on a line.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from enum import Enum
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from eventlayers.session import side_session
from eventlayers.sources import filesystem

JSON_LINES_SUFFIX = ".jsonl"

# Columns that identify a document's source. Bronze keeps only those declared in its schema.
SOURCE_METADATA_COLUMNS = ("file_path", "landed_at")

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2)"
_JSON_LINES_PATTERN = rf"{re.escape(JSON_LINES_SUFFIX)}({_COMPRESSED_SUFFIX_PATTERN})?"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# On these file systems, unlike object stores, fetching file status is cheaper on the driver than in tasks.
_FAST_LISTING_SCHEMES = ("file:", "hdfs:", "viewfs:")


class _FileFormat(Enum):
    """Reader configuration for each file type: source format, schema, options and file name glob."""

    LINES = "text", "value string", {"lineSep": "\n"}, f"*{JSON_LINES_SUFFIX}*"
    PACKED = "text", "value string", {"wholetext": "true"}, "*.{gz,bz2}"
    # The binary reader cannot decompress, but opens a file several times faster than the text reader.
    PLAIN = "binaryFile", _BINARY_FILE_SCHEMA, {}, "*"


def _detect_file_format(file_name: Column) -> Column:
    format_name = when(file_name.rlike(rf"{_JSON_LINES_PATTERN}\z"), "LINES").when(
        file_name.rlike(rf"{_COMPRESSED_SUFFIX_PATTERN}\z"), "PACKED"
    )
    return format_name.otherwise("PLAIN")


def strip_byte_order_mark(content: Column) -> Column:
    """Remove a leading byte order mark (BOM), which signals the encoding and is not part of the first document."""
    return when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )


def _load_documents(
    reader: DataFrameReader | DataStreamReader,
    file_format: _FileFormat,
    paths: str | list[str],
) -> DataFrame:
    source_format, schema, options, glob_filter = file_format.value
    raw_df = reader.load(
        paths,
        source_format,
        schema,
        pathGlobFilter=glob_filter,
        recursiveFileLookup=True,
        **options,
    )
    content = col(raw_df.columns[-1]).cast("string")
    return raw_df.filter(
        _detect_file_format(col("_metadata.file_name")) == file_format.name
    ).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time").alias("landed_at"),
        when(
            lit(file_format is _FileFormat.LINES), col("_metadata.file_block_start")
        ).alias("block_start"),
        # The line reader already strips the BOM.
        (
            content
            if file_format is _FileFormat.LINES
            else strip_byte_order_mark(content)
        ).alias("text"),
    )


def _create_small_file_session(
    spark: SparkSession, list_in_tasks: bool = True
) -> SparkSession:
    """Create a session tuned for reading many small files.

    By default, Spark launches one listing task per path and one read task per 32 files, however small.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.sources.ignoreDataLocality": "true",
        _OPEN_COST_KEY: spark.conf.get(_OPEN_COST_KEY, None) or "16k",
    }
    if not list_in_tasks:
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = str(
            2**31 - 1
        )
    return side_session(spark, settings)


def _read_all_formats(
    spark: SparkSession, read_format: Callable[[_FileFormat], DataFrame]
) -> DataFrame:
    """Union the reads of all file formats into a DataFrame in `spark`. Scans keep their original session's settings."""
    view = f"eventlayers_{uuid4().hex}"
    reduce(DataFrame.union, map(read_format, _FileFormat)).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` of every file under `folder`, including empty files, without opening them."""
    files_df = _create_small_file_session(spark).read.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return spark.createDataFrame(
        pa.table({"path": pa.array(filesystem.list_input_files(files_df), pa.string())})
    )


def read_files(files_df: DataFrame) -> DataFrame:
    """Read documents from the paths in `files_df`. Large JSON Lines files are split across tasks.

    The paths are collected to the driver, where Spark needs them in memory anyway to plan the scan.
    """
    paths_by_format = defaultdict(list)
    for path, format_name in files_df.select(
        "path", _detect_file_format(col("path"))
    ).collect():
        paths_by_format[format_name].append(filesystem.escape_glob(path))
    session = _create_small_file_session(files_df.sparkSession)
    return _read_all_formats(
        files_df.sparkSession,
        lambda file_format: _load_documents(
            session.read, file_format, paths_by_format[file_format.name]
        ),
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents under `folder`."""
    return read_files(list_files(spark, folder))


def stream_documents(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream documents from files as they arrive under `folder`, regardless of modification time."""
    options = {"maxFileAge": "36500d"}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)
    # On every restart, a stream fetches the status of a batch's files again, even though it just listed them.
    has_fast_listing = filesystem.qualify_path(spark, folder).startswith(
        _FAST_LISTING_SCHEMES
    )
    session = _create_small_file_session(spark, list_in_tasks=not has_fast_listing)
    return _read_all_formats(
        spark,
        lambda file_format: _load_documents(
            session.readStream.options(**options), file_format, folder
        ),
    )


def with_read_order(documents_df: DataFrame) -> DataFrame:
    """Add a `reading_order` ID that is consecutive within each file block.

    Call this directly after reading, and materialize the result before use: the IDs are nondeterministic.
    """
    return documents_df.withColumn("reading_order", monotonically_increasing_id())


def with_line_numbers(subset_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` (0 for whole-file documents) to a subset of `documents_df`.

    Requires `reading_order` from `with_read_order`. The line number is the position within the block
    plus the line count of the file's preceding blocks, so only one row per block needs sorting.
    """
    block_keys = ["file_path", "block_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("block_start")
    preceding_lines = F.sum("lines").over(cumulative_window) - col("lines")
    offsets_df = (
        documents_df.filter(col("block_start").isNotNull())
        .groupBy(*block_keys)
        .agg(F.min("reading_order").alias("first_read"), count("*").alias("lines"))
        .select(*block_keys, (preceding_lines + 1 - col("first_read")).alias("offset"))
    )
    line_no = coalesce(col("reading_order") + col("offset"), lit(0)).cast("int")
    return (
        subset_df.join(offsets_df, block_keys, "left")
        .withColumn("line_no", line_no)
        .drop("offset")
    )
