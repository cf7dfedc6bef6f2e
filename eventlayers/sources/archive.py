"""Read and restore the landing file archive, a table with one row per file and its text in `content`."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    posexplode,
    regexp_extract,
    split,
    when,
)

from eventlayers.functions.times import utc_date
from eventlayers.sources.filesystem import qualify_path
from eventlayers.sources.landing import JSON_LINES_SUFFIX, strip_byte_order_mark


def _is_json_lines() -> Column:
    return col("file_path").endswith(JSON_LINES_SUFFIX)


def split_documents() -> Column:
    """Split an archived file into documents: one per line for JSON Lines, otherwise one per file."""
    content = strip_byte_order_mark(col("content"))
    return when(_is_json_lines(), split(content, "\n")).otherwise(array(content))


def explode_archived_documents(files_df: DataFrame) -> DataFrame:
    """Return one row per document, with a 1-based `line_no` (0 for whole-file documents)."""
    metadata_columns = ["file_id", "file_path", "landed_at"]
    line_no = when(_is_json_lines(), col("index") + 1).otherwise(0)
    documents_df = files_df.select(
        *metadata_columns, posexplode(split_documents()).alias("index", "text")
    )
    return documents_df.select(*metadata_columns, line_no.alias("line_no"), "text")


def restore_files(files_df: DataFrame, folder: str) -> None:
    """Restore archived files to a landing directory as `<landing date>/<file_id>.json[l]`.

    Files are written on the executors, and task retries are idempotent. The archived path is not
    reused because it is not guaranteed to be unique or to resolve inside `folder`.
    """
    spark = files_df.sparkSession
    scheme, _, path = qualify_path(spark, folder).partition(":")
    root_uri = (
        path if scheme == "file" else f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for day in batch["day"].unique().to_pylist():
                fs.create_dir(f"{base_path}/{day}")
            for day, file_name, content in zip(*batch.columns):
                with fs.open_output_stream(
                    f"{base_path}/{day.as_py()}/{file_name.as_py()}"
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["name"])

    suffix = when(_is_json_lines(), JSON_LINES_SUFFIX).otherwise(".json")
    output_df = files_df.select(
        utc_date("landed_at").cast("string").alias("day"),
        concat(col("file_id").cast("string"), suffix).alias("name"),
        "content",
    )
    output_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def extract_restored_file_id(path_column: str = "file_path") -> Column:
    """Extract the `file_id` from the path of a file written by `restore_files`."""
    return regexp_extract(path_column, r"/(-?\d+)\.jsonl?\z", 1).try_cast("long")
