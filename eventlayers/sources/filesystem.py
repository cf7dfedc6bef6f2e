"""Path and file helpers for any Hadoop-compatible file system the session can access."""

import re
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether `location` exists. Unreachable storage raises an error instead of returning False."""
    fs, path = locate(spark, location)
    return fs.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def qualify_path(spark: SparkSession, location: str) -> str:
    return locate(spark, location)[1].toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that readers treat `location` as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_input_files(rows: DataFrame) -> list[str]:
    """List the input files of `rows`, avoiding the JVM call per file that `DataFrame.inputFiles` makes."""
    joined_uris = rows.sparkSession._jvm.scala.Predef.genericWrapArray(
        rows._jdf.inputFiles()
    ).mkString("\n")
    return [unquote(uri) for uri in joined_uris.split("\n") if uri]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting `target` if it exists."""
    (fs, source_path), (_, target_path) = locate(spark, source), locate(spark, target)
    # Only the local file system overwrites an existing file on rename by default.
    if (
        target_path.toUri().getScheme() == "file" or not fs.exists(target_path)
    ) and fs.rename(source_path, target_path):
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    ).rename(source_path, target_path, options)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file via a temporary file and a rename, so readers never see a partial write."""
    temp_location = (
        f"{qualify_path(spark, location).rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    fs, path = locate(spark, temp_location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = locate(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()
