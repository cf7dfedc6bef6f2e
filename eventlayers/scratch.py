"""Store intermediate results in the shared checkpoint directory, where they survive executor loss.

This is the only module that deletes anything, and it only deletes randomly named directories that
it has just created.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventlayers.session import is_local
from eventlayers.sources.filesystem import locate

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    fs, path = locate(spark, Path(tempfile.mkdtemp(prefix="eventlayers-")).as_uri())
    fs.deleteOnExit(path)
    spark.sparkContext.setCheckpointDir(path.toString())
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    fs, path = locate(
        spark, f"{get_checkpoint_dir(spark)}/eventlayers-{label}-{uuid4().hex}"
    )
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if (scratch_dirs := _folders_in_scope.get()) is not None:
        scratch_dirs.append(path.toString())
    return path.toString()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit."""
    scratch_dirs: list[str] = []
    token = _folders_in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for scratch_dir in scratch_dirs:
            fs, path = locate(spark, scratch_dir)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in a scratch directory and read it back, using `spark` if given.

    This truncates the lineage, enables column pruning in later scans, and gives the optimizer the
    actual size, so it can choose between a broadcast join and a skew-optimized shuffle join.
    """
    spark = spark or rows.sparkSession
    staging_dir = create_scratch_dir(spark, "stage")
    rows.write.mode("append").parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def folder_kept_on_failure(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new directory under `parent`, and delete it only if the block succeeds."""
    fs, path = locate(spark, f"{parent}/{uuid4().hex}")
    fs.mkdirs(path)
    yield path.toString()
    fs.delete(path, True)


@contextmanager
def rolling_checkpoint(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that saves loop state as a reliable checkpoint and deletes the previous one.

    Unlike `stage`, this preserves partitioning. The last checkpoint is deleted on exit.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    checkpoint_paths: list[str] = []

    def delete_checkpoints() -> None:
        while checkpoint_paths:
            fs, path = locate(spark, checkpoint_paths.pop())
            fs.delete(path, True)

    def save_checkpoint(rows: DataFrame) -> DataFrame:
        checkpointed_df = rows.checkpoint()
        delete_checkpoints()
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed_df

    try:
        yield save_checkpoint
    finally:
        delete_checkpoints()
