"""Scratch space that outlives any executor: the shared folder named in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starshelf.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STAGE_FOLDERS: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starshelf-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    return files.TemporaryFolder(spark, get_checkpoint_dir(spark), name).location


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory scoped to this application."""
    return str(output_dir) if output_dir else create_scratch_dir(spark, "output")


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``reader`` session if given.

    This truncates the lineage, so recovering from executor loss takes only a re-read, and gives the optimizer
    accurate size statistics. Unlike an uncached ``checkpoint()``, it evaluates the DataFrame only once.
    """
    stage_dir = files.TemporaryFolder(
        df.sparkSession, get_checkpoint_dir(df.sparkSession), "stage"
    )
    materialized_df = _write_and_reload(
        df, stage_dir.location, reader or df.sparkSession
    )
    _STAGE_FOLDERS[materialized_df] = stage_dir
    return materialized_df


def release(*stages: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for stage in stages:
        if stage_dir := _STAGE_FOLDERS.pop(stage, None):
            stage_dir.remove()


def replace_stage(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's DataFrame, then release the previous one it was derived from."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant whose files are deleted on exit, for use in long-running streams."""
    with files.TemporaryFolder(spark, get_checkpoint_dir(spark), "stage") as stage_dir:
        yield lambda df: _write_and_reload(df, stage_dir, spark)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection.

    A job that materializes successive steps then needs shuffle disk space only for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_reload(
    df: DataFrame, parent_dir: str, reader: SparkSession
) -> DataFrame:
    path = files.join(parent_dir, uuid.uuid4().hex)
    df.write.parquet(path)
    return reader.read.schema(df.schema).parquet(path)
