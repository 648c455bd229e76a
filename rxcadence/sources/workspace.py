"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results stored here survive the loss of any executor.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rxcadence-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, preserving partitioning and sort order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def release_rdd(rdd: RDD) -> None:
    """Unpersist an RDD and delete its checkpoint. The RDD must not be used afterwards."""
    rdd.unpersist()
    if checkpoint_path := rdd.getCheckpointFile():
        fs, hadoop_path = _get_filesystem_and_path(
            SparkSession.active(), checkpoint_path
        )
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` once to a Parquet scratch table, enabling column pruning and filter pushdown.

    The table is deleted when the application ends, or earlier by an enclosing `scratch_scope`.
    `options`, such as `compression`, are passed to the Parquet writer.
    """
    return _store(rows, _scoped_tables.get(), **options)


def materialize_with_total(
    rows: DataFrame, amount: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute the sum of `amount` (default: row count) during the write."""
    observation = Observation()
    total = F.count(F.lit(1)) if amount is None else F.sum(amount)
    table = materialize(rows.observe(observation, total.alias("total")))
    return table, observation.get["total"] or 0


def materialize_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete its intermediate files.

    Shuffle files are deleted as soon as their query finishes, and scratch tables created by
    `build_fn` are deleted at the end.
    """
    outer_scope = _scoped_tables.get()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return _store(build_fn(), outer_scope)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, so long-running streams don't accumulate them."""
    scratch_paths: list[str] = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in its own `scratch_scope`. Its result must not depend on any scratch table."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **options) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **options)

    return wrapper


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system Spark can read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def _store(rows: DataFrame, scope: list[str] | None, **options: str) -> DataFrame:
    spark = rows.sparkSession
    path = new_temp_path(spark, "scratch")
    rows.write.options(**options).parquet(path)
    if scope is None:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scope.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
