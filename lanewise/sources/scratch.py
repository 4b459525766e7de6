"""Scratch storage in the cluster's shared folder, which survives executor failures."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lanewise.config import JobConfig
from lanewise.session import is_single_machine
from lanewise.sources.files import Location, OwnFolder

MAX_BROADCAST_ROWS = 500_000

_copies_in_scope: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scratch copies", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a single-machine session gets a temporary folder. A cluster does not, as
    its executors could not read each other's files.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Location(spark, path)
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, f"file:{_get_temp_folder().name}")


@functools.cache
def _get_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary folder, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="lanewise-", ignore_cleanup_errors=True)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique, unused path in the shared folder."""
    return OwnFolder(get_shared_folder(spark), prefix).location


def get_job_folder(spark: SparkSession, config: JobConfig, name: str) -> Location:
    """Return a job's table folder under ``config.output``, or a new scratch folder if unset."""
    return (
        Location(spark, config.output) / name
        if config.output
        else new_scratch_folder(spark, name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, so they are computed only once.

    This truncates the lineage like a checkpoint and provides Parquet size statistics and column
    pruning. The files are deleted when the enclosing ``scratch_scope`` exits, or on process exit
    if there is none.
    """
    spark = rows.sparkSession
    folder = OwnFolder(get_shared_folder(spark), "scratch")
    rows.write.parquet(folder.location.path)
    if (scratch_folders := _copies_in_scope.get()) is None:
        folder.remove_on_exit()
    else:
        scratch_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.location.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that ``materialize`` wrote within the block."""
    scratch_folders: list[OwnFolder] = []
    token = _copies_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _copies_in_scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch data."""

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, build(*args, **kwargs))

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``MAX_BROADCAST_ROWS`` rows.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within the block, preserving lineage so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
