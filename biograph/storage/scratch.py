"""Materialize intermediate tables in the shared directory set by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of an iterative job and gives the
optimizer accurate size statistics, so Spark broadcasts it only if it is actually small.
"""

import threading
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from biograph.errors import MissingSharedDirectoryError
from biograph.session import run_concurrently, is_local_mode
from biograph.storage.filesystem import resolve_hadoop_path

_lock = threading.Lock()
_run_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_intermediate_tables: ContextVar[list[DataFrame]] = ContextVar("stored_on_the_way")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured on a cluster. In local mode it defaults to the ``SparkFiles`` root
    directory, which Spark removes when the application ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise MissingSharedDirectoryError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path that is cleaned up when the Spark application ends."""
    return f"{_get_run_dir(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return the caller's output directory, defaulting to a scratch directory."""
    return chosen.rstrip("/") if chosen else scratch_folder(spark, "output")


def materialize(table: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a table to the scratch directory and return a DataFrame that reads it back.

    ``compression`` overrides the session's Parquet codec.
    """
    spark = table.sparkSession
    folder = scratch_folder(spark, "table")
    writer = table.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, compression=compression)
    materialized_df = spark.read.schema(table.schema).parquet(folder)
    with _lock:
        _table_folders[materialized_df] = folder
    _intermediate_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(
    build_fn: Callable[..., DataFrame], *args, **kwargs
) -> DataFrame:
    """Materialize the result of ``build_fn`` and release the intermediate tables it created."""
    intermediates: list[DataFrame] = []
    token = _intermediate_tables.set(intermediates)
    result = None
    try:
        table = build_fn(*args, **kwargs)
        result = (
            table if any(table is df for df in intermediates) else materialize(table)
        )
    finally:
        _intermediate_tables.reset(token)
        release(*(df for df in intermediates if df is not result))
    _intermediate_tables.get([]).append(result)
    return result


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in `materialize_with_cleanup`, so only its result remains in scratch storage."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        return materialize_with_cleanup(job, *args, **kwargs)

    return wrapper


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize several independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, (partial(materialize, table) for table in tables)
    )


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Other tables are ignored."""
    for table in tables:
        with _lock:
            folder = _table_folders.pop(table, None)
        if folder is not None:
            filesystem, hadoop_path = resolve_hadoop_path(table.sparkSession, folder)
            filesystem.delete(hadoop_path, True)


def advance(previous: DataFrame, following: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then release the previous state."""
    materialized_df = materialize(following)
    release(previous)
    return materialized_df


def _get_run_dir(spark: SparkSession) -> str:
    """Return the application's unique scratch root, created on first use and deleted on exit."""
    with _lock:
        if spark.sparkContext not in _run_folders:
            folder = f"{get_checkpoint_dir(spark)}/biograph-{uuid.uuid4().hex}"
            filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
            filesystem.mkdirs(hadoop_path)
            filesystem.deleteOnExit(hadoop_path)
            _run_folders[spark.sparkContext] = filesystem.makeQualified(
                hadoop_path
            ).toString()
        return _run_folders[spark.sparkContext]
