"""Default Spark configuration and SparkSession utilities."""

import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Builds and iterative jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches sent to Python are copied several times off-heap, and rows can hold long text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state retains every key seen, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Create a SparkSession, or reuse the one set up by ``spark-submit``."""
    builder = SparkSession.builder.appName("biograph").config(
        map=STARTUP_CONFIG | (settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration without overriding values set by the user."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local_mode(spark) else max(200, 3 * cores)
    for key, value in {
        **SQL_DEFAULTS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return ``ceil(total_size / size_per_task)``, or the shuffle partition count if larger."""
    return max(get_shuffle_partitions(spark), -(-total_size // size_per_task))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of file or column names, without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions run to completion before the first failure, if any, is raised.
    """
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


class OnceCache:
    """Thread-safe cache that computes each key's value once, so concurrent actions share it."""

    def __init__(self) -> None:
        self._made: dict[str, Any] = {}
        self._locks: dict[str, threading.Lock] = {}

    def __call__(self, key: str, factory: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]
