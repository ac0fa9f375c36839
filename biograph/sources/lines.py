"""Read text files into a DataFrame of ``file_name``, ``line_no`` and ``line_text``."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biograph.sources.streams import (
    distribute_files,
    iter_line_batches,
    locate,
    iter_task_rows,
)
from biograph.storage.filesystem import Paths, to_path_list
from biograph.storage.scratch import materialize

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def read_lines(
    spark: SparkSession, paths: Paths, codec: str | None = None
) -> DataFrame:
    """Read all lines, including blank ones, with 1-based line numbers per file.

    Compression is inferred from the file extension unless ``codec`` (e.g. ``gzip``, ``bz2`` or
    ``zstd``) is set. Files are read once and materialized in the scratch directory, so a gzip file
    is limited to a single task only during decompression and downstream parsing runs in parallel.
    """
    if codec is not None:
        return materialize_lines(read_compressed_lines(spark, paths, codec))
    lines = spark.read.text(to_path_list(paths)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line_text"),
    )
    return _number_lines(materialize_lines(lines))


def materialize_lines(lines: DataFrame) -> DataFrame:
    """Materialize raw lines with zstd compression, as they are a build's largest scratch tables."""
    return materialize(lines, "zstd")


def read_after_preamble(
    spark: SparkSession,
    paths: Paths,
    skip_rows: int,
    *,
    header: bool = False,
    skip_after_header: int = 0,
    codec: str | None = None,
) -> DataFrame:
    """Read the non-empty lines that follow each file's preamble, header and skipped lines.

    Lines are skipped by position, so blank lines and preamble lines that look like data count too.
    """
    num_skipped_lines = skip_rows + header + skip_after_header
    lines = read_lines(spark, paths, codec)
    return lines.filter(
        (F.col("line_no") > num_skipped_lines) & (F.col("line_text") != "")
    )


def read_compressed_lines(spark: SparkSession, paths: Paths, codec: str) -> DataFrame:
    """Read numbered lines from files compressed with ``codec``, streaming each file in one task."""
    return distribute_files(spark, paths).mapInArrow(
        partial(_decompress_files, codec), LINES_SCHEMA
    )


def broadcast_join_by_file(
    lines: DataFrame,
    file_metadata: DataFrame,
    keys: Sequence[str] = ("file_name",),
    how: str = "inner",
) -> DataFrame:
    """Join lines to a DataFrame that has one row per file or per file split.

    ``file_metadata`` is always broadcast, since a shuffle join would send a whole file to one task.
    A broadcast with a string join key allocates a full memory page (up to 64 MB) on the driver and
    every executor, and a build creates dozens of them. To avoid that, the equi-join key is a hash
    and the original keys are compared with a range predicate.
    """
    right_keys = {key: f"_{key}" for key in keys}
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*right_keys.values())
    key_conditions = [
        F.col(left).between(F.col(right), F.col(right))
        for left, right in right_keys.items()
    ]
    file_metadata = F.broadcast(file_metadata.withColumnsRenamed(right_keys))
    return lines.join(file_metadata, [hash_condition, *key_conditions], how).drop(
        *right_keys.values()
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Convert row IDs, which are consecutive within a split, to per-file line numbers.

    Offsets come from a cumulative sum of split sizes, so no file has to be sorted or moved to a
    single task.
    """
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = F.coalesce(F.sum("lines").over(preceding_splits), F.lit(0))
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("lines"))
        .select(
            "file_name",
            "split",
            (preceding_line_count + 1 - F.col("first_id")).alias("shift"),
        )
    )
    return broadcast_join_by_file(
        lines, materialize(offsets), ["file_name", "split"]
    ).select(
        "file_name", (F.col("row_id") + F.col("shift")).alias("line_no"), "line_text"
    )


def _decompress_files(
    codec: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_task_rows(batches):
        filesystem, path = locate(row["path"])
        with filesystem.open_input_stream(path, compression=codec) as stream:
            yield from iter_line_batches(stream, file_name=row["path"])
