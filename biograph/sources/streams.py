"""Executor-side file access for formats that Spark cannot read natively."""

import fcntl
import hashlib
import io
import os
import re
import shutil
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from biograph.session import create_literal_df
from biograph.storage.filesystem import Paths, list_files

BATCH_CHARACTERS = 4 << 20

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def distribute_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the matching files in a ``path`` column, distributed evenly across partitions."""
    return create_literal_df(
        spark, [(path,) for path in list_files(spark, paths)], "path string"
    )


def iter_task_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a task's input rows as dicts, each describing a file, member or range to read."""
    for batch in batches:
        yield from batch.to_pylist()


def locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), re.sub("^/+", "/", location)
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
    )


def get_seekable_path(uri: str) -> str:
    """Return an executor-local path to a file's uncompressed contents.

    A remote or gzipped file is copied into the executor's ``SparkFiles`` directory by the first
    task that needs it. The copy is only a cache: each executor fetches its own, and Spark removes
    it when the application ends.
    """
    filesystem, path = locate(uri)
    if isinstance(filesystem, pyarrow.fs.LocalFileSystem) and not path.endswith(".gz"):
        return path
    file_info = filesystem.get_file_info(path)
    cache_key = hashlib.sha256(
        repr((uri, file_info.size, file_info.mtime_ns)).encode()
    ).hexdigest()
    cache_path = os.path.join(os.path.abspath(SparkFiles.getRootDirectory()), cache_key)
    with open(f"{cache_path}.lock", "w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not os.path.exists(cache_path):
            with filesystem.open_input_stream(path) as source, open(
                f"{cache_path}.part", "wb"
            ) as temp_file:
                try:
                    shutil.copyfileobj(source, temp_file)
                except OSError as error:
                    raise OSError(f"cannot fetch {uri}: {error}") from error
            os.rename(f"{cache_path}.part", cache_path)
    return cache_path


def iter_line_batches(
    stream: BinaryIO, **constant_columns: str
) -> Iterator[pa.RecordBatch]:
    """Read a UTF-8 stream as batches of ``constant_columns``, ``line_no`` and ``line_text``.

    Memory use is bounded. Line endings and byte order marks are handled as in Spark's text reader.
    """
    reader = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace")
    first_line_no = 1
    while lines := reader.readlines(BATCH_CHARACTERS):
        columns = {
            name: pa.repeat(value, len(lines))
            for name, value in constant_columns.items()
        }
        columns["line_no"] = pa.array(
            range(first_line_no, first_line_no + len(lines)), pa.int64()
        )
        columns["line_text"] = pa.array(
            [line.removesuffix("\n") for line in lines], pa.string()
        )
        yield pa.record_batch(columns)
        first_line_no += len(lines)
