"""File system utilities for any URI supported by the cluster's Hadoop configuration."""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from biograph.errors import MissingInputError, UnsafeOutputError

Paths = str | Sequence[str]

SUPERSEDED_MARKER = "_superseded"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_path_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def safe_join_path(folder: str, name: str) -> str:
    """Join ``name`` to ``folder``, validating it so data values cannot cause path traversal."""
    if not re.fullmatch(r"\w[\w .+-]*", name):
        raise UnsafeOutputError(f"{name!r} cannot be used as the name of a folder")
    return f"{folder}/{name}"


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the files and directories that match a glob pattern."""
    return sorted(
        status.getPath().getName() for status in _glob_statuses(spark, pattern)
    )


def list_files(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the sorted URIs of non-hidden files matching paths, directories or glob patterns."""
    uris = set()
    for pattern in to_path_list(paths):
        if not exists(spark, pattern):
            raise MissingInputError(f"nothing matches {pattern}")
        uris |= {
            status.getPath().toString() for status in _files(spark, pattern, False)
        }
    return sorted(uris)


def fingerprint(spark: SparkSession, paths: Paths) -> str:
    """Hash the URIs, sizes and modification times of the matching files without reading them."""
    files = (
        status
        for pattern in to_path_list(paths)
        for status in _files(spark, pattern, True)
    )
    listing = sorted(
        (f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files
    )
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def count_part_files(spark: SparkSession, folder: str) -> int:
    """Count the Spark part files in a directory."""
    return len(_glob_statuses(spark, f"{folder}/part-*"))


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``UnsafeOutputError`` if the path holds anything other than previous Spark output."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return
    visible_count = len(_glob_statuses(spark, f"{folder}/[!_.]*"))
    if filesystem.getFileStatus(
        hadoop_path
    ).isFile() or visible_count > count_part_files(spark, folder):
        raise UnsafeOutputError(f"{folder} holds something other than an earlier table")


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block succeeds.

    Existing output is left untouched until then. It is never deleted: it is archived in the hidden
    `SUPERSEDED_MARKER` directory next to the new output.
    """
    require_replaceable(spark, folder)
    filesystem, target = resolve_hadoop_path(spark, folder)
    target = filesystem.makeQualified(target)
    parent = target.getParent().toString()
    version = f"{target.getName()}-{uuid.uuid4().hex}"
    _, staging_path = resolve_hadoop_path(spark, f"{parent}/_unfinished-{version}")
    _, archive_path = resolve_hadoop_path(
        spark, f"{parent}/{SUPERSEDED_MARKER}/{version}"
    )
    try:
        yield staging_path.toString()
        if filesystem.exists(target):
            filesystem.mkdirs(archive_path.getParent())
            if not filesystem.rename(target, archive_path):
                raise OSError(f"cannot set the earlier {folder} aside")
        if not filesystem.rename(staging_path, target):
            filesystem.rename(archive_path, target)
            raise OSError(f"cannot put the new {folder} in place")
    finally:
        filesystem.delete(staging_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file; return ``None`` if it is missing or corrupted by a partial write."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise
    finally:
        stream.close()


def _files(spark: SparkSession, pattern: str, recursive: bool) -> Iterator[JavaObject]:
    filesystem, _ = resolve_hadoop_path(spark, pattern)
    pending = list(_glob_statuses(spark, pattern))
    while pending:
        for status in filesystem.listStatus(pending.pop().getPath()):
            if status.getPath().getName().startswith((".", "_")):
                continue
            if status.isFile():
                yield status
            elif recursive:
                pending.append(status)


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []
