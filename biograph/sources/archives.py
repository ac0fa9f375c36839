"""Read the text members of zip and tar.gz archives into a DataFrame of lines.

Executors stream the members, so an archive is never extracted to disk or loaded into memory. Zip
members are read in parallel; a tar.gz archive is not splittable, so each one is read sequentially
by a single task.
"""

import gzip
import posixpath
import tarfile
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from biograph.session import get_shuffle_partitions
from biograph.sources.streams import (
    distribute_files,
    iter_line_batches,
    locate,
    iter_task_rows,
)
from biograph.storage.filesystem import Paths

ARCHIVE_SUFFIXES = (".zip", ".tar.gz", ".tgz")

_LINES_SCHEMA = "archive string, archive_type string, member string, line_no bigint, line_text string"
_WORK_UNIT_SCHEMA = pa.schema(
    [("path", pa.string()), ("entries", pa.list_(pa.int32()))]
)
_GZIP_MAGIC = b"\x1f\x8b"
_ZIP_BYTES_PER_TASK = 64 << 20
# Arrow raises ValueError when seeking to an invalid offset.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
)


def read_archives(spark: SparkSession, paths: Paths, members: str = "*") -> DataFrame:
    """Return one row per line of each member whose base name matches the glob pattern ``members``.

    The columns are ``archive``, ``archive_type`` (``zip`` or ``tar.gz``), ``member``, ``line_no``
    and ``line_text``. A corrupt archive fails the job with an error that includes its path.
    """
    work_units = distribute_files(spark, paths).mapInArrow(
        partial(_split_archives, members), "path string, entries array<int>"
    )
    repartitioned = work_units.repartition(
        get_shuffle_partitions(spark), "path", "entries"
    )
    return repartitioned.mapInArrow(partial(_read_members, members), _LINES_SCHEMA)


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    filesystem, fs_path = locate(path)
    try:
        with filesystem.open_input_file(fs_path) as stream:
            yield stream
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise OSError(f"damaged archive {path}: {error}") from error


def _split_archives(
    members: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one work unit per chunk of zip entries, or per tar.gz archive (null ``entries``)."""
    for row in iter_task_rows(batches):
        with _open_archive(row["path"]) as stream:
            is_tar = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            chunks = [None] if is_tar else list(_chunk_zip_entries(stream, members))
        yield pa.RecordBatch.from_pylist(
            [{**row, "entries": chunk} for chunk in chunks], _WORK_UNIT_SCHEMA
        )


def _chunk_zip_entries(stream: BinaryIO, members: str) -> Iterator[list[int]]:
    chunk, chunk_bytes = [], 0
    with zipfile.ZipFile(stream) as archive:
        for index, entry in enumerate(archive.infolist()):
            if not entry.is_dir() and _matches_member_pattern(entry.filename, members):
                chunk.append(index)
                chunk_bytes += entry.file_size
            if chunk_bytes >= _ZIP_BYTES_PER_TASK:
                yield chunk
                chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _read_members(
    members: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_task_rows(batches):
        with _open_archive(row["path"]) as stream:
            if row["entries"] is None:
                archive_type, member_streams = "tar.gz", _iter_tar_members(
                    stream, members
                )
            else:
                archive_type, member_streams = "zip", _iter_zip_members(
                    stream, row["entries"]
                )
            for name, member in member_streams:
                yield from iter_line_batches(
                    member, archive=row["path"], archive_type=archive_type, member=name
                )


def _iter_zip_members(
    stream: BinaryIO, indexes: list[int]
) -> Iterator[tuple[str, BinaryIO]]:
    with zipfile.ZipFile(stream) as archive:
        entries = archive.infolist()
        for index in indexes:
            with archive.open(entries[index]) as member:
                yield entries[index].filename, member


def _iter_tar_members(stream: BinaryIO, members: str) -> Iterator[tuple[str, BinaryIO]]:
    with gzip.open(stream) as decompressed, tarfile.open(
        fileobj=decompressed, mode="r:"
    ) as archive:
        for entry in archive:
            if entry.isfile() and _matches_member_pattern(entry.name, members):
                yield entry.name, archive.extractfile(entry)
        # tarfile treats a corrupt header as the end of the archive, and gzip only verifies its
        # checksum at EOF. Drain the stream to detect both; only zero padding should remain.
        while trailing_bytes := decompressed.read(1 << 20):
            if trailing_bytes.strip(b"\0"):
                raise tarfile.ReadError("data follows the last readable member")


def _matches_member_pattern(name: str, members: str) -> bool:
    return fnmatchcase(posixpath.basename(name), members)
