"""Read feeds from an input directory containing either raw downloads or Parquet tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.errors import MissingColumnError, MissingInputError
from biograph.feeds import catalog
from biograph.feeds.catalog import FEEDS
from biograph.operators.ranking import add_running_total
from biograph.operators.unions import union_all
from biograph.session import OnceCache, apply_defaults
from biograph.sources.archives import ARCHIVE_SUFFIXES, read_archives
from biograph.sources.lines import broadcast_join_by_file, read_lines, materialize_lines
from biograph.sources.records import ParsedLines, parse_lines
from biograph.sources.sqlite import SqliteDatabase
from biograph.storage import filesystem
from biograph.storage.scratch import materialize


class FeedReader(ABC):
    """Base reader for the feeds in an input directory. Each is opened lazily and memoized."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = root.rstrip("/")
        self._once = OnceCache()

    def records(self, feed: str) -> DataFrame:
        """Return the well-formed rows of a feed, using the catalog's column names."""
        return self._once(f"records of {feed}", lambda: self._read_records(feed))

    def fingerprint(self, feed: str) -> str:
        """Return a digest of a feed's or the database's files, computed on first use."""
        paths = [f"{self.root}/{pattern}" for pattern in self._patterns(feed)]
        return self._once(
            f"state of {paths}", lambda: filesystem.fingerprint(self.spark, paths)
        )

    @abstractmethod
    def lines(self, feed: str) -> DataFrame:
        """Return all lines of a feed's files, with line numbers."""

    @abstractmethod
    def parsed(self, feed: str) -> ParsedLines | None:
        """Return a feed's lines parsed with its layout, or ``None`` if it is a typed table."""

    @abstractmethod
    def database_tables(self) -> list[str]:
        """Return the table names of the DisGeNET database."""

    @abstractmethod
    def database_table(self, name: str) -> DataFrame:
        """Return a DisGeNET table without cleaning it."""

    @abstractmethod
    def _read_records(self, feed: str) -> DataFrame:
        """Read a feed for `records`."""

    @abstractmethod
    def _patterns(self, feed: str) -> list[str]:
        """Return root-relative glob patterns for a feed or the database, in priority order."""

    def _existing(self, *patterns: str) -> str:
        for path in (f"{self.root}/{pattern}" for pattern in patterns):
            if filesystem.exists(self.spark, path):
                return path
        raise MissingInputError(f"no input found at {self.root}/{patterns[0]}")


class RawFeedReader(FeedReader):
    """Reader for raw downloads: text files, gzip files, archives and a SQLite database.

    ``files`` overrides the catalog's glob pattern per feed. If a pattern matches nothing, the
    reader falls back to the uncompressed, gzipped and zipped variants of the same name.
    """

    def __init__(
        self, spark: SparkSession, root: str, files: Mapping[str, str] | None = None
    ):
        super().__init__(spark, root)
        self._files = {name: feed.files for name, feed in FEEDS.items()}
        self._files[catalog.DATABASE_FEED] = catalog.DATABASE_GLOB
        for name, pattern in (files or {}).items():
            if name not in self._files:
                choices = ", ".join(self._files)
                raise MissingInputError(
                    f"unknown feed {name!r}; choose from: {choices}"
                )
            self._files[name] = pattern

    def lines(self, feed: str) -> DataFrame:
        return self._once(f"lines of {feed}", lambda: self._read_lines(feed))

    def parsed(self, feed: str) -> ParsedLines:
        return self._once(
            feed, lambda: parse_lines(self.lines(feed), FEEDS[feed].layout)
        )

    def database_tables(self) -> list[str]:
        return list(self._published_names())

    def database_table(self, name: str) -> DataFrame:
        table = self._database().table(self._published_names().get(name, name))
        in_catalog = name in catalog.DATABASE_TABLES.values()
        return (
            table.withColumnsRenamed(catalog.DATABASE_COLUMNS) if in_catalog else table
        )

    def _read_records(self, feed: str) -> DataFrame:
        records = self.parsed(feed).records()
        if FEEDS[feed].ordered:
            return _renumber_lines_across_files(records, self.lines(feed))
        return (
            records if FEEDS[feed].line_table else records.drop("file_name", "line_no")
        )

    def _patterns(self, feed: str) -> list[str]:
        uncompressed = re.sub(r"(\.tar)?\.gz$", "", self._files[feed])
        stem = re.sub(r"\.(txt|tsv)$", "", uncompressed)
        zip_patterns = (
            []
            if feed == catalog.DATABASE_FEED
            else [f"{uncompressed}.zip", f"{stem}.zip"]
        )
        return list(
            dict.fromkeys(
                [self._files[feed], uncompressed, f"{uncompressed}.gz", *zip_patterns]
            )
        )

    def _read_lines(self, feed: str) -> DataFrame:
        pattern = self._existing(*self._patterns(feed))
        files = filesystem.list_files(self.spark, pattern)
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
        archives = [file for file in escaped_paths if file.endswith(ARCHIVE_SUFFIXES)]
        if not archives:
            return read_lines(self.spark, pattern)
        member_glob = FEEDS[feed].members
        member_lines = read_archives(self.spark, archives, member_glob)
        file_name = F.concat_ws("!", "archive", "member").alias("file_name")
        parts = [
            materialize_lines(member_lines.select(file_name, "line_no", "line_text"))
        ]
        if parts[0].isEmpty():
            raise MissingInputError(
                f"{pattern} has no lines in any member named {member_glob}"
            )
        if non_archives := [
            file for file in escaped_paths if not file.endswith(ARCHIVE_SUFFIXES)
        ]:
            parts.append(read_lines(self.spark, non_archives))
        return union_all(parts)

    def _database(self) -> SqliteDatabase:
        path = self._existing(*self._patterns(catalog.DATABASE_FEED))
        return self._once(
            catalog.DATABASE_FEED, lambda: SqliteDatabase(self.spark, path)
        )

    def _published_names(self) -> dict[str, str]:
        names = self._database().table_names()
        return {catalog.DATABASE_TABLES.get(name, name): name for name in names}


class ParquetFeedReader(FeedReader):
    """Reader for ``<table>.parquet``: typed tables for tabular feeds, raw lines for the rest."""

    def table(self, name: str) -> DataFrame:
        """Return a Parquet table without transforming it."""
        return self._once(
            name, lambda: self.spark.read.parquet(self._existing(f"{name}.parquet"))
        )

    def lines(self, feed: str) -> DataFrame:
        return filter_feed_lines(self.table(FEEDS[feed].line_table), feed)

    def parsed(self, feed: str) -> ParsedLines | None:
        if FEEDS[feed].line_table is None:
            return None
        return ParsedLines(self.lines(feed), FEEDS[feed].layout)

    def database_tables(self) -> list[str]:
        return list(catalog.DATABASE_TABLES.values())

    def database_table(self, name: str) -> DataFrame:
        return self.table(name)

    def _patterns(self, feed: str) -> list[str]:
        if feed == catalog.DATABASE_FEED:
            return [f"{table}.parquet" for table in self.database_tables()]
        return [f"{FEEDS[feed].line_table or feed}.parquet"]

    def _read_records(self, feed: str) -> DataFrame:
        if FEEDS[feed].line_table:
            return self.parsed(feed).records()
        table = self.table(feed)
        required_columns = [
            field.name for field in FEEDS[feed].layout.fields if field.required
        ]
        missing_columns = [
            name for name in required_columns if name not in table.columns
        ]
        if missing_columns:
            raise MissingColumnError(
                f"{self.root}/{feed}.parquet lacks: {', '.join(missing_columns)}"
            )
        return table


def open_feeds(
    spark: SparkSession, root: str, files: Mapping[str, str] | None = None
) -> FeedReader:
    """Return a Parquet reader if ``root`` has ``*.parquet`` tables, otherwise a raw reader.

    Any override in ``files`` forces the raw reader.
    """
    if not files and filesystem.exists(spark, f"{root}/*.parquet"):
        return ParquetFeedReader(spark, root)
    return RawFeedReader(spark, root, files)


def filter_feed_lines(line_table: DataFrame, feed: str) -> DataFrame:
    """Select one feed's lines from a table or stream that contains multiple feeds."""
    return line_table.filter(F.col("feed") == feed).select(
        "file_name", "line_no", "line_text"
    )


def _renumber_lines_across_files(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Offset ``line_no`` so that numbering continues across files, ordered by file name."""
    line_counts = lines.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    end_offsets = add_running_total(
        line_counts, [], ["file_name"], F.col("lines"), "end"
    )
    start_offsets = materialize(
        end_offsets.select("file_name", (F.col("end") - F.col("lines")).alias("start"))
    )
    joined = broadcast_join_by_file(records, start_offsets)
    return joined.withColumn("line_no", F.col("start") + F.col("line_no")).drop(
        *start_offsets.columns
    )
