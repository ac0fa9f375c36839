"""Tests for the archive, SQLite and Parquet sources. All corrupt files are synthetic."""

import gzip
import io
import sqlite3
import zipfile
from contextlib import closing
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from biograph.errors import MissingInputError
from biograph.session import create_literal_df
from biograph.sources import streams
from biograph.sources.archives import read_archives
from biograph.sources.parquet import (
    build_filter_expression,
    read_parquet,
    write_parquet,
)
from biograph.sources.sqlite import SqliteDatabase
from tests.support.compare import assert_rows_equal, get_executed_plan, settings
from tests.support.feed_files import make_tar_bytes

LONG_NAME = "notes/" + "n" * 150 + ".txt"
MEMBERS = {
    "a.tsv": "head\n\né\u2028x\r\nlast".encode(),
    LONG_NAME: b"one\n",
    "empty.tsv": b"",
}


def make_zip_bytes(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.mkdir("notes")
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def create_database(path, script):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_reads_zip_and_tar_members(spark, tmp_path):
    (tmp_path / "first one.zip").write_bytes(make_zip_bytes(MEMBERS))
    (tmp_path / "second.tar.gz").write_bytes(gzip.compress(make_tar_bytes(MEMBERS)))
    lines = [
        ("a.tsv", *line) for line in enumerate(["head", "", "é\u2028x", "last"], 1)
    ]
    expected = [
        (archive_type, *line) for archive_type in ("zip", "tar.gz") for line in lines
    ]
    assert_rows_equal(
        read_archives(spark, str(tmp_path), "*.tsv").drop("archive"), expected
    )
    expected += [
        (archive_type, LONG_NAME, 1, "one") for archive_type in ("zip", "tar.gz")
    ]
    assert_rows_equal(read_archives(spark, str(tmp_path)).drop("archive"), expected)


def test_line_numbers_are_sequential_in_large_member(spark, tmp_path):
    text = "".join(f"{line_no:099}\n" for line_no in range(1, 100_001))
    (tmp_path / "large.zip").write_bytes(make_zip_bytes({"large": text}))
    lines_df = read_archives(spark, str(tmp_path))
    line_no_matches = F.col("line_text").cast("bigint") == F.col("line_no")
    assert_rows_equal(lines_df.groupBy(line_no_matches).count(), [(True, 100_000)])


CORRUPT_ARCHIVES = {
    "no archive": b"just text",
    "cut zip": make_zip_bytes(MEMBERS)[:-30],
    "changed zip": make_zip_bytes(MEMBERS).replace(b"head", b"HEAD"),
    "cut gzip": gzip.compress(make_tar_bytes(MEMBERS))[:-4],
    "cut tar": gzip.compress(make_tar_bytes(MEMBERS)[:1_030]),
    "broken tar header": gzip.compress(
        make_tar_bytes(MEMBERS).replace(b"a.tsv", b"b.tsv")
    ),
}


@pytest.mark.parametrize("damage", CORRUPT_ARCHIVES)
def test_corrupt_archive_raises(spark, tmp_path, damage):
    (tmp_path / "bad").write_bytes(CORRUPT_ARCHIVES[damage])
    with pytest.raises(PythonException, match="damaged archive .*/bad"):
        read_archives(spark, str(tmp_path)).collect()


def test_missing_archive_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="none.zip"):
        read_archives(spark, str(tmp_path / "none.zip"))


def test_sqlite_discovers_tables_and_infers_schema_from_values(spark, tmp_path):
    path = tmp_path / "odd name#1.db"
    create_database(
        path,
        """
        CREATE TABLE "the ""cells`" (id INTEGER PRIMARY KEY AUTOINCREMENT, mixed INT, "a.b", raw);
        INSERT INTO "the ""cells`" VALUES
            (-9000000000000000000, 7, 1, x'00ff'), (1, NULL, NULL, NULL), (5, 'NA', 2.5, NULL);
        CREATE TABLE vacant (n BIGINT, x DOUBLE, t VARCHAR(9));
        CREATE TABLE keyed (a TEXT, b INT, PRIMARY KEY (b, a)) WITHOUT ROWID;
        INSERT INTO keyed VALUES ('é' || char(9, 10), 1), ('', 1), ('it''s', 1), ('', 2);
        CREATE TABLE shadowed (rowid TEXT);
        INSERT INTO shadowed VALUES ('same'), ('same'), ('same');
        CREATE VIEW no_table AS SELECT 1;
        """,
    )
    original_bytes = path.read_bytes()
    database = SqliteDatabase(spark, str(path), rows_per_range=2)
    assert database.table_names() == ["keyed", "shadowed", 'the "cells`', "vacant"]
    expected = [
        (-9 * 10**18, "7", 1.0, b"\x00\xff"),
        (1, None, None, None),
        (5, "NA", 2.5, None),
    ]
    assert_rows_equal(database.table('the "cells`'), expected)
    assert_rows_equal(
        database.table("keyed"), [("é\t\n", 1), ("", 1), ("it's", 1), ("", 2)]
    )
    assert_rows_equal(database.table("shadowed"), [("same",)] * 3)
    assert database.table("vacant").dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("t", "string"),
    ]
    assert database.table("vacant").isEmpty()
    assert path.read_bytes() == original_bytes
    assert list(tmp_path.iterdir()) == [path]
    with pytest.raises(MissingInputError, match="keyed, shadowed"):
        database.table("no_table")


def test_remote_database_is_downloaded_once_for_all_ranges(
    spark, tmp_path, monkeypatch
):
    values = ", ".join(f"({row_id})" for row_id in range(100))
    create_database(
        tmp_path / "far.db",
        f"CREATE TABLE far (id INT); INSERT INTO far VALUES {values};",
    )
    # Any filesystem other than LocalFileSystem is treated as remote.
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        streams, "locate", lambda uri: (remote_fs, uri.rpartition("/")[2])
    )
    cache_dir = Path(SparkFiles.getRootDirectory())
    existing_locks = set(cache_dir.glob("*.lock"))
    df = SqliteDatabase(spark, str(tmp_path), rows_per_range=7).table("far")
    (cached_file,) = (
        lock.with_suffix("") for lock in set(cache_dir.glob("*.lock")) - existing_locks
    )
    initial_mtime = cached_file.stat().st_mtime_ns
    assert_rows_equal(df, list(zip(range(100))))
    assert cached_file.stat().st_mtime_ns == initial_mtime


def test_truncated_gzipped_database_raises(spark, tmp_path):
    create_database(tmp_path / "whole.db", "CREATE TABLE t (id INT);")
    (tmp_path / "cut.db.gz").write_bytes(
        gzip.compress((tmp_path / "whole.db").read_bytes())[:-20]
    )
    with pytest.raises(PythonException, match="cannot fetch .*cut.db.gz"):
        SqliteDatabase(spark, str(tmp_path / "cut.db.gz"))


def test_sqlite_partitions_are_balanced_with_sparse_keys_and_multiple_files(
    spark, tmp_path
):
    keys = [*range(500), *(2**power for power in range(20, 60))]
    for sign in (1, -1):
        values = ", ".join(f"({sign * key})" for key in keys)
        script = (
            f"CREATE TABLE t (id INTEGER PRIMARY KEY); INSERT INTO t VALUES {values};"
        )
        create_database(tmp_path / f"share{sign}.db", script)
    df = SqliteDatabase(spark, str(tmp_path), rows_per_range=50).table("t")
    assert_rows_equal(df, [(sign * key,) for key in keys for sign in (1, -1)])
    partition_sizes_df = df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 200


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ([("n", ">=", 2), ("n", "<", 3)], "bb"),
        ([[("n", "=", 1)], [("n", "<=", 1)], [("word", "==", "z")]], "az"),
        ([("n", "in", {1, 3})], "ac"),
        ([("n", "not in", [])], "abbc"),
        ([("n", "!=", 2), ("n", ">", 1)], "c"),
    ],
)
def test_parquet_filters(spark, tmp_path, filters, expected):
    data = [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("z", None)]
    write_parquet(create_literal_df(spark, data, "word string, n int"), str(tmp_path))
    assert_rows_equal(
        read_parquet(spark, str(tmp_path), ["word"], filters), [(c,) for c in expected]
    )


@pytest.mark.parametrize("filters", [[], [[]], [("n", "like", 1)]])
def test_rejects_malformed_filters(spark, filters):
    with pytest.raises(ValueError):
        build_filter_expression(filters)


def test_predicate_pushdown_and_column_pruning(spark, example_root):
    filters = [[("curated", ">", 5)], [("experiments", "in", [1, 2])]]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        links_df = read_parquet(
            spark, f"{example_root}/string_links.parquet", ["protein1"], filters
        )
        plan = get_executed_plan(links_df)
    assert "PushedFilters: [Or(GreaterThan(curated,5),In(experiments, [1,2]))]" in plan
    assert (
        "ReadSchema: struct<protein1:string,experiments:bigint,curated:bigint>" in plan
    )


def test_row_group_size_is_capped(spark, tmp_path):
    write_parquet(spark.range(2_100_000, numPartitions=1), str(tmp_path))
    (part_file,) = tmp_path.glob("part-*")
    metadata = pq.read_metadata(part_file)
    sizes = [
        metadata.row_group(index).num_rows for index in range(metadata.num_row_groups)
    ]
    assert sizes == [1_000_000, 1_000_000, 100_000]
