"""Test reading and writing text files on disk. The malformed lines are synthetic."""

import bz2
import csv
import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from biograph.errors import MissingColumnError
from biograph.session import create_literal_df
from biograph.sources.delimited import read_delimited, read_export, write_delimited
from biograph.sources.layout import MISSING_TOKENS, Field, Layout
from biograph.sources.lines import read_after_preamble, read_lines
from biograph.sources.records import parse_lines, read_ragged
from tests.support.compare import assert_rows_equal, collect_rows, settings
from tests.support.feed_files import write_file

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)
EDGE_CASE_STRINGS = [
    "a,b c\td",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    " outer ",
    "NA",
    "é😀",
    "#x",
    "x" * 50_000,
]


@pytest.mark.parametrize("delimiter", [",", "\t", " "])
def test_parses_quoted_fields_and_infers_schema(spark, tmp_path, delimiter):
    data = [
        (word, number, number / 2) for number, word in enumerate(EDGE_CASE_STRINGS)
    ] + [("", None, 1.0)]
    with open(tmp_path / "data.txt", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=delimiter).writerows(
            [("#the.word (x)", "n", "half"), *data]
        )
    df = read_delimited(spark, str(tmp_path), delimiter=delimiter)
    assert df.dtypes == [
        ("#the.word (x)", "string"),
        ("n", "bigint"),
        ("half", "double"),
    ]
    assert_rows_equal(df, data)


def test_unions_plain_and_gzipped_headerless_files(spark, tmp_path):
    paths = [
        write_file(tmp_path / name, "a,1\na,1\n") for name in ("one.csv", "two.csv.gz")
    ]
    df = read_delimited(spark, paths, column_names=["word", "n"])
    assert df.columns == ["word", "n"]
    assert_rows_equal(df, [("a", 1)] * 4)


@pytest.mark.parametrize(
    ("codec", "compress"), [("gzip", gzip.compress), ("bz2", bz2.compress)]
)
def test_explicit_codec_overrides_file_extension(spark, tmp_path, codec, compress):
    for number in range(12):
        (tmp_path / f"file {number}.dat").write_bytes(
            compress(f"n\n{number}\n-1\n".encode())
        )
    expected = [(number,) for number in range(12)] + [(-1,)] * 12
    assert_rows_equal(read_delimited(spark, str(tmp_path), codec=codec), expected)
    body_df = read_after_preamble(spark, str(tmp_path), 2, codec=codec)
    assert_rows_equal(body_df.drop("file_name"), [(3, "-1")] * 12)


@pytest.mark.parametrize("line", ["short", "far,too,long"])
def test_wrong_field_count_fails_even_with_column_pruning(spark, tmp_path, line):
    path = write_file(tmp_path / "data.csv", f"a,b\nx,y\n{line}\n")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match=line):
        read_delimited(spark, path).select("a").collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = ["" if number % 7 == 0 else f"line {number}" for number in range(1, 3_001)]
    write_file(tmp_path / "unix.txt", "\n".join(lines))
    write_file(tmp_path / "windows.txt", "\r\n".join(lines) + "\r\n")
    write_file(tmp_path / "packed.txt.gz", "\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_lines(spark, str(tmp_path))
        body_df = read_after_preamble(
            spark, str(tmp_path), 1_000, header=True, skip_after_header=2
        )
    assert_rows_equal(lines_df.drop("file_name"), list(enumerate(lines, 1)) * 3)
    assert_rows_equal(
        body_df.select("line_text"), [(line,) for line in lines[1_003:] if line] * 3
    )


def test_file_shorter_than_preamble_yields_no_rows(spark, tmp_path):
    write_file(tmp_path / "cut.txt", "a\tb\n")
    write_file(tmp_path / "whole.txt", "a\tb\n\n\t\t\n")
    assert_rows_equal(
        read_after_preamble(spark, str(tmp_path), 2).drop("file_name"), [(3, "\t\t")]
    )


def test_ragged_lines_are_padded_nullified_or_flagged(spark, tmp_path):
    lines = ["status\tb.c", "x", "x\ty\tz", "", '"q ""r"""\t NA']
    lines += [f"t\t{token}" for token in MISSING_TOKENS]
    df = read_ragged(spark, write_file(tmp_path / "data.tsv", "\n".join(lines)))
    assert df.columns == ["file_name", "line_no", "status", "b.c", "too_long"]
    expected = [("x", None, False), (None, None, True), ('q "r"', " NA", False)]
    expected += [("t", None, False)] * len(MISSING_TOKENS)
    assert_rows_equal(df.drop("file_name", "line_no"), expected)


def test_read_ragged_accepts_explicit_column_names(spark, tmp_path):
    path = write_file(tmp_path / "data.csv", "note\nx\n")
    df = read_ragged(spark, path, delimiter=",", column_names=["a", "b"], skip_rows=1)
    assert_rows_equal(df.drop("file_name"), [(2, "x", None, False)])


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_file(tmp_path / "a.tsv", '#Id\tName\n1\t"x\ty"\n2\n')
    write_file(tmp_path / "b.tsv", "Name\tExtra\tNote\tId\nz\te\tn\tthree\n")
    fields = (
        Field("id", "Id", "bigint"),
        Field("name", "Name"),
        Field("Note", required=False),
    )
    layout = Layout(fields, header=True, quotes_shield=True)
    parsed = parse_lines(read_lines(spark, str(tmp_path)), layout)
    assert_rows_equal(
        parsed.records().drop("file_name"), [(2, 1, "x\ty", None), (2, None, "z", "n")]
    )
    ((file_name, *rest),) = collect_rows(parsed.rejects())
    assert (file_name[-5:], *rest) == ("a.tsv", 3, "too_few_fields", "2")


def test_missing_column_error_includes_file_and_column_name(spark, tmp_path):
    lines_df = read_lines(spark, write_file(tmp_path / "a.tsv", "Id\tname\n1\tx\n"))
    parsed = parse_lines(lines_df, Layout((Field("Id"), Field("Name")), header=True))
    with pytest.raises(MissingColumnError, match="a.tsv lacks: Name"):
        parsed.records()


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    words = [*EDGE_CASE_STRINGS, "two\nlines", "dos\r\nlines", "old\rmac", "\n", "\t"]
    data = [(number, word, 0.1 * number) for number, word in enumerate(words)] + [
        (-1, None, None)
    ]
    df = create_literal_df(
        spark, [*data, (-2, "", 5e-324)], "n bigint, word string, score double"
    )
    path = str(tmp_path / "export")
    write_delimited(df, path)
    write_delimited(df, path)
    assert_rows_equal(read_export(spark, path, df.schema), [*data, (-2, None, 5e-324)])
    csv_reader_words = []
    for part_file in (tmp_path / "export").glob("part-*.tsv"):
        with open(part_file, newline="", encoding="utf-8") as file:
            csv_reader_words += [
                row["word"] for row in csv.DictReader(file, delimiter="\t")
            ]
    assert sorted(csv_reader_words) == sorted([*words, "", ""])
