"""Parse numbered lines into typed records and separate out malformed lines."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.errors import MissingColumnError
from biograph.functions.text import unquote
from biograph.sources.layout import Field, Layout
from biograph.sources.lines import broadcast_join_by_file, read_lines
from biograph.storage.filesystem import Paths
from biograph.storage.scratch import materialize

# Possible values of a line's status column.
HEAD = "head"
BLANK = "blank"
COMPLETE = "complete"
PADDED = "padded"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"


class ParsedLines:
    """Numbered lines parsed by position, in the layout's field order.

    Parsing requires no shuffle and supports streaming DataFrames.
    """

    def __init__(self, lines: DataFrame, layout: Layout):
        self.lines = lines
        self.layout = layout

    def classified(self) -> DataFrame:
        """Return every line with its ``status`` constant, without parsing field values."""
        status = self._status(self.layout.width(F.col("line_text"))).alias("status")
        return self.lines.select("file_name", "line_no", status, "line_text")

    def records(self) -> DataFrame:
        """Return valid data lines as ``file_name``, ``line_no`` and the layout's fields."""
        valid_df = self._with_status().filter(F.col("status").isin(COMPLETE, PADDED))
        return valid_df.select("file_name", "line_no", *self._values(F.col("fields")))

    def flagged(self) -> DataFrame:
        """Return every data line with its ``status``; malformed lines have all-null fields."""
        status = F.col("status")
        fields = F.when(status.isin(COMPLETE, PADDED), F.col("fields"))
        data_lines = self._with_status().filter(~status.isin(HEAD, BLANK))
        return data_lines.select("file_name", "line_no", *self._values(fields), status)

    def rejects(self) -> DataFrame:
        """Return malformed lines as ``file_name``, ``line_no``, ``reason`` and ``line_text``."""
        malformed_df = self.classified().filter(
            F.col("status").isin(TOO_FEW_FIELDS, TOO_MANY_FIELDS)
        )
        return malformed_df.withColumnRenamed("status", "reason")

    def _status(self, field_count: Column) -> Column:
        expected_count = self._expected_width()
        return (
            F.when(F.col("line_no") < self.layout.first_data_line, HEAD)
            .when(F.col("line_text") == "", BLANK)
            .when(field_count == expected_count, COMPLETE)
            .when(field_count > expected_count, TOO_MANY_FIELDS)
            .otherwise(PADDED if self.layout.lenient else TOO_FEW_FIELDS)
        )

    def _with_status(self) -> DataFrame:
        status = self._status(F.size("fields"))
        # The generator blocks predicate pushdown, so a line is split once, not once per filter.
        fields = F.explode(F.array(self.layout.split(F.col("line_text"))))
        return self.lines.withColumn("fields", fields).withColumn("status", status)

    def _values(self, fields: Column) -> list[Column]:
        positions = map(self._position, range(len(self.layout.fields)))
        return self.layout.values([F.get(fields, position) for position in positions])

    def _expected_width(self) -> Column:
        return F.lit(len(self.layout.fields))

    def _position(self, index: int) -> Column:
        return F.lit(index)


class HeaderParsedLines(ParsedLines):
    """Numbered lines whose fields are resolved by name from each file's header.

    Files may contain extra columns, in any order. If a file lacks a required column, its lines can
    still be classified, but parsing their fields raises ``MissingColumnError``.
    """

    def __init__(self, lines: DataFrame, layout: Layout):
        self._headers = materialize(match_headers(lines, layout))
        super().__init__(
            broadcast_join_by_file(lines, self._headers.drop("missing"), how="left"),
            layout,
        )

    def _values(self, fields: Column) -> list[Column]:
        invalid_header = (
            self._headers.filter(F.size("missing") > 0).orderBy("file_name").first()
        )
        if invalid_header is not None:
            raise MissingColumnError(
                f"the header of {invalid_header.file_name} lacks: {', '.join(invalid_header.missing)}"
            )
        return super()._values(fields)

    def _expected_width(self) -> Column:
        return F.col("width")

    def _position(self, index: int) -> Column:
        return F.col("positions")[index]


def parse_lines(lines: DataFrame, layout: Layout) -> ParsedLines:
    """Parse lines by header name if the layout has a header, and by position otherwise."""
    return (
        HeaderParsedLines(lines, layout)
        if layout.header
        else ParsedLines(lines, layout)
    )


def match_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return each file's header ``width``, field ``positions`` and ``missing`` required columns."""
    positions, missing = [], []
    for index, field in enumerate(layout.fields):
        header_index = (
            F.nullif(F.array_position("titles", field.header_name), F.lit(0)).cast(
                "int"
            )
            - 1
        )
        position = F.lit(index) if field.positional else header_index
        positions.append(position)
        missing.append(
            F.when(position.isNull() & F.lit(field.required), field.header_name)
        )
    return _parse_header_names(lines, layout).select(
        "file_name",
        F.size("titles").alias("width"),
        F.array(*positions).alias("positions"),
        F.array_compact(F.array(*missing)).alias("missing"),
    )


def read_ragged(
    spark: SparkSession,
    paths: Paths,
    *,
    delimiter: str = "\t",
    column_names: Sequence[str] | None = None,
    skip_rows: int = 0,
    codec: str | None = None,
) -> DataFrame:
    """Read ragged delimited files as string columns, one row per non-empty data line.

    Column names come from ``column_names``, defaulting to the header of the first file. Short
    lines are padded with nulls, and common missing-value tokens become null. A line with too many
    fields has all-null values and is flagged in ``too_long``.
    """
    lines = read_lines(spark, paths, codec)
    layout = Layout((), delimiter, skip_rows, header=column_names is None, lenient=True)
    if column_names is None:
        first_header = _parse_header_names(lines, layout).orderBy("file_name").first()
        if first_header is None:
            raise MissingColumnError(f"no header found in {paths}")
        column_names = first_header.titles
    # Use numbered field names to avoid collisions between source and metadata columns.
    fields = tuple(
        Field(f"field_{index}", name) for index, name in enumerate(column_names)
    )
    flagged_df = parse_lines(lines, replace(layout, fields=fields)).flagged()
    return flagged_df.withColumn("status", F.col("status") == TOO_MANY_FIELDS).toDF(
        "file_name", "line_no", *column_names, "too_long"
    )


def _parse_header_names(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the column names in each file's header, stripping any leading ``#``."""
    header_text = F.regexp_replace("line_text", r"\A# ?", "")
    headers = lines.filter(F.col("line_no") == layout.header_line)
    return headers.select(
        "file_name", F.transform(layout.split(header_text), unquote).alias("titles")
    )
