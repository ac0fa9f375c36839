"""Schema and parsing options for delimited text formats."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from biograph.functions.numbers import to_integer, to_number
from biograph.functions.text import split_literal, unquote

# Missing-value markers that lenient layouts parse as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_TYPE_CONVERTERS = {
    "string": lambda text: text,
    "bigint": to_integer,
    "double": to_number,
    "date": lambda text: F.coalesce(
        F.try_to_date(text, "yyyyMMdd"), text.try_cast("date")
    ),
    "timestamp_ntz": lambda text: text.try_cast("timestamp_ntz"),
}


@dataclass(frozen=True)
class Field:
    """A column definition in a layout.

    ``title`` is the header name, if it differs from ``name``. A field that is not ``required`` is
    null for files that lack it. A ``positional`` field is resolved by its position in the layout,
    regardless of its header name.
    """

    name: str
    title: str | None = None
    type: str = "string"
    required: bool = True
    positional: bool = False

    @property
    def header_name(self) -> str:
        """The name of this field in the file header."""
        return self.title or self.name

    def convert(self, text: Column) -> Column:
        """Cast a string column to this field's type; invalid values become null."""
        return _TYPE_CONVERTERS[self.type](text).alias(self.name)


@dataclass(frozen=True)
class Layout:
    """A file format specification: where the data starts and how lines are split into fields.

    A strict layout requires every field on every line and keeps empty fields as empty strings. A
    ``lenient`` one pads short lines with nulls and parses `MISSING_TOKENS` as null. Enclosing
    quotes are always stripped, but they escape delimiters only if ``quotes_shield`` is set.
    """

    fields: tuple[Field, ...]
    delimiter: str = "\t"
    skip_rows: int = 0
    header: bool = False
    skip_after_header: int = 0
    lenient: bool = False
    quotes_shield: bool = False

    @property
    def header_line(self) -> int:
        """The 1-based line number of the header, if the layout has one."""
        return self.skip_rows + 1

    @property
    def first_data_line(self) -> int:
        """The 1-based line number at which the data starts."""
        return self.skip_rows + self.header + self.skip_after_header + 1

    def split(self, line: Column) -> Column:
        """Split a line into an array of raw fields, keeping any enclosing quotes."""
        simple_split = split_literal(line, self.delimiter)
        if not self.quotes_shield:
            return simple_split
        delimiter = re.escape(self.delimiter)
        field_pattern = f'("(?:[^"]++|"")*+"|[^{delimiter}]*+){delimiter}'
        quote_aware_split = F.regexp_extract_all(
            F.concat(line, F.lit(self.delimiter)), F.lit(field_pattern)
        )
        return F.when(line.contains('"'), quote_aware_split).otherwise(simple_split)

    def width(self, line: Column) -> Column:
        """Count the fields `split` returns, only splitting lines that may quote a delimiter."""
        without_delimiters = F.replace(line, F.lit(self.delimiter))
        delimiter_bytes = F.octet_length(line) - F.octet_length(without_delimiters)
        field_count = (delimiter_bytes / len(self.delimiter.encode())).cast("int") + 1
        if not self.quotes_shield:
            return field_count
        return F.when(line.contains('"'), F.size(self.split(line))).otherwise(
            field_count
        )

    def values(self, raw_fields: Sequence[Column]) -> list[Column]:
        """Parse raw fields, given in layout order, into typed, named columns."""
        texts = [unquote(raw_field) for raw_field in raw_fields]
        if self.lenient:
            missing_tokens = F.lit(list(MISSING_TOKENS))
            texts = [
                F.when(~F.array_contains(missing_tokens, text), text) for text in texts
            ]
        return [
            field.convert(text) for field, text in zip(self.fields, texts, strict=True)
        ]


def make_string_fields(*names: str) -> tuple[Field, ...]:
    """Create required string fields whose names match those in the file."""
    return tuple(Field(name) for name in names)
