"""String column helpers. Separators are treated as literals, not regular expressions."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_SPACE_PATTERN = r"(?U)\A\s++"
# The lookbehind keeps matching linear-time on long runs of interior whitespace.
_TRAILING_SPACE_PATTERN = r"(?U)(?<!\s)\s++\z"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def replace_literal(text: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of ``old``."""
    return F.replace(text, F.lit(old), F.lit(new))


def split_literal(text: Column | str, separator: str) -> Column:
    """Split on every ``separator``, keeping empty elements."""
    return F.split(text, re.escape(separator))


def split_delimited_list(text: Column | str, separator: str) -> Column:
    """Split a delimited list into an array, returning an empty array for null."""
    return F.coalesce(split_literal(text, separator), F.array().cast("array<string>"))


def concat_or_null(left: Column | str, right: Column | str, separator: str) -> Column:
    """Concatenate two strings with ``separator``; unlike ``concat_ws``, null if either is null."""
    return F.concat(left, F.lit(separator), right)


def trim_left(text: Column | str) -> Column:
    """Remove leading Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _LEADING_SPACE_PATTERN, "")


def trim_right(text: Column | str) -> Column:
    """Remove trailing Unicode whitespace."""
    return F.regexp_replace(text, _TRAILING_SPACE_PATTERN, "")


def trim_both(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return trim_left(trim_right(text))


def starts_with_ignore_case(text: Column | str, prefix: str) -> Column:
    """Check whether the text starts with ``prefix``, ignoring the case of ASCII letters."""
    return F.regexp_like(text, F.lit(rf"(?i)\A{re.escape(prefix)}"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, since Greek letters in gene names are case-sensitive."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def name_key(name: Column | str) -> Column:
    """Lowercase a name and collapse its punctuation to single spaces; null if left empty."""
    return null_if_empty(
        F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing double quotes and unescape the doubled quotes inside it."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, replace_literal(content, '""', '"')).otherwise(field)
