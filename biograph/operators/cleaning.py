"""Replace a feed's placeholder values with nulls across all string columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from biograph.functions.text import named


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nullify_sentinel(df: DataFrame, *sentinels: str) -> DataFrame:
    """Replace string values that exactly match one of the ``sentinels`` with null."""
    return _nullify(df, lambda col: col.isin(*sentinels))


def nullify_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Replace string values that contain a match of the regex ``pattern`` with null."""
    return _nullify(df, lambda col: col.rlike(pattern))


def _nullify(df: DataFrame, is_missing: Callable[[Column], Column]) -> DataFrame:
    string_cols = {name: named(name) for name in get_string_columns(df)}
    return df.withColumns(
        {name: F.when(~is_missing(col), col) for name, col in string_cols.items()}
    )
