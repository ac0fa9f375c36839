"""Read and write Parquet, with declarative column selection and filters."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from biograph.functions.text import named
from biograph.storage.filesystem import replacing

Condition = tuple[str, str, Any]
Filters = Sequence[Condition] | Sequence[Sequence[Condition]]

ROW_GROUP_ROWS = 1_000_000

_COMPARISONS: dict[str, Callable[[Column, Any], Column]] = {
    "=": operator.eq,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(list(values)),
    "not in": lambda column, values: column.isNotNull() & ~column.isin(list(values)),
}


def read_parquet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    filters: Filters | None = None,
) -> DataFrame:
    """Read ``columns`` of the rows that match ``filters``; both are pushed down to the scan.

    Filters may reference columns that are not selected. See `build_filter_expression` for the
    filter format.
    """
    table = spark.read.parquet(path)
    if filters is not None:
        table = table.filter(build_filter_expression(filters))
    return table if columns is None else table.select(*map(named, columns))


def build_filter_expression(filters: Filters) -> Column:
    """Build a predicate from ``(column, operator, value)`` conditions.

    Conditions in a list are combined with AND, and a list of such lists is combined with OR
    (disjunctive normal form). Null values never match a condition.
    """
    if not filters or not all(filters):
        raise ValueError("a filter needs at least one condition in every list")
    condition_groups = [filters] if isinstance(filters[0][0], str) else filters
    conjunctions = [
        reduce(
            operator.and_, (_build_comparison(*condition) for condition in conditions)
        )
        for conditions in condition_groups
    ]
    return reduce(operator.or_, conjunctions)


def write_parquet(
    table: DataFrame, path: str, row_group_rows: int = ROW_GROUP_ROWS
) -> None:
    """Write a Parquet directory with bounded row groups, overwriting any existing output."""
    with replacing(table.sparkSession, path) as staging_path:
        write_new_parquet(table, staging_path, row_group_rows)


def write_new_parquet(
    table: DataFrame, path: str, row_group_rows: int = ROW_GROUP_ROWS
) -> None:
    """Write a Parquet directory with bounded row groups; ``path`` must not already exist."""
    codec = (
        table.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    writer = table.write.option("parquet.block.row.count.limit", row_group_rows)
    writer.parquet(path, compression=codec)


def _build_comparison(column: str, op: str, value: Any) -> Column:
    if op not in _COMPARISONS:
        raise ValueError(
            f"unknown operator {op!r}; choose from {', '.join(_COMPARISONS)}"
        )
    return _COMPARISONS[op](named(column), value)
