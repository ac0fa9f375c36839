"""Aggregate the values of a group into a delimited string."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions that differ only in these low bits are concatenated by one task: at most 65,536.
_CHUNK_BITS = 16


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    position_col: str,
    separator: str,
) -> DataFrame:
    """Concatenate the strings in ``value_col`` per group, ordered by the integer ``position_col``.

    Chunks of adjacent positions are sorted and concatenated in parallel. The final aggregation only
    combines those chunks, so no task holds more of a group than the string it has to return.
    """
    chunks = df.groupBy(
        *keys, F.shiftright(position_col, _CHUNK_BITS).alias("_run")
    ).agg(_concat_by_position(value_col, position_col, separator))
    return chunks.groupBy(*keys).agg(_concat_by_position(value_col, "_run", separator))


def concat_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    position_col: str,
    separator: str,
) -> DataFrame:
    """Concatenate each group's distinct non-null values in order of first occurrence."""
    first_seen = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.min(position_col).alias(position_col))
    )
    return concat_in_order(first_seen, keys, value_col, position_col, separator)


def concat_sorted_set(col: Column | str, separator: str) -> Column:
    """Aggregate distinct non-null strings into a sorted, delimited string; null if there are none.

    Values are deduplicated before the shuffle, so the aggregation state is no larger than the
    result.
    """
    values = F.sort_array(F.collect_set(col))
    return F.when(F.size(values) > 0, F.array_join(values, separator))


def _concat_by_position(value_col: str, position_col: str, separator: str) -> Column:
    sorted_entries = F.sort_array(F.collect_list(F.struct(position_col, value_col)))
    return F.array_join(sorted_entries[value_col], separator).alias(value_col)
