"""Pivot key-value lines into wide records."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.operators.grid import grid_join, is_skewed_key, count_rows_per_key
from biograph.storage.scratch import materialize


class RecordPart(NamedTuple):
    """An ``attribute`` to select lines by, and a mapping of source to output column names."""

    attribute: str
    columns: Mapping[str, str]


def assemble_records(
    lines_df: DataFrame,
    key: str,
    attribute_col: str,
    anchor: RecordPart,
    parts: Sequence[RecordPart],
) -> DataFrame:
    """Left-join the ``anchor`` lines to each part on ``key``, giving one record per combination.

    Keys without an anchor line are dropped; missing parts produce null columns.

    Each part is padded with a null row for its missing keys, so all joins can run as inner joins
    in which skewed keys can be split. ``lines_df`` is scanned once per part, so it should be
    materialized.
    """
    lines_df = lines_df.dropna(subset=key)
    part_dfs = [
        lines_df.filter(F.col(attribute_col) == part.attribute).select(
            key, *(F.col(old).alias(new) for old, new in part.columns.items())
        )
        for part in (anchor, *parts)
    ]
    is_skewed_or_missing = is_skewed_key() | F.array_contains("rows", 0)
    counts_df = materialize(
        count_rows_per_key(part_dfs, key).filter(is_skewed_or_missing)
    )
    for i in range(1, len(part_dfs)):
        missing_keys_df = counts_df.filter(F.col("rows")[i] == 0).select(key)
        part_dfs[i] = part_dfs[i].unionByName(missing_keys_df, allowMissingColumns=True)
    return grid_join(part_dfs, key, counts=counts_df)
