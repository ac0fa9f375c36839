"""Exact table profiling. Identical values are pre-aggregated before any shuffle."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from biograph.functions.numbers import total
from biograph.functions.text import named
from biograph.operators.cleaning import get_string_columns
from biograph.operators.unions import union_tagged
from biograph.session import create_literal_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per ``table_name`` and ``column_name``, even for empty tables.

    Each row has ``row_count``, the counts of null, empty and dash values, the ``distinct_count``
    of non-null values and their ``max_length`` when cast to string.
    """
    spark = next(iter(tables.values())).sparkSession
    keys = ["table_name", "column_name"]
    unpivoted_dfs = {
        name: df.select(F.inline(F.array(*map(_to_cell_struct, df.schema))))
        for name, df in tables.items()
    }
    value_counts_df = (
        union_tagged(unpivoted_dfs, "table_name").groupBy(*keys, "value").count()
    )
    all_columns_df = create_literal_df(
        spark,
        [
            (name, column, None, 0)
            for name, df in tables.items()
            for column in df.columns
        ],
        "table_name string, column_name string, value string, count bigint",
    )
    value, count = F.col("value"), F.col("count")
    return (
        value_counts_df.unionByName(all_columns_df)
        .groupBy(*keys)
        .agg(
            total(count).alias("row_count"),
            total(F.when(value.isNull(), count)).alias("null_count"),
            total(F.when(value == "", count)).alias("empty_count"),
            total(F.when(value == "-", count)).alias("dash_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )


def profile_rows(df: DataFrame, *, text_length: bool = False) -> DataFrame:
    """Return a single row with the table's ``row_count``, ``distinct_rows`` and ``null_cells``.

    If ``text_length`` is set, also include the total number of code points in all string columns.
    """
    row_length = sum(
        F.coalesce(F.length(named(name)), F.lit(0)) for name in get_string_columns(df)
    )
    extra_aggs = (
        [total(F.col("_copies") * row_length).alias("text_length")]
        if text_length
        else []
    )
    columns = [named(name) for name in df.columns]
    nulls_per_row = reduce(
        operator.add, (column.isNull().cast("bigint") for column in columns)
    )
    distinct_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    return distinct_df.agg(
        total("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total(F.col("_copies") * nulls_per_row).alias("null_cells"),
        *extra_aggs,
    )


def compare_multisets(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return a single row with ``left_rows``, ``right_rows``, ``only_left`` and ``only_right``.

    The last two count unmatched rows, including duplicates. Comparison is null-safe on all columns.
    """
    left_count = F.col("_left")
    right_count = F.col("_right")
    counts_df = (
        union_tagged({"left": left_df, "right": right_df}, "_side")
        .groupBy(*map(named, left_df.columns))
        .agg(
            F.count_if(F.col("_side") == "left").alias("_left"),
            F.count_if(F.col("_side") == "right").alias("_right"),
        )
    )
    return counts_df.agg(
        total(left_count).alias("left_rows"),
        total(right_count).alias("right_rows"),
        total(F.greatest(left_count - right_count, F.lit(0))).alias("only_left"),
        total(F.greatest(right_count - left_count, F.lit(0))).alias("only_right"),
    )


def _to_cell_struct(field: StructField) -> Column:
    value = named(field.name)
    if isinstance(field.dataType, DoubleType):
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        value = value + 0.0
    return F.struct(
        F.lit(field.name).alias("column_name"), value.cast("string").alias("value")
    )
