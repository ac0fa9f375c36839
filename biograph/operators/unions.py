"""Union DataFrames that share a schema."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the tables, prepending a ``tag_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in tables.items()
    )
