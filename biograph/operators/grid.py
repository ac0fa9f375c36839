"""A salted join for skewed keys that Spark's own skew handling misses.

Spark detects skew from the size of a join's two shuffled inputs. It misses a key whose few thousand
rows on each side produce millions of pairs, and it cannot split a chain of joins on the same key,
since only the first of them reads shuffles on both sides.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.operators.unions import union_all
from biograph.session import get_shuffle_partitions
from biograph.storage.scratch import materialize

BLOCK_ROWS = 1_000


def count_rows_per_key(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each key's count per input as a ``rows`` array, and the nonzero counts' ``product``."""
    tagged_keys = union_all(
        df.select(key, F.lit(i).alias("_side")) for i, df in enumerate(dfs)
    )
    counts = [F.count_if(F.col("_side") == i) for i in range(len(dfs))]
    product = reduce(
        lambda acc, count: acc * F.greatest(count, F.lit(1)), counts, F.lit(1.0)
    )
    return tagged_keys.groupBy(key).agg(
        F.array(*counts).alias("rows"), product.alias("product")
    )


def is_skewed_key(block_rows: int = BLOCK_ROWS) -> Column:
    """Return a predicate on `count_rows_per_key` output that matches keys that need salting."""
    return (F.array_max("rows") > block_rows) | (F.col("product") > block_rows**2)


def grid_join(
    dfs: Sequence[DataFrame],
    key: str,
    block_rows: int = BLOCK_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join on ``key``, limiting each key to about ``block_rows ** 2`` output rows per task.

    The rows of a skewed key are salted into blocks in every input, and each combination of blocks
    (a grid cell) is joined as a separate key. Pass ``counts`` if the `count_rows_per_key` output
    for the skewed keys is already materialized.
    """
    if counts is None:
        counts = materialize(
            count_rows_per_key(dfs, key).filter(is_skewed_key(block_rows))
        )
    skewed_keys = counts.filter(is_skewed_key(block_rows))
    salt_cols = [] if skewed_keys.isEmpty() else [f"_axis_{i}" for i in range(len(dfs))]
    if salt_cols:
        block_counts = (
            _compute_block_count(F.col("rows")[i], block_rows) for i in range(len(dfs))
        )
        grid = skewed_keys.select(key, *block_counts).toDF(key, *salt_cols)
        dfs = [
            _replicate_to_cells(df, grid, key, salt_col)
            for df, salt_col in zip(dfs, salt_cols, strict=True)
        ]
    join_keys = [key, *salt_cols]
    # An explicit partition count stops AQE from coalescing by input size, which may be tiny.
    first_df = dfs[0].repartition(
        get_shuffle_partitions(counts.sparkSession), *join_keys
    )
    return reduce(
        lambda joined, df: joined.join(df, join_keys), dfs[1:], first_df
    ).drop(*salt_cols)


def _compute_block_count(row_count: Column, block_rows: int) -> Column:
    """Return the block count that bounds both the rows per block and the output rows per cell."""
    max_cell_rows = float(block_rows**2)
    split_exponent = 1 - F.log(F.lit(max_cell_rows)) / F.log(
        F.greatest("product", F.lit(max_cell_rows))
    )
    return F.ceil(
        F.greatest(row_count / block_rows, F.pow(row_count, split_exponent), F.lit(1.0))
    )


def _replicate_to_cells(
    df: DataFrame, grid: DataFrame, key: str, own_salt_col: str
) -> DataFrame:
    """Hash each row to one value of ``own_salt_col`` and replicate it across all other salts."""
    salt_cols = grid.drop(key).columns
    salted = df.join(grid, key, "left").fillna(dict.fromkeys(salt_cols, 1))
    for salt_col in salt_cols:
        if salt_col == own_salt_col:
            salted = salted.withColumn(
                salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
            )
        else:
            salted = salted.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
            )
    return salted
