"""Skew-safe ranking within groups that avoids sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biograph.session import get_shuffle_partitions
from biograph.storage.scratch import materialize

SortOrder = Sequence[Column | str]

_SEQUENCE_CHUNK_SIZE = 10_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in the int column ``output_col``.

    Spark applies the window group limit in each input partition before the shuffle, so skewed
    groups stay small. It only does so up to a threshold; larger limits use `add_row_number`.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        top_df = add_row_number(df, keys, order, output_col).filter(
            F.col(output_col) <= limit
        )
        return top_df.withColumn(output_col, F.col(output_col).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group by ``order``, unchanged. Null is a valid group key."""
    return top_n_per_group(df, keys, order, 1, "_position").drop("_position")


def unique_min_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row with the minimum non-null ``value_col``, unless it is tied."""
    lowest_two_df = top_n_per_group(
        df.dropna(subset=value_col), keys, [value_col], 2, "_position"
    )
    next_value = F.lead(value_col).over(Window.partitionBy(*keys).orderBy("_position"))
    return (
        lowest_two_df.withColumn("_tied", next_value.eqNullSafe(F.col(value_col)))
        .filter((F.col("_position") == 1) & ~F.col("_tied"))
        .drop("_position", "_tied")
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    The input is range-partitioned, so a skewed group is spread across many tasks. Each partition
    computes a local running total and adds the group's total from preceding partitions.
    """
    ranges_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges_df = materialize(ranges_df).withColumn("_part", F.struct("_range", *keys))
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranges_df.groupBy("_range", *keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            F.struct("_range", *keys).alias("_part"),
            F.sum("_amount").over(preceding).alias("_carried"),
        )
        .dropna(subset="_carried")
    )
    window = Window.partitionBy("_range", *keys).orderBy(*order)
    local_sum = F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only a partition's first group can have an offset, so at most one row each is broadcast.
    return (
        ranges_df.join(F.broadcast(offsets_df), "_part", "left")
        .withColumn(output_col, local_sum + F.coalesce("_carried", F.lit(0)))
        .drop("_range", "_part", "_carried")
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return add_running_total(df, keys, order, F.lit(1), output_col)


def explode_sequence(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row for the numbers 1 to ``stop`` inclusive, to look up top-ranked rows.

    Long sequences are chunked and distributed across tasks rather than built as a single array.
    """
    chunks_df = df.withColumn("_last", stop)
    chunks_df = chunks_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_last", F.lit(_SEQUENCE_CHUNK_SIZE)))
    )
    chunks_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    numbers = F.sequence(
        "_first", F.least("_last", F.col("_first") + _SEQUENCE_CHUNK_SIZE - 1)
    )
    return chunks_df.select(*df.columns, F.explode(numbers).alias(output_col))


def rank_max_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank ascending within groups, giving ties their maximum rank: 3, 3, 4 rank as 2, 2, 3.

    Rows with a null value or key get a null rank and do not affect other rows. Ranks are computed
    on each group's distinct values and then joined back to the input.
    """
    counts_df = (
        df.dropna(subset=keys)
        .filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
    )
    counts_df = counts_df.agg(F.count("*").alias("_rows"))
    ranks_df = add_running_total(
        counts_df, keys, [value_col], F.col("_rows"), output_col
    ).drop("_rows")
    return df.join(ranks_df, [*keys, value_col], "left").select(*df.columns, output_col)
