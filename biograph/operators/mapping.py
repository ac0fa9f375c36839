"""Map identifiers using lookup tables.

Lookup tables grow with the data, so no broadcast hints are used: Spark broadcasts a table if it is
small enough, and otherwise shuffles it and splits skewed partitions. Matching is exact, null keys
never match, and an identifier with multiple matches produces one row per match.

Spark detects skew from a join's input size, so it misses identifiers with a high fan-out. `Lookup`
detects those and salts the join to distribute their output.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.functions.numbers import total
from biograph.session import get_shuffle_partitions
from biograph.storage.scratch import materialize

# Keys with more than MANY_MATCHES matches are split into shards of about MATCHES_PER_SHARD rows.
MANY_MATCHES, MATCHES_PER_SHARD = 64, 8


class Lookup:
    """A lookup table joined on ``key``, which need not be unique.

    The table is materialized first so that Spark knows its size before reading the much larger fact
    table. The facts are not shuffled if the lookup can be broadcast and no key has a high fan-out.
    """

    def __init__(self, table: DataFrame, key: str):
        self._values = table.drop(key).columns
        row_id = F.monotonically_increasing_id().alias("_row")
        self._table = materialize(
            table.select(F.col(key).alias("_key"), *self._values, row_id)
        )
        counts = self._table.dropna(subset="_key").groupBy("_key").count()
        num_shards = F.ceil(F.col("count") / MATCHES_PER_SHARD).alias("_shards")
        skewed_keys = counts.filter(F.col("count") > MANY_MATCHES).select(
            "_key", num_shards
        )
        self._ambiguous = None if skewed_keys.isEmpty() else materialize(skewed_keys)

    def join(self, facts: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Append the lookup columns to batch or streaming ``facts`` with an inner or left join."""
        columns = [*facts.columns, *self._values]
        facts = facts.withColumn("_key", F.col(on))
        if self._ambiguous is None:
            return facts.join(self._table, "_key", how).select(columns)
        non_skewed = facts.join(self._ambiguous, "_key", "left_anti").join(
            self._table, "_key", how
        )
        return non_skewed.select(columns).union(
            self._spread_join(facts).select(columns)
        )

    def _spread_join(self, facts: DataFrame) -> DataFrame:
        """Join skewed keys, replicating facts per shard and salting them to occupy all tasks."""
        num_partitions = get_shuffle_partitions(facts.sparkSession)
        join_keys = ["_key", "_shard", "_lane"]
        num_salts = F.ceil(4 * num_partitions / F.col("_shards"))

        def explode_range(count: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), count - 1))

        skewed_facts = facts.join(self._ambiguous, "_key")
        skewed_facts = skewed_facts.withColumn(
            "_lane", F.pmod(F.xxhash64(*facts.columns), num_salts)
        )
        skewed_facts = skewed_facts.withColumn(
            "_shard", explode_range(F.col("_shards"))
        )
        matches = self._table.join(self._ambiguous, "_key")
        matches = matches.withColumn("_shard", F.pmod(F.xxhash64("_row"), "_shards"))
        matches = matches.withColumn("_lane", explode_range(num_salts))
        return skewed_facts.repartition(num_partitions, *join_keys).join(
            matches.hint("merge"), join_keys
        )


@dataclass(frozen=True)
class EdgeMapping:
    """Maps the endpoint columns (``ends``) of edges from a lookup's ``key`` to its ``value``."""

    edges: DataFrame
    ends: tuple[str, str]
    lookup: DataFrame
    key: str
    value: str

    def mapped(self) -> DataFrame:
        """Return edges with endpoints ``<value>_1`` and ``<value>_2``, dropping unmapped edges."""
        edges, lookup = self.edges, Lookup(
            self.lookup.select(self.key, self.value), self.key
        )
        property_cols = [name for name in edges.columns if name not in self.ends]
        mapped_cols = [f"{self.value}_1", f"{self.value}_2"]
        for endpoint, mapped_col in zip(self.ends, mapped_cols, strict=True):
            edges = lookup.join(edges, endpoint).withColumnRenamed(
                self.value, mapped_col
            )
        return edges.select(*mapped_cols, *property_cols)

    def losses(self) -> DataFrame:
        """Return one row counting edges with both, one or no endpoints mapped, plus output rows.

        Joins on match counts rather than matches, so ambiguous identifiers cause no fan-out.
        """
        counts = materialize(self.lookup.groupBy(self.key).count())
        match_counts = {
            endpoint: counts.toDF(endpoint, f"matches_of_{endpoint}")
            for endpoint in self.ends
        }
        src_matches, dst_matches = (
            F.col(f"matches_of_{endpoint}") for endpoint in self.ends
        )
        return enrich(self.edges.select(*self.ends), match_counts).agg(
            F.count("*").alias("input_rows"),
            F.count_if(src_matches.isNotNull() & dst_matches.isNotNull()).alias(
                "both_mapped"
            ),
            F.count_if(src_matches.isNull() != dst_matches.isNull()).alias(
                "one_mapped"
            ),
            F.count_if(src_matches.isNull() & dst_matches.isNull()).alias(
                "none_mapped"
            ),
            total(src_matches * dst_matches).alias("output_rows"),
        )


def compose_crosswalk(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Join two identifier tables on ``join_key`` and drop that column from the result."""
    joined = Lookup(left, join_key).join(right, join_key)
    return joined.select(*left.drop(join_key).columns, *right.drop(join_key).columns)


def enrich(facts: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each lookup on its key and append its columns; unmatched facts get nulls.

    Intended for unique keys. Use `Lookup` for keys that many rows may share, such as names.
    """
    for key, lookup in lookups.items():
        value_cols = [name for name in lookup.columns if name != key]
        facts = facts.join(lookup, key, "left").select(*facts.columns, *value_cols)
    return facts


def to_unordered_pairs(
    edges: DataFrame,
    endpoints: tuple[str, str],
    output_cols: tuple[str, str],
    *extra_cols: Column | str,
) -> DataFrame:
    """Put the smaller endpoint first and drop self-loops and null endpoints, keeping duplicates."""
    return edges.filter(F.col(endpoints[0]) != F.col(endpoints[1])).select(
        F.least(*endpoints).alias(output_cols[0]),
        F.greatest(*endpoints).alias(output_cols[1]),
        *extra_cols,
    )


def to_bidirectional_edges(
    edges: DataFrame,
    endpoints: tuple[str, str],
    output_cols: tuple[str, str],
    *extra_cols: Column | str,
) -> DataFrame:
    """Emit each edge in both directions, in a single pass."""
    directions = [
        F.struct(F.col(src).alias(output_cols[0]), F.col(dst).alias(output_cols[1]))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    return edges.select(F.inline(F.array(*directions)), *extra_cols)
