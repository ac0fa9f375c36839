"""An undirected network and its partitioning for iterative message passing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.operators.mapping import to_bidirectional_edges
from biograph.session import get_shuffle_partitions
from biograph.storage.scratch import materialize

EDGE_COLUMNS = ("a", "b")
ARC_COLUMNS = ("node", "neighbour")
ARCS_PER_SHARD = 100_000

SendFn = Callable[[DataFrame], DataFrame]


class Network:
    """An undirected network backed by a materialized edge list without duplicates or self-loops.

    The first two columns of ``edges`` are the endpoints; any others are edge properties.
    ``arcs`` contains each edge in both directions, from a ``node`` to its ``neighbour``.
    """

    def __init__(self, edges: DataFrame, arcs_per_shard: int = ARCS_PER_SHARD):
        property_cols = edges.columns[2:]
        self.edges = edges.toDF(*EDGE_COLUMNS, *property_cols)
        self.arcs = to_bidirectional_edges(
            self.edges, EDGE_COLUMNS, ARC_COLUMNS, *property_cols
        )
        self.arcs_per_shard = arcs_per_shard

    @cached_property
    def nodes(self) -> DataFrame:
        """Each ``node`` with its ``degree``."""
        return materialize(self.arcs.groupBy("node").agg(F.count("*").alias("degree")))

    def arcs_with_degrees(self) -> DataFrame:
        """Return the arcs with ``degree`` and ``neighbour_degree`` columns added."""
        neighbour_degrees = self.nodes.toDF("neighbour", "neighbour_degree")
        return self.arcs.join(self.nodes, "node").join(neighbour_degrees, "neighbour")

    @contextmanager
    def messaging(self, arcs: DataFrame | None = None) -> Iterator[SendFn]:
        """Yield a function that sends each row of a DataFrame to every neighbour of its ``node``.

        In its result, ``node`` is the receiver and ``sender`` the origin. Pass ``arcs`` to use a
        version of the network's arcs with extra columns. Materialize results inside the context.

        The arcs are shuffled and sorted once and reused across calls. A hub's arcs are salted
        across shards, and its messages are replicated to each shard. The arcs are only cached, so
        partitions lost with an executor are recomputed from the materialized edges.
        """
        routes = self.arcs if arcs is None else arcs
        join_keys = ["node"] if self.hubs is None else ["node", "shard"]
        routes = self._with_shard(routes, F.pmod(F.xxhash64("neighbour"), "shards"))
        routes = routes.repartition(
            get_shuffle_partitions(routes.sparkSession), *join_keys
        )
        routes = routes.sortWithinPartitions(*join_keys).persist()
        all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))

        def send(messages: DataFrame) -> DataFrame:
            joined = routes.hint("merge").join(
                self._with_shard(messages, all_shards), join_keys
            )
            joined = joined.drop("shard").withColumnRenamed("node", "sender")
            return joined.withColumnRenamed("neighbour", "node")

        try:
            yield send
        finally:
            routes.unpersist()

    @cached_property
    def hubs(self) -> DataFrame | None:
        """Each ``node`` whose arcs need multiple ``shards``, or ``None`` if there are none."""
        num_shards = F.ceil(F.col("degree") / self.arcs_per_shard).alias("shards")
        hubs = self.nodes.filter(F.col("degree") > self.arcs_per_shard).select(
            "node", num_shards
        )
        return None if hubs.isEmpty() else materialize(hubs)

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        if self.hubs is None:
            return df
        with_shard_counts = df.join(self.hubs, "node", "left").fillna({"shards": 1})
        return with_shard_counts.withColumn("shard", shard).drop("shards")
