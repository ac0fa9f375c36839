"""Shared sources, sinks and checkpoint recovery for streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from biograph.feeds.catalog import FEEDS
from biograph.feeds.readers import ParquetFeedReader, filter_feed_lines
from biograph.sources.records import ParsedLines
from biograph.storage.keyed import KeyedTable
from biograph.storage.scratch import materialize, resolve_output_dir, release

FILES_PER_BATCH = 10_000

_BATCHES_PER_DEDUP = 64
_POLL_INTERVAL_SECONDS = 1


class StreamJob:
    """A streaming job that stores tables and checkpoints in ``streams/<name>`` of the output root.

    By default it processes all available files and stops. With an ``interval`` such as
    ``"1 minute"`` it keeps running and polls for new files at that interval. In both modes, a job
    restarted on the same output resumes from its checkpoint without losing or duplicating rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        input_root: str,
        output_root: str | None,
        interval: str | None,
    ):
        self.spark = spark
        self.feeds = ParquetFeedReader(spark, input_root)
        self.folder = f"{resolve_output_dir(spark, output_root)}/streams/{name}"
        self._trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )

    def table(self, name: str) -> DataFrame:
        """Read an input Parquet table as a file stream."""
        reader = self.spark.readStream.schema(self.feeds.table(name).schema)
        # The file source requires a directory or a glob. The braces let it match a single file too.
        pattern = f"{self.feeds.root}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(pattern)

    def lines(self, feed: str) -> ParsedLines:
        """Stream a feed's lines and parse them with its layout."""
        lines = filter_feed_lines(self.table(FEEDS[feed].line_table), feed)
        return ParsedLines(lines, FEEDS[feed].layout)

    def append(self, df: DataFrame, rejected_df: DataFrame | None = None) -> DataFrame:
        """Append ``df`` to ``table`` and ``rejected_df`` to ``rejected``; return ``table``."""
        streams = (
            {"table": df}
            if rejected_df is None
            else {"table": df, "rejected": rejected_df}
        )
        self._run(
            {
                name: stream.writeStream.format("parquet").option(
                    "path", f"{self.folder}/{name}"
                )
                for name, stream in streams.items()
            }
        )
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/table")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert each micro-batch of a streaming aggregation into ``table``; return the table."""

        def write_batch(
            updates_df: DataFrame, table: KeyedTable, batch_id: int
        ) -> None:
            # Evaluating the batch commits its state, so it must be fully evaluated exactly once,
            # even if it was already written to the table before a restart.
            materialized_df = materialize(updates_df)
            table.upsert(materialized_df, batch_id)
            release(materialized_df)

        return self._run_keyed(df, keys, write_batch, df.schema)

    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregate_batch: Callable[[DataFrame], DataFrame],
        merge_exprs: Sequence[Column],
    ) -> DataFrame:
        """Aggregate each micro-batch and merge it by key into the table using ``merge_exprs``.

        The table is the only state. Unlike a stateful streaming query, ``aggregate_batch`` may
        chain multiple aggregations, and Spark can split skewed keys in its joins.
        """

        def write_batch(batch_df: DataFrame, table: KeyedTable, batch_id: int) -> None:
            new_df = materialize(aggregate_batch(batch_df))
            existing_df = table.read(only=new_df)
            combined_df = (
                new_df if existing_df is None else new_df.unionByName(existing_df)
            )
            table.upsert(combined_df.groupBy(*keys).agg(*merge_exprs), batch_id)
            release(new_df)

        return self._run_keyed(df, keys, write_batch, aggregate_batch(df).schema)

    def _run_keyed(
        self,
        df: DataFrame,
        keys: Sequence[str],
        write_batch: Callable[[DataFrame, KeyedTable, int], None],
        schema: StructType,
    ) -> DataFrame:
        path = f"{self.folder}/table"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(
                batch_df, KeyedTable(batch_df.sparkSession, path, keys), batch_id
            )

        self._run(
            {"table": df.writeStream.outputMode("update").foreachBatch(process_batch)}
        )
        result_df = KeyedTable(self.spark, path, keys).read()
        return (
            self.spark.createDataFrame([], schema) if result_df is None else result_df
        )

    def _run(self, writers: Mapping[str, DataStreamWriter]) -> None:
        queries: list[StreamingQuery] = []
        try:
            for name, writer in writers.items():
                checkpoint_dir = f"{self.folder}/progress/{name}"
                queries.append(
                    writer.trigger(**self._trigger).start(
                        checkpointLocation=checkpoint_dir
                    )
                )
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key across its entire history, without a watermark.

    Streaming deduplication shuffles all rows with the same key to one task, so a stateless map-side
    pass reduces the duplicates first. The state store then holds one entry per key.
    """
    return stream_df.mapInArrow(
        partial(_deduplicate_batches, keys), stream_df.schema
    ).dropDuplicates(list(keys))


def _deduplicate_batches(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_DEDUP)):
        indexed_keys = table.select(keys).append_column("_row", [np.arange(len(table))])
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield from table.take(first_indices["_row_min"]).to_batches()
