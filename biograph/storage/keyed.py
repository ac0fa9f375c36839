"""A merge-on-read Parquet table that supports upserts by key in numbered batches.

Each batch writes only its changed rows to its own directory, and reads return the latest row per
key. Earlier batches are immutable, so an interrupted write leaves the table unchanged. A batch
periodically writes a full snapshot instead, which limits the number of deltas a read must merge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.operators.ranking import first_per_group
from biograph.operators.unions import union_all
from biograph.storage.filesystem import list_matching_names
from biograph.storage.tables import StoredTable

CHANGES_PER_SNAPSHOT = 16


class KeyedTable:
    """A table stored under ``path``, with the non-null ``keys`` columns as its primary key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._changes_per_snapshot = changes_per_snapshot

    def read(self, only: DataFrame | None = None) -> DataFrame | None:
        """Return current rows, limited to keys in ``only`` if given; ``None`` before any batch."""
        batch_dfs = [batch.read() for batch in self._live_batches()]
        if only is not None:
            keys_df = only.select(*self.keys)
            batch_dfs = [
                df.join(keys_df, self.keys, "left_semi").select(df.columns)
                for df in batch_dfs
            ]
        return self._overlay(batch_dfs) if batch_dfs else None

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace the rows of ``df``, whose keys must be unique.

        An already committed ``batch_id`` is skipped, so replaying a micro-batch is idempotent.
        """
        if batch_id is None:
            batch_id = max(self._batch_ids(), default=-1) + 1
        batch = self._batch(batch_id)
        if batch.receipt() is not None:
            return
        live_batches = self._live_batches()
        is_snapshot = not live_batches or len(live_batches) > self._changes_per_snapshot
        if is_snapshot:
            df = self._overlay(
                [*(live_batch.read() for live_batch in live_batches), df]
            )
        batch.write(df, {"snapshot": is_snapshot})

    def _overlay(self, batch_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge deltas into a snapshot, keeping the latest row per key. Only deltas are ranked."""
        snapshot, *deltas = batch_dfs
        if not deltas:
            return snapshot
        changes_df = union_all(
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(deltas)
        )
        latest_df = first_per_group(changes_df, self.keys, ["_age"]).drop("_age")
        return latest_df.unionByName(snapshot.join(changes_df, self.keys, "left_anti"))

    def _live_batches(self) -> list[StoredTable]:
        """Return the latest committed snapshot and the committed batches after it, oldest first."""
        live_batches = []
        for batch in map(self._batch, sorted(self._batch_ids(), reverse=True)):
            manifest = batch.receipt()
            if manifest is not None:
                live_batches.append(batch)
                if manifest.made_from["snapshot"]:
                    break
        return live_batches[::-1]

    def _batch_ids(self) -> list[int]:
        names = list_matching_names(self.spark, f"{self.path}/batch-*")
        return [int(name.removeprefix("batch-")) for name in names]

    def _batch(self, batch_id: int) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/batch-{batch_id:08d}")
