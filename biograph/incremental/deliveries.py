"""Upsert numbered batches (deliveries) of a feed into a table holding the top-ranked row per key.

Upserts are idempotent and order-independent: the result depends only on which batches were merged,
so late or replayed batches are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biograph.datasets.interactions import (
    GENE_PAIR,
    report_priority_order,
    human_reports,
)
from biograph.operators.ranking import first_per_group
from biograph.storage.keyed import KeyedTable
from biograph.storage.scratch import materialize, release

FIRST_BATCH_ID = 1


def upsert_batch(
    table: KeyedTable, df: DataFrame, delivery: int, order_by: Sequence[Column]
) -> DataFrame:
    """Upsert a batch, keeping the first row per key by ``order_by``, and return the updated table.

    Each row also records the ``first_delivery`` and ``last_delivery`` that contained its key. Only
    stored rows whose keys are in the batch are compared, and only changed rows are written.
    """
    audit_columns = {
        "first_delivery": F.lit(delivery),
        "last_delivery": F.lit(delivery),
    }
    incoming = materialize(
        first_per_group(df, table.keys, order_by).withColumns(audit_columns)
    )
    existing = table.read(only=incoming)
    changes = (
        incoming
        if existing is None
        else _compute_upserts(existing, incoming, table.keys, order_by)
    )
    table.upsert(changes)
    release(incoming)
    return table.read()


def upsert_gene_records(gene_info: DataFrame, delivery: int, path: str) -> DataFrame:
    """Upsert a batch of gene records into the table at ``path``, keeping the latest per gene.

    ``change`` is ``loaded`` for genes seen only in the first batch, ``inserted`` for genes seen
    only in one later batch, and ``updated`` for genes seen in more than one batch.
    """
    tie_breakers = ["symbol", "description", "dbxrefs"]
    tie_breakers += [name for name in gene_info.columns if name not in tie_breakers]
    latest_first = [
        F.desc_nulls_last("modification_date"),
        *map(F.asc_nulls_last, tie_breakers),
    ]
    table = KeyedTable(gene_info.sparkSession, path, ["gene_id"])
    records = upsert_batch(
        table, gene_info.dropna(subset="gene_id"), delivery, latest_first
    )
    change_type = (
        F.when(F.col("first_delivery") != F.col("last_delivery"), "updated")
        .when(F.col("first_delivery") == FIRST_BATCH_ID, "loaded")
        .otherwise("inserted")
    )
    return records.withColumn("change", change_type)


def merge_curated_reports(biogrid: DataFrame, delivery: int, path: str) -> DataFrame:
    """Upsert curated reports into the edge table at ``path``, keeping the best per gene pair."""
    table = KeyedTable(biogrid.sparkSession, path, GENE_PAIR)
    reports = human_reports(biogrid).drop("score_text")
    return upsert_batch(table, reports, delivery, report_priority_order())


def _compute_upserts(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the new and changed rows. Each key has at most one existing and one incoming row."""
    candidates = existing.withColumn(
        "_stored", F.struct(*existing.columns)
    ).unionByName(incoming, allowMissingColumns=True)
    key_window = Window.partitionBy(*keys)
    annotated = candidates.withColumns(
        {
            "first_delivery": F.min("first_delivery").over(key_window),
            "last_delivery": F.max("last_delivery").over(key_window),
            "_stored": F.first("_stored", ignorenulls=True).over(key_window),
        }
    )
    merged = first_per_group(annotated, keys, order_by)
    return merged.filter(
        ~F.col("_stored").eqNullSafe(F.struct(*existing.columns))
    ).drop("_stored")
