"""Compute the change set needed to update a loaded graph from one feed release to the next."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.datasets.interactions import GENE_PAIR, biogrid_edges


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose row was ``added``, ``removed`` or ``changed``, using null-safe equality.

    Both inputs must be unique by key. Non-key columns are returned as structs ``old`` and ``new``.
    """
    values = F.struct(*old.drop(*keys).columns)
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "change", change_type
    )


def diff_curated_releases(old_reports: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Return curated edges that differ between releases, with old and new score and citation."""
    changes = diff_by_key(
        biogrid_edges(old_reports), biogrid_edges(new_reports), GENE_PAIR
    )
    value_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in ("score", "pubmed_evidence")
        for side in ("old", "new")
    ]
    return changes.select(*GENE_PAIR, "change", *value_columns)
