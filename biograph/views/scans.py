"""Views that read a subset of a table or export it to another format.

The first two use column pruning and predicate pushdown, so they require the feeds in Parquet.
"""

from pyspark.sql import DataFrame, SparkSession

from biograph.feeds.readers import open_feeds
from biograph.sources.delimited import read_export, write_delimited
from biograph.sources.parquet import Filters, read_parquet, write_parquet
from biograph.storage.scratch import resolve_output_dir

LINK_COLUMNS = ("protein1", "protein2", "combined_score")

# Match links that are high-confidence with experimental evidence, curated with no text-mining
# evidence, or co-expressed with a combined score exactly at a cutoff.
NOTABLE_LINKS = (
    (("combined_score", ">=", 700), ("experiments", ">", 0)),
    (("curated", ">=", 500), ("textmining", "=", 0)),
    (("combined_score", "in", (150, 400, 999)), ("coexpression", "!=", 0)),
)


def link_scores(spark: SparkSession, input_root: str) -> DataFrame:
    """Read each link's endpoints and combined score, pruning the per-channel score columns."""
    return read_parquet(spark, f"{input_root}/string_links.parquet", LINK_COLUMNS)


def notable_links(
    spark: SparkSession, input_root: str, filters: Filters = NOTABLE_LINKS
) -> DataFrame:
    """Read links matching ``filters`` on any score column, pushed down to the Parquet scan."""
    return read_parquet(
        spark, f"{input_root}/string_links.parquet", LINK_COLUMNS, filters
    )


def links_as_parquet(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write the link feed to ``export/string_links`` as Parquet and read it back."""
    path = f"{resolve_output_dir(spark, output_root)}/export/string_links"
    write_parquet(open_feeds(spark, input_root).records("string_links"), path)
    return read_parquet(spark, path)


def evidence_as_tsv(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Copy the evidence table to ``export/gene_disease_network`` as text, and read it back."""
    evidence = open_feeds(spark, input_root).database_table("gene_disease_network")
    path = f"{resolve_output_dir(spark, output_root)}/export/gene_disease_network"
    write_delimited(evidence, path)
    return read_export(spark, path, evidence.schema)
