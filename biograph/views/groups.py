"""Views that aggregate, rank or deduplicate rows by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.feeds.readers import open_feeds
from biograph.operators.lists import concat_distinct
from biograph.operators.ranking import first_per_group, rank_max_ties
from biograph.views.scans import LINK_COLUMNS


def accession_statuses(spark: SparkSession, input_root: str) -> DataFrame:
    """Concatenate each gene's distinct accession statuses in order of first occurrence."""
    accessions = open_feeds(spark, input_root).records("gene2accession")
    return concat_distinct(accessions, ["gene_id"], "review_status", "line_no", "|")


def first_accession_rows(spark: SparkSession, input_root: str) -> DataFrame:
    """Keep the first row in feed order for each gene and accession, across all organisms."""
    accessions = open_feeds(spark, input_root).records("gene2accession")
    return first_per_group(
        accessions, ["gene_id", "protein_accession_version"], ["line_no"]
    )


def ranked_links(spark: SparkSession, input_root: str) -> DataFrame:
    """Rank links by ascending score within each ``protein1``; ties get the maximum rank."""
    links = open_feeds(spark, input_root).records("string_links").select(*LINK_COLUMNS)
    return rank_max_ties(links, ["protein1"], "combined_score", "score_rank")


def strongest_links(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the top-scoring link per ``protein1``, breaking ties by smallest ``protein2``."""
    links = open_feeds(spark, input_root).records("string_links").select(*LINK_COLUMNS)
    return first_per_group(
        links, ["protein1"], [F.desc_nulls_last("combined_score"), "protein2"]
    )
