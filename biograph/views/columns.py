"""Views that select, rename, derive or clean columns, or filter rows. None requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets.drug_targets import INDICATION
from biograph.datasets.interactions import is_human_interaction
from biograph.feeds.readers import open_feeds
from biograph.functions.identifiers import bare_protein_id
from biograph.functions.text import split_literal, starts_with_ignore_case
from biograph.operators.cleaning import nullify_matching, nullify_sentinel


def protein_lengths(spark: SparkSession, input_root: str) -> DataFrame:
    """Select the accession, gene symbols and sequence length of each UniProt record."""
    uniprot = open_feeds(spark, input_root).records("uniprot")
    return uniprot.select("entry", "gene_names_primary", "seq_length")


def registry_entries(spark: SparkSession, input_root: str) -> DataFrame:
    """Return HGNC records with columns renamed to match the gene table."""
    hgnc = open_feeds(spark, input_root).records("hgnc")
    return hgnc.withColumnsRenamed(
        {"symbol": "gene_symbol", "approved_name": "gene_name"}
    )


def proteins_with_bare_ids(spark: SparkSession, input_root: str) -> DataFrame:
    """Return STRING proteins with the unprefixed ID used as the join key for links."""
    string_info = open_feeds(spark, input_root).records("string_info")
    return string_info.withColumn("string_id", bare_protein_id("string_protein_id"))


def evidence_without_text(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the evidence table without ``sentence``, which accounts for most of its size."""
    return (
        open_feeds(spark, input_root)
        .database_table("gene_disease_network")
        .drop("sentence")
    )


def sourced_ensembl_pairs(spark: SparkSession, input_root: str) -> DataFrame:
    """Return all Ensembl pair records with a constant ``source`` column."""
    pairs = open_feeds(spark, input_root).records("interactome")
    return pairs.withColumn("source", F.lit("human_interactome"))


def indication_lines(spark: SparkSession, input_root: str) -> DataFrame:
    """Filter the TTD drug-target feed to indication lines."""
    lines = open_feeds(spark, input_root).records("ttd_disease")
    return lines.filter(F.col("attribute") == INDICATION)


def rows_with_accession(spark: SparkSession, input_root: str) -> DataFrame:
    """Filter gene2accession to rows that have a protein accession."""
    accessions = open_feeds(spark, input_root).records("gene2accession")
    return accessions.filter(F.col("protein_accession_version") != "-")


def reports_between_humans(spark: SparkSession, input_root: str) -> DataFrame:
    """Filter raw BioGRID interactions to those where both organisms are human."""
    return (
        open_feeds(spark, input_root).records("biogrid").filter(is_human_interaction())
    )


def ensembl_links(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each gene's Ensembl cross-references, matching the prefix case-insensitively."""
    gene_info = open_feeds(spark, input_root).records("gene_info")
    xrefs = gene_info.select(
        "gene_id", F.explode(split_literal("dbxrefs", "|")).alias("outside_id")
    )
    return xrefs.filter(starts_with_ignore_case("outside_id", "ensembl"))


def gene_records_without_dashes(spark: SparkSession, input_root: str) -> DataFrame:
    """Return all gene records with the ``-`` missing-value sentinel replaced by null."""
    return nullify_sentinel(open_feeds(spark, input_root).records("gene_info"), "-")


def legacy_evidence(spark: SparkSession, input_root: str) -> DataFrame:
    """Null out evidence strings that contain ``NA``, matching the legacy export."""
    evidence = open_feeds(spark, input_root).database_table("gene_disease_network")
    return nullify_matching(evidence, "NA")
