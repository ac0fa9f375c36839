"""Views that expose intermediate results of the larger build steps."""

from pyspark.sql import DataFrame, SparkSession

from biograph.datasets import diseases, drug_targets, genes
from biograph.feeds.readers import open_feeds
from biograph.plans.build import Build


def gene_records(spark: SparkSession, input_root: str) -> DataFrame:
    """Return cleaned gene records, one row per Ensembl ID, before any joins."""
    return genes.extract_gene_records(
        open_feeds(spark, input_root).records("gene_info")
    )


def registry_symbols(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the HGNC IDs that are joined to the gene table by symbol."""
    return genes.extract_hgnc_symbols(open_feeds(spark, input_root).records("hgnc"))


def accession_lists(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the protein accession lists that are joined to the gene table by gene ID."""
    return genes.aggregate_accessions(
        open_feeds(spark, input_root).records("gene2accession")
    )


def ensembl_lookup(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Return the lookup table used to map Ensembl pairs to genes."""
    return genes.build_ensembl_lookup(
        Build(spark, input_root, output_root).table("entrez_genes")
    )


def curated_channel(spark: SparkSession, input_root: str) -> DataFrame:
    """Return curated gene-disease evidence, taking the evidence type from each record."""
    return diseases.normalize_evidence_channel(
        open_feeds(spark, input_root).records("knowledge")
    )


def textmining_channel(spark: SparkSession, input_root: str) -> DataFrame:
    """Return text-mined gene-disease evidence with confidence rounded to an integer."""
    lines = open_feeds(spark, input_root).records("textmining")
    return diseases.normalize_evidence_channel(lines, "textmining")


def experiment_channel(spark: SparkSession, input_root: str) -> DataFrame:
    """Return experimental gene-disease evidence with confidence rounded to an integer."""
    lines = open_feeds(spark, input_root).records("experiment")
    return diseases.normalize_evidence_channel(lines, "experiment")


def merged_channels(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the union of all three evidence channels, before gene name resolution."""
    read_records = open_feeds(spark, input_root).records
    return diseases.union_evidence_channels(
        *map(read_records, diseases.EVIDENCE_CHANNELS)
    )


def target_indications(spark: SparkSession, input_root: str) -> DataFrame:
    """Return drug targets with names, phases and disease codes, before the protein join."""
    return drug_targets.parse_target_indications(
        open_feeds(spark, input_root).records("ttd_disease")
    )


def target_proteins(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the mapping from drug targets to proteins."""
    return drug_targets.parse_target_proteins(
        open_feeds(spark, input_root).records("ttd_uniprot")
    )
