"""Views that join on identifiers to show matched and unmatched records."""

from pyspark.sql import DataFrame, SparkSession

from biograph.datasets import drug_targets
from biograph.datasets.diseases import public_evidence
from biograph.datasets.genes import alias_lookup, protein_lookup
from biograph.datasets.interactions import PROTEIN_PAIR, normalize_protein_links
from biograph.feeds.readers import open_feeds
from biograph.operators.mapping import EdgeMapping, Lookup
from biograph.operators.records import RecordPart, assemble_records
from biograph.plans.build import Build
from biograph.plans.steps import EVIDENCE_TABLES
from biograph.storage.scratch import materialize


def symbols_with_registry_ids(spark: SparkSession, input_root: str) -> DataFrame:
    """Left join gene symbols to HGNC IDs; unmatched symbols get a null ID."""
    feeds = open_feeds(spark, input_root)
    symbols = feeds.records("gene_info").select("gene_id", "symbol")
    return symbols.join(
        feeds.records("hgnc").select("symbol", "hgnc_id"), "symbol", "left"
    )


def registered_proteins(spark: SparkSession, input_root: str) -> DataFrame:
    """Return STRING proteins whose preferred name matches an HGNC symbol."""
    feeds = open_feeds(spark, input_root)
    proteins = feeds.records("string_info").withColumnRenamed(
        "preferred_name", "symbol"
    )
    matched = proteins.join(feeds.records("hgnc"), "symbol")
    return matched.select("string_protein_id", "symbol", "hgnc_id")


def evidence_keys(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each evidence row's surrogate keys and the corresponding public IDs."""
    evidence = public_evidence(
        *map(open_feeds(spark, input_root).database_table, EVIDENCE_TABLES)
    )
    return evidence.select("nid", "gene_nid", "disease_nid", "gene_id", "disease_id")


def links_by_symbol(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Map the endpoints of scored links to gene symbols, dropping links to unknown proteins."""
    build = Build(spark, input_root, output_root)
    links = normalize_protein_links(
        build.feeds.records("string_links"), "combined_score"
    )
    proteins = build.table("string_proteins").distinct()
    return EdgeMapping(
        links, PROTEIN_PAIR, proteins, "string_id", "gene_symbol"
    ).mapped()


def genes_of_network_proteins(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Return the crosswalk from STRING proteins to genes, joined on gene symbol."""
    build = Build(spark, input_root, output_root)
    return protein_lookup(build.table("entrez_genes"), build.table("string_proteins"))


def resolved_protein_names(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Left join STRING proteins to genes whose symbol or synonym matches the protein name."""
    build = Build(spark, input_root, output_root)
    aliases = Lookup(alias_lookup(build.table("entrez_genes")), "gene_symbol")
    return aliases.join(build.table("string_proteins"), "gene_symbol", "left")


def assembled_targets(spark: SparkSession, input_root: str) -> DataFrame:
    """Assemble TTD lines into one record per target, name and indication, with unparsed labels."""
    lines = materialize(open_feeds(spark, input_root).records("ttd_disease"))
    anchor = RecordPart(drug_targets.TARGET_ID, {"value": "target_id"})
    parts = [
        RecordPart(drug_targets.TARGET_NAME, {"value": "gene_name"}),
        RecordPart(drug_targets.INDICATION, {"value": "phase", "label": "label"}),
    ]
    return assemble_records(lines, "target", "attribute", anchor, parts)
