"""Views that show how the build parses and normalizes raw string columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets.drug_targets import CODE_MARKER, CODE_PREFIX
from biograph.feeds.readers import open_feeds
from biograph.functions.identifiers import (
    add_namespace,
    bare_protein_id,
    extract_label_codes,
    extract_label_name,
)
from biograph.functions.numbers import round_half_even, to_integer, to_number
from biograph.functions.text import (
    concat_or_null,
    replace_literal,
    split_literal,
    trim_left,
    trim_right,
)
from biograph.views.columns import indication_lines


def respelled_disease_ids(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the raw and normalized disease ID of each CTD record."""
    ctd = open_feeds(spark, input_root).records("ctd")
    normalized_id = replace_literal("disease_id", ":", "_").alias("respelled_id")
    return ctd.select("file_name", "line_no", "disease_id", normalized_id)


def gene_designations(spark: SparkSession, input_root: str) -> DataFrame:
    """Concatenate each gene's official name with its other designations."""
    designations = concat_or_null("full_name", "other_designations", "|").alias(
        "designations"
    )
    return (
        open_feeds(spark, input_root)
        .records("gene_info")
        .select("gene_id", designations)
    )


def synonym_pieces(spark: SparkSession, input_root: str) -> DataFrame:
    """Explode each gene's synonyms with their zero-based positions, keeping empty strings."""
    synonyms = F.posexplode(split_literal("synonyms", "|")).alias("place", "synonym")
    return (
        open_feeds(spark, input_root).records("gene_info").select("gene_id", synonyms)
    )


def bare_link_ends(spark: SparkSession, input_root: str) -> DataFrame:
    """Return both endpoints of each link, with and without the taxon prefix."""
    links = (
        open_feeds(spark, input_root)
        .records("string_links")
        .select("protein1", "protein2")
    )
    return links.withColumns(
        {f"bare_{endpoint}": bare_protein_id(endpoint) for endpoint in links.columns}
    )


def prefixed_protein_ids(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each UniProt accession with and without its namespace prefix."""
    protein_id = add_namespace("UniProtKB_", "entry").alias("protein_id")
    return open_feeds(spark, input_root).records("uniprot").select("entry", protein_id)


def trimmed_protein_names(spark: SparkSession, input_root: str) -> DataFrame:
    """Return left-trimmed and right-trimmed versions of each protein name."""
    uniprot = open_feeds(spark, input_root).records("uniprot")
    return uniprot.select(
        "entry",
        trim_left("protein_names").alias("left_trimmed"),
        trim_right("protein_names").alias("right_trimmed"),
    )


def decoded_labels(spark: SparkSession, input_root: str) -> DataFrame:
    """Parse each indication label into a disease name and ID, with one row per disease code."""
    parsed_labels = indication_lines(spark, input_root).select(
        "label",
        extract_label_name("label", CODE_MARKER).alias("disease_name"),
        F.explode_outer(extract_label_codes("label", CODE_MARKER)).alias("code"),
    )
    return parsed_labels.withColumn(
        "disease_id", add_namespace(CODE_PREFIX, "code")
    ).drop("code")


def whole_confidences(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each text-mining confidence, both raw and rounded half-to-even to an integer."""
    lines = open_feeds(spark, input_root).records("textmining")
    rounded_confidence = round_half_even(to_number("confidence")).alias(
        "whole_confidence"
    )
    return lines.select("file_name", "line_no", "confidence", rounded_confidence)


def typed_reports(spark: SparkSession, input_root: str) -> DataFrame:
    """Cast BioGRID gene IDs and scores to numeric types; unparseable values become null."""
    biogrid = open_feeds(spark, input_root).records("biogrid")
    return biogrid.select(
        "interaction_id",
        to_integer("entrez_gene_a").alias("gene_id_1"),
        to_integer("entrez_gene_b").alias("gene_id_2"),
        to_number("score").alias("score"),
    )


def first_and_last_citations(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the first and last PubMed ID listed in each CTD record."""
    ctd = open_feeds(spark, input_root).records("ctd")
    pubmed_ids = split_literal("pubmed_ids", "|")
    return ctd.select(
        "file_name",
        "line_no",
        F.try_element_at(pubmed_ids, F.lit(1)).alias("first_cited"),
        F.try_element_at(pubmed_ids, F.lit(-1)).alias("last_cited"),
    )


def sorted_pathway_sources(spark: SparkSession, input_root: str) -> DataFrame:
    """Sort each Pathway Commons record's sources so that comparisons are order-independent."""
    lines = open_feeds(spark, input_root).records("pathwaycommons")
    sources = F.sort_array(split_literal("interaction_data_source", ";"))
    return lines.select(
        "file_name", "line_no", F.array_join(sources, "|").alias("sources")
    )


def outside_ids(spark: SparkSession, input_root: str) -> DataFrame:
    """Explode each gene's cross-references into one row per external ID."""
    xrefs = F.explode(split_literal("dbxrefs", "|")).alias("outside_id")
    return open_feeds(spark, input_root).records("gene_info").select("gene_id", xrefs)
