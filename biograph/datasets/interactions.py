"""Build gene-gene edges from BioGRID, the human interactome, Pathway Commons and STRING.

Edges are directed: both directions and self-loops are kept. Where ``compat`` is passed on to a
lookup, a gene with multiple rows in the gene table produces duplicate edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.datasets import HUMAN_TAX_ID
from biograph.datasets.genes import (
    build_ensembl_lookup,
    protein_lookup,
    build_symbol_lookup,
)
from biograph.functions.identifiers import bare_protein_id
from biograph.functions.numbers import to_integer, to_number
from biograph.operators.cleaning import nullify_sentinel
from biograph.operators.mapping import EdgeMapping
from biograph.operators.ranking import first_per_group, unique_min_per_group

GENE_PAIR = ("gene_id_1", "gene_id_2")
PROTEIN_PAIR = ("protein1", "protein2")
ENSEMBL_PAIR = ("ensembl_id_1", "ensembl_id_2")
PARTICIPANTS = ("participant_a", "participant_b")
LINK_SCORE_COLUMNS = (
    "coexpression",
    "experiments",
    "curated",
    "textmining",
    "combined_score",
)


def is_human_interaction() -> Column:
    """Return a predicate that is true when both genes of a BioGRID report are human."""
    return (F.col("organism_a") == HUMAN_TAX_ID) & (F.col("organism_b") == HUMAN_TAX_ID)


def human_reports(biogrid: DataFrame) -> DataFrame:
    """Return BioGRID reports with two valid human gene IDs; ``score_text`` is the string score."""
    reports = nullify_sentinel(biogrid.filter(is_human_interaction()), "-").select(
        to_integer("entrez_gene_a").alias("gene_id_1"),
        to_integer("entrez_gene_b").alias("gene_id_2"),
        F.col("qualifications").alias("phenotypes"),
        F.col("pubmed_id").alias("pubmed_evidence"),
        to_number("score").alias("score"),
        F.col("source_database").alias("source"),
        F.col("score").alias("score_text"),
    )
    return reports.dropna(subset=GENE_PAIR)


def report_priority_order() -> list[Column]:
    """Return the sort order for ranking a gene pair's reports; only exact duplicates can tie."""
    tie_breakers = ("pubmed_evidence", "source", "phenotypes")
    return [F.desc_nulls_last("score"), *map(F.asc_nulls_last, tie_breakers)]


def biogrid_edges(biogrid: DataFrame, *, compat: bool = False) -> DataFrame:
    """Return the highest-scoring report for each ordered pair of human genes.

    With ``compat``, return the lowest-scoring report instead and drop unscored or tied pairs.
    In that mode, a single non-numeric score in the feed makes all scores compare as strings.
    """
    reports = human_reports(biogrid)
    if not compat:
        return first_per_group(
            reports.drop("score_text"), GENE_PAIR, report_priority_order()
        )
    all_scores_numeric = biogrid.filter(
        F.col("score").isNotNull() & to_number("score").isNull()
    ).isEmpty()
    score_column = "score" if all_scores_numeric else "score_text"
    return unique_min_per_group(reports, GENE_PAIR, score_column).drop("score_text")


def build_interactome_mapping(interactome: DataFrame, genes: DataFrame) -> EdgeMapping:
    """Build the mapping from Ensembl ID pairs, deduplicated across all files, to gene IDs."""
    pairs = interactome.select(*ENSEMBL_PAIR).distinct()
    return EdgeMapping(
        pairs, ENSEMBL_PAIR, build_ensembl_lookup(genes), "ensembl_id", "gene_id"
    )


def interactome_edges(interactome: DataFrame, genes: DataFrame) -> DataFrame:
    """Return one edge per distinct Ensembl pair and endpoint match, so gene pairs can repeat."""
    edges = build_interactome_mapping(interactome, genes).mapped()
    return edges.withColumn("source", F.lit("human_interactome"))


def build_pathway_mapping(
    pathways: DataFrame, genes: DataFrame, *, compat: bool = False
) -> EdgeMapping:
    """Build the pathway edge mapping on primary symbol; chemicals and synonyms do not match."""
    interactions = pathways.select(
        *PARTICIPANTS,
        F.col("interaction_type").alias("association_type"),
        F.col("interaction_data_source").alias("source"),
        F.col("interaction_pubmed_id").alias("pubmed_evidence"),
    )
    lookup = build_symbol_lookup(genes, compat=compat)
    return EdgeMapping(interactions, PARTICIPANTS, lookup, "gene_symbol", "gene_id")


def pathway_edges(
    pathways: DataFrame, genes: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Return one typed edge per Pathway Commons row and matching gene of each participant."""
    return build_pathway_mapping(pathways, genes, compat=compat).mapped()


def normalize_protein_links(links: DataFrame, *score_columns: str) -> DataFrame:
    """Select the unprefixed protein IDs and the given score columns from the STRING links."""
    return links.select(
        *(bare_protein_id(endpoint).alias(endpoint) for endpoint in PROTEIN_PAIR),
        *score_columns,
    )


def build_link_mapping(
    links: DataFrame, lookup: DataFrame, *score_columns: str
) -> EdgeMapping:
    """Build the mapping from STRING links to gene IDs using a `protein_lookup` table."""
    return EdgeMapping(
        normalize_protein_links(links, *score_columns),
        PROTEIN_PAIR,
        lookup,
        "string_id",
        "gene_id",
    )


def string_edges(
    links: DataFrame, genes: DataFrame, proteins: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Return one edge per STRING link and matching gene of each protein, regardless of score."""
    lookup = protein_lookup(genes, proteins, compat=compat)
    return build_link_mapping(links, lookup, "combined_score").mapped()
