"""Merge the build's edge tables into one table per relationship type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.datasets.genes import build_symbol_lookup
from biograph.datasets.interactions import GENE_PAIR, PARTICIPANTS
from biograph.functions.numbers import null_if_nan, to_integer
from biograph.functions.tags import TagBitmask
from biograph.functions.text import null_if_empty, split_literal
from biograph.graph.nodes import DISEASE_KEY
from biograph.operators.mapping import Lookup, to_unordered_pairs
from biograph.operators.unions import union_tagged

NETWORK_PAIR = ("gene_a", "gene_b")


def gene_protein_edges(genes: DataFrame, proteins: DataFrame) -> DataFrame:
    """Return one row per gene-protein pair, joined on the gene's primary symbol."""
    protein_symbols = proteins.select(
        "uniprot_id",
        "uniprot_entry_name",
        "reviewed",
        null_if_empty("pathway").alias("pathway"),
        F.explode(split_literal("gene_symbol", ";")).alias("gene_symbol"),
    ).withColumn("gene_symbol", null_if_empty(F.trim("gene_symbol")))
    edges = Lookup(build_symbol_lookup(genes), "gene_symbol").join(
        protein_symbols, "gene_symbol"
    )
    return edges.select(
        "gene_id", *protein_symbols.drop("gene_symbol").columns
    ).distinct()


def target_genes(target_edges: DataFrame, gene_proteins: DataFrame) -> DataFrame:
    """Left-join drug-target edges to their protein's genes; ``gene_id`` is null if unmatched."""
    genes = gene_proteins.select(
        "gene_id", F.col("uniprot_entry_name").alias("protein_id")
    )
    joined = Lookup(genes.distinct(), "protein_id").join(
        target_edges, "protein_id", "left"
    )
    return joined.select("gene_id", *target_edges.columns)


def gene_network(interactions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per undirected gene pair with its supporting origins, excluding self-loops.

    ``interactions`` maps each origin to its edges, which must have a bigint ``score``.
    """
    origin_mask = TagBitmask("origin", sorted(interactions))
    all_edges = union_tagged(interactions, "origin")
    return (
        to_unordered_pairs(all_edges, GENE_PAIR, NETWORK_PAIR, "origin", "score")
        .groupBy(*NETWORK_PAIR)
        .agg(
            origin_mask.joined("|").alias("origins"),
            origin_mask.count().alias("origin_count"),
            F.count("*").alias("evidence_rows"),
            F.max("score").alias("best_score"),
        )
    )


def gene_disease_edges(associations: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate edges by origin, gene and disease. Each input must have a double ``score``."""
    return (
        union_tagged(associations, "origin")
        .filter(F.col("gene_id").isNotNull() & (F.col("disease_id") != ""))
        .groupBy("origin", "gene_id", "disease_id")
        .agg(
            F.count("*").alias("evidence_rows"),
            F.max(null_if_nan("score")).alias("best_score"),
        )
    )


def concept_genes(
    edges: DataFrame, concepts: DataFrame, origins: Sequence[str]
) -> DataFrame:
    """Aggregate evidence by disease concept and gene across all origins.

    ``is_indication`` is true if a drug for the disease targets the gene, in any trial phase.
    """
    return (
        edges.join(concepts.select(*DISEASE_KEY, "concept_id"), DISEASE_KEY)
        .groupBy("concept_id", "gene_id")
        .agg(
            TagBitmask("origin", origins).count().alias("origin_count"),
            F.sum("evidence_rows").alias("evidence_rows"),
            F.bool_or(F.col("origin") == "ttd").alias("is_indication"),
        )
    )


def build_pathway_gene_edges(pathways: DataFrame, genes: DataFrame) -> DataFrame:
    """Return one row per ``pathway`` and gene, counting the gene's ``interactions`` in it."""
    names = F.array_distinct(split_literal("pathway_names", ";"))
    mentions = (
        pathways.select(
            "file_name", "line_no", *PARTICIPANTS, F.explode(names).alias("pathway")
        )
        .filter(F.col("pathway") != "")
        .withColumn("gene_symbol", F.explode(F.array(*PARTICIPANTS)))
    )
    members = Lookup(build_symbol_lookup(genes), "gene_symbol").join(
        mentions, "gene_symbol"
    )
    members = members.groupBy("pathway", "gene_id")
    return members.agg(F.count_distinct("file_name", "line_no").alias("interactions"))


def build_chemical_gene_edges(ctd: DataFrame) -> DataFrame:
    """Return one row per ``chemical`` and gene, counting the ``diseases`` inferred from them."""
    is_inferred = (F.col("direct_evidence") == "") & (F.col("inference_chemical") != "")
    inferred = ctd.filter(is_inferred & F.col("gene_id").isNotNull())
    return inferred.groupBy(
        F.col("inference_chemical").alias("chemical"), "gene_id"
    ).agg(
        F.count_distinct(null_if_empty("disease_id")).alias("diseases"),
        F.max("inference_score").alias("best_score"),
    )


def explode_citations(
    edges: DataFrame, gene_columns: Sequence[str], separator: str | None = None
) -> DataFrame:
    """Explode each edge into one row per distinct publication (``pmid``) and distinct gene."""
    pmids = F.array(to_integer("pubmed_evidence"))
    if separator is not None:
        raw_pmids = split_literal("pubmed_evidence", separator)
        pmids = F.array_distinct(F.transform(raw_pmids, to_integer))
    return (
        edges.select(F.explode(pmids).alias("pmid"), *gene_columns)
        .select(
            "pmid", F.explode(F.array_distinct(F.array(*gene_columns))).alias("gene_id")
        )
        .dropna()
    )


def publication_gene_edges(citations: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each origin's `explode_citations` output into one row per publication and gene."""
    return (
        union_tagged(citations, "origin")
        .groupBy("pmid", "gene_id")
        .agg(
            F.count("*").alias("edge_rows"),
            TagBitmask("origin", list(citations)).count().alias("origin_count"),
        )
    )
