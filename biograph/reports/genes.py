"""Gene-level reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.functions.tags import TagBitmask
from biograph.graph.edges import NETWORK_PAIR
from biograph.graph.tables import DISEASE_TABLES, KnowledgeGraph
from biograph.operators.mapping import to_bidirectional_edges
from biograph.operators.ranking import top_n_per_group
from biograph.session import run_concurrently
from biograph.storage.scratch import materialize


def gene_profile(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Count each gene's interaction partners, disease edges, proteins and publications."""
    graph = KnowledgeGraph(spark, input_root, output_root)

    def count_partners() -> DataFrame:
        endpoints = graph.gene_network.withColumn(
            "gene_id", F.explode(F.array(*NETWORK_PAIR))
        )
        confirmed_count = F.count_if(F.col("origin_count") >= 2).alias(
            "confirmed_partners"
        )
        return _count_per_gene(endpoints, "partners", confirmed_count)

    def count_disease_edges() -> DataFrame:
        origin_count = (
            TagBitmask("origin", list(DISEASE_TABLES)).count().alias("disease_origins")
        )
        return _count_per_gene(graph.gene_disease_edges, "disease_edges", origin_count)

    def count_proteins() -> DataFrame:
        return materialize(_count_per_gene(graph.gene_protein_edges, "proteins"))

    def count_publications() -> DataFrame:
        return materialize(
            _count_per_gene(graph.publication_gene_edges, "publications")
        )

    profile = graph.gene_nodes.select("gene_id", "gene_symbol")
    for counts in run_concurrently(
        spark, [count_partners, count_disease_edges, count_proteins, count_publications]
    ):
        profile = profile.join(counts, "gene_id", "left")
    return profile.fillna(0)


def top_gene_partners(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return each gene's top interaction partners, ranked by highest link score."""
    edges = KnowledgeGraph(spark, input_root, output_root).scored_network
    partners = to_bidirectional_edges(
        edges, NETWORK_PAIR, ("gene_id", "partner_id"), "best_score"
    )
    top_partners = top_n_per_group(
        partners, ["gene_id"], [F.desc("best_score"), "partner_id"], limit
    )
    return top_partners.select("gene_id", "position", "partner_id", "best_score")


def repurposing_candidates(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Find diseases associated with an approved drug target that are not among its indications."""
    graph = KnowledgeGraph(spark, input_root, output_root)
    non_indications = graph.concept_genes.filter(~F.col("is_indication"))
    candidates = non_indications.join(graph.approved_targets, "gene_id")
    return candidates.select("gene_id", "concept_id", "origin_count", "evidence_rows")


def _count_per_gene(rows: DataFrame, name: str, *extra_aggs: Column) -> DataFrame:
    return rows.groupBy("gene_id").agg(F.count("*").alias(name), *extra_aggs)
