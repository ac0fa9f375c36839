"""Pathway enrichment (over-representation) analysis of disease gene sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.functions.statistics import hypergeometric_tail
from biograph.graph.tables import KnowledgeGraph
from biograph.operators.grid import grid_join
from biograph.storage.scratch import materialize, materialize_all

MIN_P_VALUE = 1e-300


def pathway_enrichment(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Run a hypergeometric test for each disease and pathway that share at least one gene.

    The gene universe is the set of genes with both a disease and a pathway. The p-values are
    one-sided and not corrected for multiple testing.
    """
    graph = KnowledgeGraph(spark, input_root, output_root)
    pathway_genes = (
        graph.gene_protein_edges.select("gene_id", "pathway").dropna().distinct()
    )
    disease_genes, pathway_genes = materialize_all(graph.associations, pathway_genes)
    universe = materialize(
        _get_distinct_genes(disease_genes).join(
            _get_distinct_genes(pathway_genes), "gene_id"
        )
    )
    disease_sizes, pathway_sizes = materialize_all(
        _count_group_sizes(disease_genes, universe, "disease_id", "disease_genes"),
        _count_group_sizes(pathway_genes, universe, "pathway", "pathway_genes"),
    )
    grouped_pairs = grid_join([disease_genes, pathway_genes], "gene_id").groupBy(
        "disease_id", "pathway"
    )
    pair_counts = (
        grouped_pairs.agg(F.count("*").alias("shared_genes"))
        .join(disease_sizes, "disease_id")
        .join(pathway_sizes, "pathway")
        .withColumn("universe_genes", F.lit(universe.count()).cast("bigint"))
    )
    count_cols = ["shared_genes", "disease_genes", "pathway_genes", "universe_genes"]
    p_value = F.greatest(
        hypergeometric_tail(*map(F.col, count_cols)), F.lit(MIN_P_VALUE)
    )
    return pair_counts.select(
        "disease_id", "pathway", *count_cols, p_value.alias("p_value")
    )


def _get_distinct_genes(memberships: DataFrame) -> DataFrame:
    return memberships.select("gene_id").distinct()


def _count_group_sizes(
    memberships: DataFrame, universe: DataFrame, group: str, name: str
) -> DataFrame:
    return (
        memberships.join(universe, "gene_id")
        .groupBy(group)
        .agg(F.count("*").alias(name))
    )
