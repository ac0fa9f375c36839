"""Jobs that publish the tables of the merged graph.

They reuse any tables a build has stored in ``output_root`` and derive the rest from ``input_root``.
"""

from pyspark.sql import DataFrame, SparkSession

from biograph.feeds.readers import open_feeds
from biograph.graph import edges
from biograph.graph.export import export_graph
from biograph.graph.tables import KnowledgeGraph


def build_alias_lookup(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Map every symbol, synonym and accession to its genes, to resolve names in any feed."""
    return KnowledgeGraph(spark, input_root, output_root).alias_lookup


def gene_nodes(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate the gene table to one row per gene, so that joins with edges do not fan out."""
    return KnowledgeGraph(spark, input_root, output_root).gene_nodes


def disease_nodes(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """List the diseases from the five sources with their names and edge counts."""
    return KnowledgeGraph(spark, input_root, output_root).disease_nodes


def harmonize_disease_ids(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Map the sources' disease ids to shared concepts by name, to compare their evidence."""
    return KnowledgeGraph(spark, input_root, output_root).disease_concepts


def gene_protein_edges(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Link genes to the proteins they encode."""
    return KnowledgeGraph(spark, input_root, output_root).gene_protein_edges


def identifier_crosswalk(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Map every gene to its ids in all other namespaces, in one long-format table."""
    return KnowledgeGraph(spark, input_root, output_root).identifier_crosswalk


def ttd_target_genes(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Add gene ids to the drug-target edges, which reference only proteins."""
    return KnowledgeGraph(spark, input_root, output_root).target_genes


def gene_network(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Merge the four interaction tables into one undirected network, and store it."""
    return KnowledgeGraph(spark, input_root, output_root).gene_network


def gene_disease_edges(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Merge the five gene-disease tables into one with a common schema, and store it."""
    return KnowledgeGraph(spark, input_root, output_root).gene_disease_edges


def publication_gene_edges(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Link publications to the genes they are cited for, across four sources."""
    return KnowledgeGraph(spark, input_root, output_root).publication_gene_edges


def pathway_gene_edges(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Link the pathways in the Pathway Commons feed to their participating genes."""
    graph = KnowledgeGraph(spark, input_root, output_root)
    pathways = graph.feeds.records("pathwaycommons")
    return edges.build_pathway_gene_edges(pathways, graph.table("entrez_genes"))


def chemical_gene_edges(spark: SparkSession, input_root: str) -> DataFrame:
    """Link chemicals to genes, using the inferred CTD records that the build excludes."""
    return edges.build_chemical_gene_edges(open_feeds(spark, input_root).records("ctd"))


def graph_bulk_export(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write the graph to ``export/`` for bulk loading, quarantining dangling relationships."""
    graph = KnowledgeGraph(spark, input_root, output_root)
    return export_graph(graph, f"{graph.build.output_root}/export")
