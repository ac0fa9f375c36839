"""Disease-level reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biograph.functions.numbers import to_integer
from biograph.graph.tables import KnowledgeGraph
from biograph.network.structure import Network
from biograph.operators.overlaps import find_top_overlaps
from biograph.operators.ranking import top_n_per_group
from biograph.storage.scratch import materialize, materialize_all, tidy


def top_disease_genes(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the top genes per disease concept, ranked by source count, then evidence count."""
    evidence = KnowledgeGraph(spark, input_root, output_root).concept_genes
    order_by = [F.desc("origin_count"), F.desc("evidence_rows"), "gene_id"]
    top_genes = top_n_per_group(evidence, ["concept_id"], order_by, limit)
    return top_genes.select(
        "concept_id", "position", "gene_id", "origin_count", "evidence_rows"
    )


@tidy
def disease_similarity(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Find the most similar diseases for each disease by Jaccard similarity of their gene sets."""
    associations = materialize(
        KnowledgeGraph(spark, input_root, output_root).associations
    )
    gene_counts = materialize(
        associations.groupBy("disease_id").agg(F.count("*").alias("genes"))
    )
    associations_with_counts = associations.join(gene_counts, "disease_id")
    disease_key = F.struct("disease_id", "genes")

    def compute_jaccard(overlap: Column, other_size: Column) -> Column:
        return overlap / (F.col("owner.genes") + other_size - overlap)

    top_matches = find_top_overlaps(
        associations_with_counts.select(disease_key, "gene_id", F.lit(1)).toDF(
            "owner", "item", "weight"
        ),
        associations_with_counts.toDF("candidate", "item", "size"),
        gene_counts.select(disease_key, "disease_id").toDF("owner", "candidate"),
        limit,
        ranking=lambda overlap, other_size: [-compute_jaccard(overlap, other_size)],
    )
    return top_matches.select(
        "owner.disease_id",
        "position",
        F.col("candidate").alias("other_disease_id"),
        F.col("overlap").alias("shared_genes"),
        compute_jaccard(F.col("overlap"), F.col("size")).alias("jaccard"),
    )


@tidy
def candidate_disease_genes(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """Rank candidate genes for each disease by their number of curated links to its known genes.

    Ties are broken by lowest degree, since links from a low-degree gene are more informative.
    """
    graph = KnowledgeGraph(spark, input_root, output_root)
    known_genes, edges = materialize_all(
        graph.associations.select("disease_id", "gene_id"), graph.curated_network
    )
    network = Network(edges)
    top_candidates = find_top_overlaps(
        known_genes.select("*", F.lit(1)).toDF("owner", "item", "weight"),
        network.arcs.join(network.nodes, "node").toDF("candidate", "item", "size"),
        known_genes.toDF("owner", "candidate"),
        limit,
    ).toDF("disease_id", "gene_id", "degree", "linked_genes", "position")
    return top_candidates.select(
        "disease_id", "position", "gene_id", "linked_genes", "degree"
    )


def evidence_timeline(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Count evidence rows, publications, and new and cumulative genes per disease and year."""
    evidence = KnowledgeGraph(spark, input_root, output_root).linked_evidence
    dated_evidence = evidence.withColumn(
        "pub_year", F.col("pub_year").try_cast("bigint")
    )
    dated_evidence = dated_evidence.dropna(subset="pub_year")
    group_keys = ["disease_id", "pub_year"]
    yearly_counts = dated_evidence.groupBy(*group_keys).agg(
        F.count("*").alias("evidence_rows"),
        F.count_distinct(to_integer("pmid")).alias("publications"),
    )
    first_years = dated_evidence.groupBy("disease_id", "gene_id").agg(
        F.min("pub_year").alias("pub_year")
    )
    new_gene_counts = first_years.groupBy(*group_keys).agg(
        F.count("*").alias("new_genes")
    )
    timeline = yearly_counts.join(new_gene_counts, group_keys, "left").fillna(
        {"new_genes": 0}
    )
    # After aggregation there is one row per disease and year, so window partitions stay small.
    cumulative_window = Window.partitionBy("disease_id").orderBy("pub_year")
    return timeline.withColumn(
        "genes_so_far", F.sum("new_genes").over(cumulative_window)
    )
