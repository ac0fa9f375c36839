"""Network analyses of the merged gene network, the curated network and the protein network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets.interactions import GENE_PAIR
from biograph.graph.edges import NETWORK_PAIR
from biograph.graph.tables import KnowledgeGraph
from biograph.network import neighbourhoods
from biograph.network.betweenness import (
    CONFIDENCE,
    ERROR,
    estimate_betweenness,
    pivots_needed,
)
from biograph.network.communities import MIN_GAIN, find_communities
from biograph.network.components import connected_components
from biograph.network.cores import compute_core_numbers
from biograph.network.loops import find_strongly_connected_components
from biograph.network.modules import compute_group_modules
from biograph.network.paths import find_nearest_sources
from biograph.network.proximity import NUM_RANDOM_SAMPLES, compute_proximity_scores
from biograph.network.structure import Network
from biograph.network.walks import pagerank, random_walk_with_restart
from biograph.session import run_concurrently
from biograph.storage.scratch import materialize, tidy

# Pathway edge types that do not indicate which gene acts on which.
UNDIRECTED_TYPES = ("interacts-with", "in-complex-with")


def build_merged_network(graph: KnowledgeGraph) -> Network:
    """Build the gene network from the union of the four interaction sources."""
    return Network(graph.gene_network.select(*NETWORK_PAIR))


def protein_network(graph: KnowledgeGraph) -> Network:
    """Build the protein network from the scored feed, with no score threshold."""
    return Network(materialize(graph.protein_network))


@tidy
def gene_components(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Split the merged gene network into its connected components."""
    network = build_merged_network(KnowledgeGraph(spark, input_root, output_root))
    return connected_components(network.edges).toDF(
        "gene_id", "component_id", "component_size"
    )


@tidy
def gene_pagerank(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    iterations: int = 20,
) -> DataFrame:
    """Compute each gene's PageRank centrality in the merged network."""
    network = build_merged_network(KnowledgeGraph(spark, input_root, output_root))
    return pagerank(network, iterations).withColumnRenamed("node", "gene_id")


@tidy
def approx_gene_betweenness(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    error: float = ERROR,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Estimate each gene's betweenness centrality in the merged network.

    At the given ``confidence``, the absolute error is at most ``error`` times the squared number of
    genes. The per-gene ``error_bound`` is usually much lower. Halving ``error`` quadruples the cost.
    """
    network = build_merged_network(KnowledgeGraph(spark, input_root, output_root))
    estimates = estimate_betweenness(
        network, pivots_needed(error, confidence), confidence
    )
    return estimates.withColumnRenamed("node", "gene_id")


@tidy
def hops_to_drug_targets(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Compute the hop distance from each gene to the nearest approved drug target."""
    graph = KnowledgeGraph(spark, input_root, output_root)
    network, targets = run_concurrently(
        spark,
        [
            lambda: build_merged_network(graph),
            lambda: materialize(graph.approved_targets),
        ],
    )
    nearest = find_nearest_sources(network, targets.toDF("node"))
    return nearest.toDF("gene_id", "hops", "nearest_target")


@tidy
def disease_target_proximity(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    draws: int = NUM_RANDOM_SAMPLES,
) -> DataFrame:
    """Score the proximity of drug targets to disease genes against a degree-matched baseline.

    Diseases are identified by shared concept. A disease's targets are the genes its drugs act on,
    and its disease genes are those with evidence from any other source. A strongly negative
    ``z_score`` means its drugs act close to its causal genes. Diseases with no path between their
    genes and targets are omitted.
    """
    graph = KnowledgeGraph(spark, input_root, output_root)
    network, evidence = run_concurrently(
        spark,
        [lambda: build_merged_network(graph), lambda: materialize(graph.concept_genes)],
    )
    is_target = F.col("is_indication")
    has_other_evidence = ~is_target | (F.col("origin_count") > 1)
    disease_genes, targets = (
        evidence.filter(condition).select("concept_id", "gene_id").toDF("topic", "node")
        for condition in (has_other_evidence, is_target)
    )
    scores = compute_proximity_scores(network, disease_genes, targets, draws=draws)
    return scores.withColumnsRenamed(
        {"topic": "concept_id", "anchors": "disease_genes", "probes": "drug_targets"}
    )


@tidy
def disorder_propagation(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Score genes per psychiatric disorder by random walk with restart from its known genes."""
    graph = KnowledgeGraph(spark, input_root, output_root)
    weight = F.col("best_score").cast("double").alias("weight")
    edges = graph.scored_network.filter(F.col("best_score") > 0).select(
        *NETWORK_PAIR, weight
    )
    seeds = graph.table("psygene_target_disease").select(
        "psychiatric_disorder", "gene_id"
    )
    network = Network(materialize(edges))
    scores = random_walk_with_restart(
        network, seeds.dropna().distinct().toDF("topic", "node"), iterations
    )
    return scores.filter(F.col("score") > 0).toDF(*seeds.columns, "is_seed", "score")


@tidy
def disease_modules(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Measure whether each disease's genes form one connected module in the curated network."""
    graph = KnowledgeGraph(spark, input_root, output_root)
    memberships = graph.associations.select("disease_id", "gene_id").toDF(
        "group", "node"
    )
    modules = compute_group_modules(Network(graph.curated_network), memberships)
    return modules.withColumnsRenamed({"group": "disease_id", "nodes": "genes"})


@tidy
def identifier_clusters(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Cluster genes that share identifiers, directly or transitively, as possible duplicates.

    Each gene is linked only to the smallest gene ID for each of its identifiers, which yields the
    same components as linking all pairs.
    """
    crosswalk = materialize(
        KnowledgeGraph(spark, input_root, output_root).identifier_crosswalk
    )
    identifier_key = ["namespace", "identifier"]
    identifier_stats = crosswalk.groupBy(*identifier_key).agg(
        F.min("gene_id").alias("first"), F.count("*").alias("genes")
    )
    shared_ids = crosswalk.join(
        materialize(identifier_stats.filter(F.col("genes") > 1)), identifier_key
    )
    edges = (
        shared_ids.filter(F.col("first") != F.col("gene_id"))
        .select("first", "gene_id")
        .distinct()
    )
    return connected_components(materialize(edges)).toDF(
        "gene_id", "cluster_id", "cluster_size"
    )


@tidy
def pathway_feedback_loops(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Find feedback loops as strongly connected components of the directed pathway network.

    A loop is identified by its smallest gene ID. ``regulators`` and ``regulated`` are a gene's
    in-degree and out-degree within its loop.
    """
    edges = KnowledgeGraph(spark, input_root, output_root).table(
        "pathwaycommons_target_target"
    )
    directed = edges.filter(~F.col("association_type").isin(*UNDIRECTED_TYPES))
    arcs = directed.select(*GENE_PAIR).filter(
        F.col(GENE_PAIR[0]) != F.col(GENE_PAIR[1])
    )
    members = find_strongly_connected_components(materialize(arcs.distinct()))
    return members.toDF("gene_id", "loop_id", "loop_size", "regulators", "regulated")


@tidy
def protein_triangles(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute each protein's triangle count and clustering coefficient, a sign of complexes."""
    network = protein_network(KnowledgeGraph(spark, input_root))
    return neighbourhoods.count_triangles(network).withColumnRenamed("node", "protein")


@tidy
def protein_core_numbers(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute each protein's k-core number to distinguish the dense core from the periphery."""
    network = protein_network(KnowledgeGraph(spark, input_root))
    return compute_core_numbers(network).withColumnRenamed("node", "protein")


@tidy
def protein_communities(
    spark: SparkSession, input_root: str, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Detect densely connected protein communities, which are likely functional modules."""
    communities = find_communities(
        protein_network(KnowledgeGraph(spark, input_root)), min_gain
    )
    return communities.toDF("protein", "degree", "community_id", "community_size")


@tidy
def approx_two_hop_reach(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the number of proteins within two hops of each protein."""
    network = protein_network(KnowledgeGraph(spark, input_root))
    return neighbourhoods.estimate_two_hop_reach(network).withColumnRenamed(
        "node", "protein"
    )


@tidy
def similar_proteins(
    spark: SparkSession, input_root: str, threshold: float = 0.5, min_degree: int = 5
) -> DataFrame:
    """Find protein pairs with similar neighbour sets, suggesting shared function or a duplicate."""
    network = protein_network(KnowledgeGraph(spark, input_root))
    pairs = neighbourhoods.find_similar_nodes(network, threshold, min_degree)
    return pairs.withColumnsRenamed({"node_a": "protein_a", "node_b": "protein_b"})
