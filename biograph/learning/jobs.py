"""Jobs that train a model on 80% of the data and hold out the rest for evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets.interactions import (
    GENE_PAIR,
    LINK_SCORE_COLUMNS,
    build_link_mapping,
)
from biograph.graph.edges import NETWORK_PAIR
from biograph.graph.tables import KnowledgeGraph
from biograph.learning.classifiers import classify_texts, predict_probabilities
from biograph.learning.embeddings import embed_nodes
from biograph.learning.recommenders import NUM_FACTORS, predict_links, recommend_items
from biograph.network.jobs import protein_network
from biograph.network.structure import Network
from biograph.operators.mapping import to_unordered_pairs
from biograph.plans.build import Build
from biograph.storage.scratch import materialize, tidy

NUM_FOLDS = 5


def is_held_out(*ids: str) -> Column:
    """Return whether a row is in the holdout set: its ids sum to a multiple of `NUM_FOLDS`."""
    return sum(F.col(name) % NUM_FOLDS for name in ids) % NUM_FOLDS == 0


@tidy
def classify_evidence_sentences(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Predict the association type from the sentence, for unlabelled and held-out evidence."""
    evidence = Build(spark, input_root, output_root).table("gene_disease_network")
    sentences = evidence.select("nid", "association_type", "sentence")
    sentences = sentences.filter(F.col("sentence") != "")
    is_train = F.col("association_type").isNotNull() & ~is_held_out("nid")
    predictions = classify_texts(
        sentences.filter(is_train),
        sentences.filter(~is_train),
        "sentence",
        "association_type",
    )
    return predictions.select(
        "nid", "association_type", F.col("predicted").alias("predicted_type")
    )


@tidy
def predict_link_support(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Predict from link scores the probability that a held-out gene pair has a curated report.

    Each evidence channel provides two features: its maximum score for the pair, and a flag for
    whether it has any evidence.
    """
    graph = KnowledgeGraph(spark, input_root, output_root)
    links = build_link_mapping(
        graph.feeds.records("string_links"), graph.protein_lookup, *LINK_SCORE_COLUMNS
    )
    max_scores = {
        name: F.coalesce(F.max(name), F.lit(0)) for name in LINK_SCORE_COLUMNS
    }
    features = max_scores | {
        f"has_{name}": score > 0 for name, score in max_scores.items()
    }
    curated = graph.curated_network.withColumn("confirmed", F.lit(True))
    pairs = materialize(
        to_unordered_pairs(links.mapped(), GENE_PAIR, NETWORK_PAIR, *LINK_SCORE_COLUMNS)
        .groupBy(*NETWORK_PAIR)
        .agg(*(feature.alias(name) for name, feature in features.items()))
        .join(curated, list(NETWORK_PAIR), "left")
        .fillna({"confirmed": False})
    )
    is_test = is_held_out(*NETWORK_PAIR)
    predictions = predict_probabilities(
        pairs.filter(~is_test), pairs.filter(is_test), list(features), "confirmed"
    )
    return predictions.select(*NETWORK_PAIR, "confirmed", "probability")


@tidy
def predict_interactions(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    limit: int = 10,
    hold_out: bool = True,
) -> DataFrame:
    """Predict each gene's most likely missing interaction partners from common neighbours.

    Set ``hold_out=False`` to train on the full network.
    """
    edges = KnowledgeGraph(spark, input_root, output_root).gene_network.select(
        *NETWORK_PAIR
    )
    train_df = edges.filter(~is_held_out(*NETWORK_PAIR)) if hold_out else edges
    predictions = predict_links(Network(train_df), limit)
    return predictions.toDF("gene_id", "position", "partner_id", "score")


@tidy
def recommend_gene_diseases(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    limit: int = 10,
    hold_out: bool = True,
    factors: int = NUM_FACTORS,
) -> DataFrame:
    """Recommend new diseases for each gene by factorizing the gene-disease association matrix.

    Set ``hold_out=False`` to train on all associations.
    """
    evidence = Build(spark, input_root, output_root).table("gene_disease_network")
    pairs = (
        evidence.select("gene_nid", "disease_nid")
        .toDF("user", "item")
        .dropna()
        .distinct()
    )
    train_df = pairs.filter(~is_held_out("user", "item")) if hold_out else pairs
    recommendations = recommend_items(materialize(train_df), limit, factors)
    return recommendations.toDF("gene_nid", "position", "disease_nid", "score")


@tidy
def protein_embeddings(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute 64-dimensional protein embeddings in which network neighbours are close together."""
    network = protein_network(KnowledgeGraph(spark, input_root))
    return embed_nodes(network).withColumnRenamed("node", "protein")
