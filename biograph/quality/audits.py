"""Data quality audits for records that ID mapping drops, maps ambiguously or leaves orphaned."""

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets import interactions
from biograph.datasets.diseases import EVIDENCE_CHANNELS, union_evidence_channels
from biograph.datasets.genes import build_symbol_lookup
from biograph.datasets.interactions import GENE_PAIR, PARTICIPANTS
from biograph.functions.numbers import total
from biograph.functions.text import ascii_lower, split_literal
from biograph.graph.tables import INTERACTION_TABLES, KnowledgeGraph
from biograph.operators.lists import concat_in_order
from biograph.operators.profiling import compare_multisets
from biograph.operators.unions import union_tagged
from biograph.plans.build import Build
from biograph.plans.steps import NODES, STEP_BY_TABLE, STEPS
from biograph.session import run_concurrently
from biograph.storage.scratch import materialize

# Gene ID columns, by table, that are copied from the feed without a referential integrity check.
_UNVALIDATED_ID_COLUMNS = {
    "ctd_target_disease": ("gene_id",),
    "disgenet_target_disease": ("gene_id",),
    "psygene_target_disease": ("gene_id",),
    "biogrid_target_target": GENE_PAIR,
}


def compat_differences(spark: SparkSession, input_root: str) -> DataFrame:
    """Count the rows added to and removed from each edge table when compat mode is disabled."""
    corrected_build = Build(spark, input_root)
    compat_build = Build(spark, corrected_build.feeds, compat=True)
    affected_tables = [
        step.name
        for step in STEPS
        if step.stage != NODES
        and (
            step.has_compat or any(STEP_BY_TABLE[dep].has_compat for dep in step.needs)
        )
    ]

    def compare_table(name: str) -> DataFrame:
        return compare_multisets(corrected_build.table(name), compat_build.table(name))

    diffs = run_concurrently(
        spark, (partial(compare_table, name) for name in affected_tables)
    )
    return union_tagged(
        dict(zip(affected_tables, diffs, strict=True)), "table_name"
    ).toDF(
        "table_name", "corrected_rows", "compat_rows", "only_corrected", "only_compat"
    )


def mapping_loss(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Count the interactions each source loses or gains when mapped to gene IDs."""
    graph = KnowledgeGraph(spark, input_root, output_root)
    read_records = graph.feeds.records
    genes = graph.table("entrez_genes")
    mappings = {
        "human_interactome": interactions.build_interactome_mapping(
            read_records("interactome"), genes
        ),
        "pathwaycommons": interactions.build_pathway_mapping(
            read_records("pathwaycommons"), genes
        ),
        "string": interactions.build_link_mapping(
            read_records("string_links"), graph.protein_lookup
        ),
    }
    losses = run_concurrently(spark, (mapping.losses for mapping in mappings.values()))
    return union_tagged(dict(zip(mappings, losses, strict=True)), "origin")


def unresolved_names(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """List unresolved gene names, suggesting a gene ID when there is exactly one near match.

    A gene is a near match if one of its aliases equals the name after trimming spaces and
    lowercasing ASCII characters.
    """
    graph = KnowledgeGraph(spark, input_root, output_root)
    read_records = graph.feeds.records
    aliases = materialize(graph.alias_lookup)
    symbols = build_symbol_lookup(graph.table("entrez_genes"))
    channels = union_evidence_channels(*map(read_records, EVIDENCE_CHANNELS))
    participants = F.explode(F.array(*PARTICIPANTS))
    unresolved_by_source = {
        "jensenlab": _find_unmatched_names(channels.select("gene_symbol"), aliases),
        "pathwaycommons": _find_unmatched_names(
            read_records("pathwaycommons").select(participants), symbols
        ),
        "string": _find_unmatched_names(
            graph.table("string_proteins").select("gene_symbol"), symbols
        ),
    }
    near_matches = aliases.groupBy(_normalize_name("gene_symbol")).agg(
        F.count_distinct("gene_id").alias("near_genes"),
        F.min("gene_id").alias("gene_id"),
    )
    unresolved = union_tagged(unresolved_by_source, "origin")
    return (
        unresolved.select("*", _normalize_name("name"))
        .join(near_matches, "folded", "left")
        .select(
            *unresolved.columns,
            F.coalesce("near_genes", F.lit(0)).alias("near_genes"),
            F.when(F.col("near_genes") == 1, F.col("gene_id")).alias(
                "suggested_gene_id"
            ),
        )
    )


def ambiguous_aliases(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Find aliases that map to multiple genes and therefore fan out evidence rows in joins."""
    graph = KnowledgeGraph(spark, input_root, output_root)
    genes = graph.table("entrez_genes")
    aliases = materialize(graph.alias_lookup.filter(F.col("gene_symbol") != ""))
    gene_counts = aliases.groupBy("gene_symbol").agg(F.count("*").alias("gene_count"))
    ambiguous = materialize(gene_counts.filter(F.col("gene_count") > 1))
    alias_genes = aliases.join(ambiguous, "gene_symbol")
    alias_genes = alias_genes.withColumn("gene_ids", F.col("gene_id").cast("string"))
    gene_id_lists = concat_in_order(
        alias_genes, ambiguous.columns, "gene_ids", "gene_id", "|"
    )
    primary_counts = (
        build_symbol_lookup(genes)
        .groupBy("gene_symbol")
        .agg(F.count("*").alias("primary_count"))
    )
    return (
        gene_id_lists.join(primary_counts, "gene_symbol", "left")
        .fillna({"primary_count": 0})
        .withColumnRenamed("gene_symbol", "name")
    )


def dangling_gene_ids(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Find gene IDs referenced by edges but missing from the gene table, with a reason for each."""
    build = Build(spark, input_root, output_root)
    referenced_ids = {
        name: build.table(name).select(
            F.explode(F.array_distinct(F.array(*id_cols))).alias("gene_id")
        )
        for name, id_cols in _UNVALIDATED_ID_COLUMNS.items()
    }
    edge_counts = (
        union_tagged(referenced_ids, "table_name")
        .dropna()
        .groupBy("table_name", "gene_id")
        .count()
    )
    table_gene_ids = build.table("entrez_genes").select("gene_id").distinct()
    feed_gene_ids = build.feeds.records("gene_info").select(
        "gene_id", F.lit(True).alias("in_feed")
    )
    reason = F.when(F.col("in_feed"), "no_ensembl_id").otherwise("unknown")
    return (
        edge_counts.join(table_gene_ids, "gene_id", "left_anti")
        .join(feed_gene_ids.distinct(), "gene_id", "left")
        .select(
            "table_name",
            "gene_id",
            F.col("count").alias("edge_rows"),
            reason.alias("reason"),
        )
    )


def source_overlap(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Compute pairwise edge overlap and Jaccard similarity for the four interaction sources."""

    def build_overlap_stats(origin_a: str, origin_b: str) -> Column:
        origins = split_literal("origins", "|")
        in_a = F.array_contains(origins, origin_a)
        in_b = F.array_contains(origins, origin_b)
        edges_a, edges_b, shared_edges, union_edges = (
            total(F.when(condition, F.col("count")))
            for condition in (in_a, in_b, in_a & in_b, in_a | in_b)
        )
        return F.struct(
            F.lit(origin_a).alias("origin_a"),
            F.lit(origin_b).alias("origin_b"),
            edges_a.alias("edges_a"),
            edges_b.alias("edges_b"),
            shared_edges.alias("shared_edges"),
            F.try_divide(shared_edges, union_edges).alias("jaccard"),
        )

    network = KnowledgeGraph(spark, input_root, output_root).gene_network
    pair_stats = F.array(
        *(
            build_overlap_stats(*pair)
            for pair in combinations(sorted(INTERACTION_TABLES), 2)
        )
    )
    return (
        network.groupBy("origins")
        .count()
        .agg(pair_stats.alias("pairs"))
        .select(F.inline("pairs"))
    )


def _find_unmatched_names(mentions: DataFrame, lookup: DataFrame) -> DataFrame:
    mention_counts = (
        mentions.toDF("name")
        .dropna()
        .groupBy("name")
        .agg(F.count("*").alias("mentions"))
    )
    known_names = lookup.select(F.col("gene_symbol").alias("name")).distinct()
    return mention_counts.join(known_names, "name", "left_anti")


def _normalize_name(name: str) -> Column:
    return ascii_lower(F.trim(name)).alias("folded")
