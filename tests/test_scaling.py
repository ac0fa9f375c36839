"""Test that query plans stay parallel with skewed keys and lookups too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from biograph.datasets import diseases, drug_targets, genes, interactions
from biograph.feeds.readers import open_feeds
from biograph.graph.tables import KnowledgeGraph
from biograph.operators.mapping import EdgeMapping, Lookup
from biograph.operators.ranking import add_row_number, rank_max_ties
from biograph.plans.build import Build
from biograph.session import create_literal_df
from tests.support.compare import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    settings,
)

NUM_ROWS = 120_000

# Simulate cluster scale: disable broadcast joins and shrink partitions to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def facts(spark):
    """Yield a DataFrame with a unique ``id`` and a skewed ``key`` (``0`` for a third of the rows)."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000).cast("string")
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture
def keys(spark):
    return spark.range(1_000).withColumn("key", F.col("id").cast("string"))


def assert_balanced_partitions(df, expected_count=NUM_ROWS):
    """Assert that the row count matches and no partition holds more than 10% of the rows."""
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].value_counts()
    )
    assert sum(partition_sizes.field("counts").to_pylist()) == expected_count
    assert max(partition_sizes.field("counts").to_pylist()) <= expected_count / 10


def test_string_edges_uses_skew_join_for_both_endpoints(facts, keys):
    links_df = facts.selectExpr(
        "key AS protein1", "key AS protein2", "id AS combined_score"
    )
    genes_df = keys.selectExpr("id AS gene_id", "key AS gene_symbol")
    proteins_df = keys.selectExpr("key AS gene_symbol", "key AS string_id")
    edges_df = interactions.string_edges(links_df, genes_df, proteins_df)
    assert get_executed_plan(edges_df).count("skew=true") == 2
    assert_balanced_partitions(edges_df)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_edge_mapping_splits_symbol_shared_by_many_genes(
    spark, facts, keys, broadcast_bytes
):
    lookup_df = keys.selectExpr("'shared' AS key", "id").union(keys.select("key", "id"))
    links_df = facts.filter("id < 500").selectExpr(
        *(f"if(id = 0, 'shared', key) {e}" for e in "ab")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_balanced_partitions(
            EdgeMapping(links_df, ("a", "b"), lookup_df, "key", "id").mapped(),
            1_000_499,
        )


def test_streaming_lookup_with_duplicate_keys_matches_plain_join(spark, tmp_path):
    lookup_rows = [("a", i % 70) for i in range(100)] + [("b", 1), *[(None, 2)] * 100]
    lookup_df = create_literal_df(spark, lookup_rows, "key string, id int")
    facts_df = create_literal_df(spark, zip(["a", "a", "b", "c", None]), "key string")
    facts_df.write.parquet(source_path := str(tmp_path / "facts"))
    stream_df = spark.readStream.schema(facts_df.schema).parquet(source_path)
    writer = Lookup(lookup_df, "key").join(stream_df, "key", "left").writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "state")).trigger(
        availableNow=True
    )
    writer.start(sink_path := str(tmp_path / "joined")).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(sink_path),
        collect_rows(facts_df.join(lookup_df, "key", "left")),
    )


def test_jensenlab_edges_splits_skewed_gene_symbol(facts, keys):
    string_cols = ("disease_id", "disease_name", "source", "type", "confidence")
    lines_df = facts.selectExpr(
        "key AS gene_symbol", *(f"string(id) AS {name}" for name in string_cols)
    )
    identifier_cols = ("gene_symbol", "alternative_symbols", "protein_accession")
    genes_df = keys.selectExpr(
        "id AS gene_id", *(f"key AS {name}" for name in identifier_cols)
    )
    assert_balanced_partitions(
        diseases.jensenlab_edges(
            lines_df, lines_df.limit(0), lines_df.limit(0), genes_df
        )
    )


def test_gene_table_splits_symbol_with_many_hgnc_ids(spark, facts, keys, example_root):
    feeds = open_feeds(spark, example_root)
    literal_cols = dict.fromkeys(
        feeds.records("gene_info").drop("gene_id").columns, F.lit("Ensembl:E1")
    )
    gene_info_df = (
        facts.filter("id < 120").selectExpr("id AS gene_id").withColumns(literal_cols)
    )
    hgnc_df = keys.selectExpr("key AS hgnc_id", "'Ensembl:E1' AS symbol")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert_balanced_partitions(
            genes.gene_table(gene_info_df, hgnc_df, feeds.records("gene2accession"))
        )


def test_disease_nodes_scans_each_feed_once(spark, sample_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(KnowledgeGraph(spark, sample_root).disease_nodes)
    scanned_feeds = re.findall(r"EqualTo\(feed,(\w+)\)", plan)
    assert "ctd" in scanned_feeds
    assert len(scanned_feeds) == len(set(scanned_feeds))


def test_ttd_edges_splits_skewed_target(facts, keys):
    def make_attribute_df(source_df, attribute):
        return source_df.selectExpr(
            "key AS target",
            f"'{attribute}' AS attribute",
            "string(id) AS value",
            "'x' AS label",
        )

    attributes_df = make_attribute_df(keys, "TARGETID").union(
        make_attribute_df(facts, "INDICATI")
    )
    assert_balanced_partitions(
        drug_targets.ttd_edges(attributes_df, make_attribute_df(keys, "UNIPROID"))
    )


def test_ranking_distributes_skewed_group_across_partitions(facts):
    assert_balanced_partitions(add_row_number(facts, ["key"], ["id"], "number"))
    assert_balanced_partitions(
        rank_max_ties(facts.withColumn("tied", F.lit(1)), ["key"], "tied", "rank")
    )


def test_biogrid_edges_applies_partial_window_limit_before_shuffle(spark, sample_root):
    plan = get_executed_plan(
        interactions.biogrid_edges(open_feeds(spark, sample_root).records("biogrid"))
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lines_are_split_once_in_jvm_without_shuffle(spark, sample_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            diseases.ctd_edges(open_feeds(spark, sample_root).records("ctd"))
        )
    assert plan.count("split(") == 1
    assert "EqualTo(feed,ctd)" in plan
    assert not re.search("Exchange|Python", plan)


def test_feed_derived_lookups_skip_accession_aggregation(spark, sample_root):
    symbols_df = genes.build_symbol_lookup(
        Build(spark, sample_root).table("entrez_genes")
    )
    assert get_executed_plan(symbols_df).count("FileScan") == 1
    assert "collect_list" not in get_executed_plan(
        KnowledgeGraph(spark, sample_root).alias_lookup
    )
