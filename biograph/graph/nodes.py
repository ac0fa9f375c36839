"""Build the gene and disease node tables and their identifier mappings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.functions.identifiers import strip_ensembl_prefix
from biograph.functions.text import name_key, null_if_empty, split_literal
from biograph.operators.lists import concat_sorted_set
from biograph.operators.ranking import first_per_group
from biograph.operators.unions import union_all, union_tagged
from biograph.storage.scratch import materialize

DISEASE_KEY = ["origin", "disease_id"]


def gene_nodes(genes: DataFrame) -> DataFrame:
    """Return one row per gene, with its first record's attributes and all of its external ids."""
    attributes = ["gene_symbol", "gene_name", "chromosome", "type_of_gene"]
    first_record = first_per_group(
        genes.select("gene_id", *attributes),
        ["gene_id"],
        list(map(F.asc_nulls_last, attributes)),
    )
    external_ids = genes.groupBy("gene_id").agg(
        concat_sorted_set(strip_ensembl_prefix("ensembl_id"), "|").alias("ensembl_ids"),
        concat_sorted_set("hgnc_id", "|").alias("hgnc_ids"),
    )
    return first_record.join(external_ids, "gene_id")


def disease_names(mentions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per origin and non-empty ``disease_id``, with its minimum non-empty name."""
    return _aggregate_by_disease(mentions)


def disease_nodes(mentions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `disease_names` that have edges, with ``edge_rows`` summed over their mentions."""
    return _aggregate_by_disease(mentions, "edge_rows").filter(F.col("edge_rows") > 0)


def disease_concepts(names: DataFrame) -> DataFrame:
    """Assign the same ``concept_id`` to diseases whose names differ only in case and punctuation.

    A disease without a usable name falls back to its own ``disease_id``.
    """
    keyed = materialize(
        names.select(*DISEASE_KEY, name_key("disease_name").alias("name_key"))
    )
    concepts = keyed.groupBy("name_key").agg(
        F.min("disease_id").alias("concept_id"),
        F.size(F.collect_set("origin")).alias("origin_count"),
    )
    return keyed.join(materialize(concepts), "name_key", "left").select(
        *keyed.columns,
        F.coalesce("concept_id", "disease_id").alias("concept_id"),
        F.coalesce("origin_count", F.lit(1)).cast("bigint").alias("origin_count"),
    )


def identifier_crosswalk(
    genes: DataFrame, network_proteins: DataFrame, gene_proteins: DataFrame
) -> DataFrame:
    """Return each gene's distinct, non-empty ``identifier`` values across six namespaces."""

    def select_identifiers(
        df: DataFrame, namespace: str, identifier: Column
    ) -> DataFrame:
        return df.select("gene_id", F.lit(namespace), identifier).toDF(*columns)

    columns = ["gene_id", "namespace", "identifier"]
    wide_ids = genes.select(
        "gene_id",
        F.col("gene_symbol").alias("symbol"),
        strip_ensembl_prefix("ensembl_id").alias("ensembl"),
        F.col("hgnc_id").alias("hgnc"),
    )
    identifiers = [
        wide_ids.unpivot("gene_id", None, "namespace", "identifier"),
        select_identifiers(
            genes, "accession", F.explode(split_literal("protein_accession", "|"))
        ),
        select_identifiers(network_proteins, "string", F.col("string_id")),
        select_identifiers(gene_proteins, "uniprot", F.col("uniprot_id")),
    ]
    return union_all(identifiers).filter(F.col("identifier") != "").distinct()


def _aggregate_by_disease(
    mentions: Mapping[str, DataFrame], *sum_columns: str
) -> DataFrame:
    columns = ["disease_id", "disease_name", *sum_columns]
    sums = (F.sum(name).alias(name) for name in sum_columns)
    return (
        union_tagged(
            {origin: df.select(columns) for origin, df in mentions.items()}, "origin"
        )
        .filter(F.col("disease_id") != "")
        .groupBy(*DISEASE_KEY)
        .agg(F.min(null_if_empty("disease_name")).alias("disease_name"), *sums)
    )
