"""Build gene-disease edges from CTD, DisGeNET, JensenLab and PsyGeNET."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.datasets.genes import alias_lookup
from biograph.functions.numbers import round_half_even, to_integer, to_number
from biograph.functions.text import replace_literal
from biograph.operators.cleaning import nullify_matching, nullify_sentinel
from biograph.operators.mapping import Lookup, enrich
from biograph.operators.unions import union_all

EVIDENCE_CHANNELS = ("knowledge", "textmining", "experiment")


def filter_direct_evidence(ctd: DataFrame, *, compat: bool = False) -> DataFrame:
    """Return the CTD rows with direct evidence, excluding those only inferred from a chemical.

    With ``compat``, the colon in disease IDs is not replaced with an underscore.
    """
    disease_id = (
        F.col("disease_id") if compat else replace_literal("disease_id", ":", "_")
    )
    return ctd.filter(F.col("direct_evidence") != "").select(
        "file_name",
        "line_no",
        "gene_id",
        disease_id.alias("disease_id"),
        "disease_name",
        F.col("direct_evidence").alias("evidence"),
        F.col("pubmed_ids").alias("pubmed_evidence"),
    )


def ctd_edges(ctd: DataFrame, *, compat: bool = False) -> DataFrame:
    """Return one edge per CTD row with direct evidence."""
    return filter_direct_evidence(ctd, compat=compat).drop(
        "file_name", "line_no", "disease_name"
    )


def clean_database_table(table: DataFrame, *, compat: bool = False) -> DataFrame:
    """Replace ``NA`` with null; with ``compat``, also any string containing it, such as ``DNA``."""
    return nullify_matching(table, "NA") if compat else nullify_sentinel(table, "NA")


def public_evidence(
    network: DataFrame, genes: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Look up ``gene_id`` and ``disease_id`` for DisGeNET evidence rows by their surrogate keys."""
    lookups = {
        "gene_nid": genes.select("gene_nid", "gene_id"),
        "disease_nid": diseases.select("disease_nid", "disease_id"),
    }
    return enrich(network, lookups)


def linked_evidence(
    network: DataFrame, genes: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Return the rows of `public_evidence` with non-null gene and disease IDs."""
    has_both_ids = F.col("gene_id").isNotNull() & F.col("disease_id").isNotNull()
    return public_evidence(network, genes, diseases).filter(has_both_ids)


def filter_diseases_with_evidence(network: DataFrame, diseases: DataFrame) -> DataFrame:
    """Return all DisGeNET disease rows whose public ID has evidence under any surrogate key."""
    referenced_diseases = diseases.join(
        network.select("disease_nid").distinct(), "disease_nid"
    )
    return diseases.join(
        referenced_diseases.select("disease_id").distinct(), "disease_id"
    )


def disgenet_edges(
    network: DataFrame, genes: DataFrame, diseases: DataFrame
) -> DataFrame:
    """Return one edge per exported DisGeNET evidence row; an unmatched key yields a null ID."""
    # Cast explicitly, because numeric columns that contained NA were exported as strings.
    return public_evidence(network, genes, diseases).select(
        F.col("gene_id").try_cast("bigint").alias("gene_id"),
        "disease_id",
        F.col("score").try_cast("double").alias("score"),
        F.col("source_name").alias("source"),
        "association_type",
        to_integer("pmid").alias("pubmed_evidence"),
        F.col("sentence").alias("sentence_evidence"),
    )


def normalize_evidence_channel(
    records: DataFrame, evidence_type: str | None = None
) -> DataFrame:
    """Project a channel onto the common schema, using ``evidence_type`` as ``type`` if given."""
    return records.select(
        "gene_symbol",
        "disease_id",
        "disease_name",
        "source",
        round_half_even(to_number("confidence")).alias("confidence"),
        (F.col("type") if evidence_type is None else F.lit(evidence_type)).alias(
            "type"
        ),
    )


def union_evidence_channels(
    knowledge: DataFrame, textmining: DataFrame, experiment: DataFrame
) -> DataFrame:
    """Union the curated, text-mined and experimental evidence without resolving gene symbols."""
    channels = [
        normalize_evidence_channel(knowledge),
        normalize_evidence_channel(textmining, "textmining"),
        normalize_evidence_channel(experiment, "experiment"),
    ]
    return union_all(channels).withColumn(
        "disease_id", replace_literal("disease_id", ":", "_")
    )


def jensenlab_edges(
    knowledge: DataFrame,
    textmining: DataFrame,
    experiment: DataFrame,
    genes: DataFrame,
    *,
    compat: bool = False,
) -> DataFrame:
    """Return one edge per evidence row and matching gene; ``gene_id`` is null if none matches."""
    evidence = union_evidence_channels(knowledge, textmining, experiment)
    evidence = evidence.select(
        "gene_symbol", "source", "confidence", "type", "disease_id"
    )
    aliases = Lookup(alias_lookup(genes, compat=compat, among=evidence), "gene_symbol")
    return aliases.join(evidence, "gene_symbol", "left")


def normalize_psygenet_evidence(psygenet: DataFrame) -> DataFrame:
    """Normalize the prefix of PsyGeNET disease IDs from ``umls:`` to ``UMLS_``."""
    return psygenet.withColumn(
        "disease_id", replace_literal("disease_id", "umls:", "UMLS_")
    )


def psygene_edges(psygenet: DataFrame) -> DataFrame:
    """Return one edge per PsyGeNET row, with its counts of supporting abstracts."""
    return normalize_psygenet_evidence(psygenet).select(
        "gene_id",
        "psychiatric_disorder",
        F.col("abstracts").alias("evidence"),
        F.col("validated_abstracts").alias("validated_evidence"),
        "score",
        "disease_id",
    )
