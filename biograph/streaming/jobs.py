"""Streaming jobs. Each returns its output table after processing all available input.

No job uses a watermark, because duplicates and late data must be handled correctly however late
they arrive. Results are therefore independent of arrival order, batch sizes and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets import drug_targets
from biograph.datasets.diseases import filter_direct_evidence, linked_evidence
from biograph.datasets.interactions import (
    ENSEMBL_PAIR,
    is_human_interaction,
    string_edges,
)
from biograph.functions.numbers import null_if_nan
from biograph.plans.build import Build
from biograph.streaming.runner import StreamJob, deduplicate_stream


def stream_ctd_ingest(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest toxicogenomics (CTD) lines as edges that are traceable to their source line."""
    job = StreamJob(spark, "ctd_edges", input_root, output_root, interval)
    lines = job.lines("ctd")
    return job.append(
        filter_direct_evidence(lines.records()).drop("disease_name"), lines.rejects()
    )


def stream_string_edges(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Map incoming protein links to gene-gene edges using the static gene and protein tables."""
    job = StreamJob(spark, "string_edges", input_root, output_root, interval)
    build = Build(spark, job.feeds, output_root)
    genes = build.table("entrez_genes")
    proteins = build.table("string_proteins")
    return job.append(string_edges(job.table("string_links"), genes, proteins))


def stream_interactome_dedupe(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate ordered Ensembl pairs across overlapping files and append the new ones."""
    job = StreamJob(spark, "interactome_pairs", input_root, output_root, interval)
    pairs = job.lines("interactome").records().select(*ENSEMBL_PAIR)
    return job.append(deduplicate_stream(pairs, ENSEMBL_PAIR))


def stream_target_records(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert one record per drug target from key-value lines that may arrive out of order.

    A record is held in streaming state until the line with the target's ID arrives.
    """
    job = StreamJob(spark, "target_records", input_root, output_root, interval)
    attribute = F.col("attribute")
    value = F.col("value")
    is_protein_list = attribute == drug_targets.PROTEINS
    is_indication = attribute == drug_targets.INDICATION
    disease_lines = job.lines("ttd_disease").records().filter(~is_protein_list)
    protein_lines = job.lines("ttd_uniprot").records().filter(is_protein_list)
    lines = disease_lines.unionByName(protein_lines, allowMissingColumns=True).dropna(
        subset="target"
    )
    dedup_keys = ["target", "attribute", "value", "label"]
    records = (
        deduplicate_stream(lines.select(*dedup_keys), dedup_keys)
        .groupBy("target")
        .agg(
            F.bool_or(attribute == drug_targets.TARGET_ID).alias("identified"),
            F.min(F.when(attribute == drug_targets.TARGET_NAME, value)).alias(
                "gene_name"
            ),
            F.min(F.when(is_protein_list, value)).alias("protein_list"),
            F.count_if(is_indication).alias("indications"),
            F.count_if(is_indication & (value == drug_targets.APPROVED)).alias(
                "approved_indications"
            ),
        )
    )
    return job.upsert(records.filter("identified").drop("identified"), ["target"])


def stream_monthly_interactions(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count curated reports per month and source, deduplicated by interaction ID."""
    job = StreamJob(spark, "monthly_interactions", input_root, output_root, interval)
    reports = job.table("biogrid").select(
        "interaction_id",
        F.trunc(F.col("curated_at").cast("date"), "month").alias("month"),
        F.coalesce(F.nullif("source_database", F.lit("-")), F.lit("unknown")).alias(
            "source"
        ),
        is_human_interaction().alias("human"),
    )
    counts = (
        deduplicate_stream(reports.dropna(subset="month"), ["interaction_id"])
        .groupBy("month", "source")
        .agg(F.count("*").alias("reports"), F.count_if("human").alias("human_reports"))
    )
    return job.upsert(counts, ["month", "source"])


def stream_association_upsert(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate incoming evidence into one summary row per gene-disease pair."""
    job = StreamJob(spark, "associations", input_root, output_root, interval)
    build = Build(spark, job.feeds, output_root)
    genes = build.table("gene_attributes")
    diseases = build.table("disease_attributes")
    pair_keys = ["gene_id", "disease_id"]
    # Metric name -> (per-row expression, aggregate function that merges partial results).
    metrics = {
        "evidence_rows": (F.lit(1), F.sum),
        "best_score": (null_if_nan("score"), F.max),
        "first_year": (F.col("pub_year"), F.min),
        "last_year": (F.col("pub_year"), F.max),
    }
    agg_exprs = [agg_fn(name).alias(name) for name, (_, agg_fn) in metrics.items()]

    def aggregate_evidence(evidence: DataFrame) -> DataFrame:
        metrics_df = evidence.withColumns(
            {name: expr for name, (expr, _) in metrics.items()}
        )
        aggregated_df = metrics_df.groupBy("gene_nid", "disease_nid").agg(*agg_exprs)
        return linked_evidence(aggregated_df, genes, diseases).select(
            *pair_keys, *metrics
        )

    return job.accumulate(
        job.table("gene_disease_network"), pair_keys, aggregate_evidence, agg_exprs
    )
