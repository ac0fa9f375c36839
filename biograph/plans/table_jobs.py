"""One job for each output table of the build.

Each job reads the feeds in ``input_root``, overwrites its table under ``output_root`` and returns
the stored rows. Missing stage-0 dependencies are built first. The transformation logic is in
`biograph.datasets`.
"""

from pyspark.sql import DataFrame, SparkSession

from biograph.plans.build import Build


def entrez_genes(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build the gene table from Entrez gene records, HGNC symbols and protein accessions."""
    return Build(spark, input_root, output_root).refresh("entrez_genes")


def uniprot_proteins(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build the protein node table."""
    return Build(spark, input_root, output_root).refresh("uniprot_proteins")


def string_proteins(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build the lookup table from gene symbols to STRING proteins."""
    return Build(spark, input_root, output_root).refresh("string_proteins")


def ctd_target_disease(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build gene-disease edges from CTD associations with direct evidence."""
    return Build(spark, input_root, output_root).refresh("ctd_target_disease")


def disgenet_target_disease(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build gene-disease edges from the DisGeNET export, keyed by public ids."""
    return Build(spark, input_root, output_root).refresh("disgenet_target_disease")


def jensenlab_target_disease(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build gene-disease edges from three JensenLab channels, resolving all gene name types."""
    return Build(spark, input_root, output_root).refresh("jensenlab_target_disease")


def psygene_target_disease(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build gene-disease edges for psychiatric disorders from PsyGeNET."""
    return Build(spark, input_root, output_root).refresh("psygene_target_disease")


def ttd_target_disease(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build protein-disease edges, with trial phase and disease code, from TTD records."""
    return Build(spark, input_root, output_root).refresh("ttd_target_disease")


def biogrid_target_target(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build human gene-gene edges from the highest-scoring BioGRID record for each pair."""
    return Build(spark, input_root, output_root).refresh("biogrid_target_target")


def human_interactome_target_target(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build gene-gene edges from overlapping files of Ensembl pairs."""
    return Build(spark, input_root, output_root).refresh(
        "human_interactome_target_target"
    )


def pathwaycommons_target_target(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build typed gene-gene edges from the Pathway Commons feed."""
    return Build(spark, input_root, output_root).refresh("pathwaycommons_target_target")


def string_target_target(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build gene-gene edges from scored STRING protein links."""
    return Build(spark, input_root, output_root).refresh("string_target_target")


def ctd_target_disease_compat(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build legacy CTD edges, which keep the colon in disease ids."""
    return Build(spark, input_root, output_root, compat=True).refresh(
        "ctd_target_disease"
    )


def disgenet_target_disease_compat(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build legacy DisGeNET edges, where any string containing NA is set to null."""
    return Build(spark, input_root, output_root, compat=True).refresh(
        "disgenet_target_disease"
    )


def jensenlab_target_disease_compat(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build legacy JensenLab edges: synonym lists are not split and duplicate names fan out."""
    return Build(spark, input_root, output_root, compat=True).refresh(
        "jensenlab_target_disease"
    )


def ttd_target_disease_compat(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build legacy TTD edges, which cross join the phases and diseases of each target."""
    return Build(spark, input_root, output_root, compat=True).refresh(
        "ttd_target_disease"
    )


def biogrid_target_target_compat(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build legacy BioGRID edges from the lowest-scoring record for each pair, excluding ties."""
    return Build(spark, input_root, output_root, compat=True).refresh(
        "biogrid_target_target"
    )


def pathwaycommons_target_target_compat(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build legacy Pathway Commons edges, duplicated for each matching row in the gene table."""
    build = Build(spark, input_root, output_root, compat=True)
    return build.refresh("pathwaycommons_target_target")


def string_target_target_compat(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Build legacy STRING edges, where duplicate gene and protein rows fan out in the joins."""
    return Build(spark, input_root, output_root, compat=True).refresh(
        "string_target_target"
    )
