"""Build the UniProt and STRING protein tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.functions.identifiers import bare_protein_id


def protein_table(uniprot: DataFrame) -> DataFrame:
    """Return one protein node per UniProt record, with values unchanged."""
    return uniprot.select(
        F.col("entry").alias("uniprot_id"),
        F.col("entry_name").alias("uniprot_entry_name"),
        F.col("protein_names").alias("protein_name"),
        "reviewed",
        F.col("seq_length").alias("length"),
        F.col("gene_names_primary").alias("gene_symbol"),
        "pathway",
    )


def network_proteins(string_info: DataFrame) -> DataFrame:
    """Return the gene symbol and unprefixed ID of each protein in the STRING network."""
    return string_info.select(
        F.col("preferred_name").alias("gene_symbol"),
        bare_protein_id("string_protein_id").alias("string_id"),
    )
