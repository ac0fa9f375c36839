"""Build the gene table and the lookup tables that the edge jobs use to resolve gene IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.datasets import HUMAN_TAX_ID
from biograph.functions.identifiers import strip_ensembl_prefix
from biograph.functions.text import (
    concat_or_null,
    split_delimited_list,
    replace_literal,
    split_literal,
    starts_with_ignore_case,
)
from biograph.operators.cleaning import nullify_sentinel
from biograph.operators.lists import concat_distinct
from biograph.operators.mapping import Lookup, compose_crosswalk, enrich
from biograph.storage.scratch import materialize


def extract_gene_records(gene_info: DataFrame) -> DataFrame:
    """Return one row per gene record and Ensembl ID, dropping records without an Ensembl ID."""
    records = gene_info.select(
        "gene_id",
        F.col("description").alias("gene_name"),
        F.col("symbol").alias("gene_symbol"),
        "chromosome",
        "map_location",
        "type_of_gene",
        replace_literal("synonyms", "|", ";").alias("alternative_symbols"),
        concat_or_null("full_name", "other_designations", "|").alias("synonym"),
        F.explode(split_literal("dbxrefs", "|")).alias("ensembl_id"),
    )
    return nullify_sentinel(
        records.filter(starts_with_ignore_case("ensembl_id", "ensembl")), "-"
    )


def extract_hgnc_symbols(hgnc: DataFrame) -> DataFrame:
    """Return the HGNC ID for each approved symbol."""
    return hgnc.select("hgnc_id", F.col("symbol").alias("gene_symbol"))


def filter_human_accessions(gene2accession: DataFrame) -> DataFrame:
    """Return the rows for human genes that have a ``protein_accession``."""
    accession = F.col("protein_accession_version")
    human_rows = gene2accession.filter(
        (F.col("taxon") == HUMAN_TAX_ID) & (accession != "-")
    )
    return human_rows.select("gene_id", accession.alias("protein_accession"), "line_no")


def aggregate_accessions(gene2accession: DataFrame) -> DataFrame:
    """Concatenate each human gene's distinct protein accessions with ``|``, in feed order."""
    accessions = filter_human_accessions(gene2accession)
    return concat_distinct(accessions, ["gene_id"], "protein_accession", "line_no", "|")


def gene_table(
    gene_info: DataFrame, hgnc: DataFrame, gene2accession: DataFrame
) -> DataFrame:
    """Return one row per gene record, Ensembl ID and HGNC ID, so ``gene_id`` is not unique."""
    hgnc_lookup = Lookup(extract_hgnc_symbols(hgnc), "gene_symbol")
    genes_with_hgnc = hgnc_lookup.join(
        extract_gene_records(gene_info), "gene_symbol", "left"
    )
    return enrich(genes_with_hgnc, {"gene_id": aggregate_accessions(gene2accession)})


def explode_accessions(genes: DataFrame, gene2accession: DataFrame) -> DataFrame:
    """Replace the gene table's accession lists with one extra, null-padded row per accession.

    This preserves each gene's distinct identifiers and avoids building lists only to split them.
    """
    gene_ids = materialize(genes.select("gene_id").distinct())
    accessions = (
        filter_human_accessions(gene2accession)
        .drop("line_no")
        .join(gene_ids, "gene_id")
    )
    return genes.drop("protein_accession").unionByName(
        accessions, allowMissingColumns=True
    )


def alias_lookup(
    genes: DataFrame, *, compat: bool = False, among: DataFrame | None = None
) -> DataFrame:
    """Map each symbol, synonym and accession (in ``gene_symbol``) to its ``gene_id``.

    With ``compat``, synonym lists are not split and duplicates are kept. If ``among`` is given,
    only aliases that appear in its ``gene_symbol`` column are returned.
    """
    genes = genes.select(
        "gene_id", "gene_symbol", "alternative_symbols", "protein_accession"
    )
    genes = genes if compat else genes.distinct()
    synonyms = F.col("alternative_symbols")
    alias_array = F.concat(
        F.array("gene_symbol"),
        F.array(synonyms) if compat else split_delimited_list(synonyms, ";"),
        split_delimited_list("protein_accession", "|"),
    )
    aliases = genes.select("gene_id", F.explode(alias_array).alias("gene_symbol"))
    if among is not None:
        requested_symbols = among.select("gene_symbol").distinct()
        aliases = aliases.join(requested_symbols, "gene_symbol", "left_semi").select(
            aliases.columns
        )
    return _clean_lookup(aliases, compat)


def build_symbol_lookup(genes: DataFrame, *, compat: bool = False) -> DataFrame:
    """Map each primary ``gene_symbol`` to its ``gene_id``; ``compat`` skips deduplication."""
    return _clean_lookup(genes.select("gene_id", "gene_symbol"), compat)


def protein_lookup(
    genes: DataFrame, proteins: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Map each STRING protein's ``string_id`` to ``gene_id`` by joining on the gene symbol."""
    symbols = build_symbol_lookup(genes, compat=compat)
    crosswalk = compose_crosswalk(
        symbols, _clean_lookup(proteins, compat), "gene_symbol"
    )
    return crosswalk if compat else crosswalk.distinct()


def build_ensembl_lookup(genes: DataFrame) -> DataFrame:
    """Map each unprefixed ``ensembl_id`` to its ``gene_id``, without deduplicating."""
    return genes.select(
        "gene_id", strip_ensembl_prefix("ensembl_id").alias("ensembl_id")
    )


def _clean_lookup(lookup: DataFrame, keep_duplicates: bool) -> DataFrame:
    non_null_rows = lookup.filter(F.col("gene_symbol").isNotNull())
    return non_null_rows if keep_duplicates else non_null_rows.distinct()
