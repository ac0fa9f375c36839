"""Catalog of text feeds: file patterns, formats and schemas, as defined by their publishers."""

from dataclasses import dataclass

from biograph.sources.layout import Field, Layout, make_string_fields

DISEASE_LINES_TABLE = "disease_feed_lines"
INTERACTION_LINES_TABLE = "interaction_feed_lines"


@dataclass(frozen=True)
class Feed:
    """Definition of a source feed.

    ``files`` is a glob relative to the download directory, and ``members`` is a glob for archive
    members. In Parquet format, a feed has its own table or, if ``line_table`` is set, is a subset
    of that table's lines. Rows of an ``ordered`` feed store their position in ``line_no``.
    """

    name: str
    files: str
    layout: Layout
    line_table: str | None = None
    members: str = "*"
    ordered: bool = False


def _table(*fields: Field, delimiter: str = "\t") -> Layout:
    """Return the layout of a delimited file with a header and a fixed number of columns."""
    return Layout(fields, delimiter, header=True, quotes_shield=True)


def _channel_layout(*trailing_fields: str) -> Layout:
    """Return a headerless evidence channel layout; the three differ only in trailing fields."""
    common_fields = ("other_id", "gene_symbol", "disease_id", "disease_name")
    return Layout(make_string_fields(*common_fields, *trailing_fields))


_FEEDS = (
    Feed(
        "gene_info",
        "entrez/*gene_info.gz",
        _table(
            Field("gene_id", "GeneID", "bigint"),
            Field("symbol", "Symbol"),
            Field("synonyms", "Synonyms"),
            Field("dbxrefs", "dbXrefs"),
            Field("chromosome"),
            Field("map_location"),
            Field("description"),
            Field("type_of_gene"),
            Field("full_name", "Full_name_from_nomenclature_authority"),
            Field("other_designations", "Other_designations"),
            Field("modification_date", "Modification_date", "date", required=False),
        ),
    ),
    Feed(
        "hgnc",
        "hgnc/gene_with_protein_product*.txt",
        _table(
            Field("hgnc_id"),
            Field("symbol"),
            Field("approved_name", "name", required=False),
        ),
    ),
    Feed(
        "gene2accession",
        "entrez/gene2accession*.gz",
        _table(
            Field("taxon", "tax_id", "bigint"),
            Field("gene_id", "GeneID", "bigint"),
            Field("review_status", "status", required=False),
            Field("protein_accession_version", "protein_accession.version"),
        ),
        ordered=True,
    ),
    Feed(
        "uniprot",
        "uniprot/uniprot_human*.tsv",
        _table(
            Field("entry", "Entry"),
            Field("entry_name", "Entry Name"),
            Field("protein_names", "Protein names"),
            Field("reviewed", "Reviewed"),
            Field("seq_length", "Length", "bigint"),
            Field("gene_names_primary", "Gene Names (primary)"),
            Field("pathway", "Pathway"),
        ),
    ),
    Feed(
        "string_info",
        "string/*.protein.info.*.txt.gz",
        _table(
            Field("string_protein_id"),
            Field("preferred_name"),
            Field("protein_size", type="bigint", required=False),
        ),
    ),
    Feed(
        "string_links",
        "target-target/*.protein.links.*.txt.gz",
        _table(
            Field("protein1"),
            Field("protein2"),
            Field("coexpression", type="bigint", required=False),
            Field("experiments", type="bigint", required=False),
            Field("curated", "database", "bigint", required=False),
            Field("textmining", type="bigint", required=False),
            Field("combined_score", type="bigint"),
            delimiter=" ",
        ),
    ),
    Feed(
        "biogrid",
        "target-target/BIOGRID-ALL-*.tab2.txt",
        _table(
            Field("interaction_id", "BioGRID Interaction ID", "bigint", required=False),
            Field("entrez_gene_a", "Entrez Gene Interactor A"),
            Field("entrez_gene_b", "Entrez Gene Interactor B"),
            Field("organism_a", "Organism Interactor A", "bigint"),
            Field("organism_b", "Organism Interactor B", "bigint"),
            Field("qualifications", "Qualifications"),
            Field("pubmed_id", "Pubmed ID"),
            Field("score", "Score"),
            Field("source_database", "Source Database"),
            Field("curated_at", type="timestamp_ntz", required=False),
        ),
    ),
    Feed(
        "ctd",
        "target-disease/CTD_genes_diseases*.tsv.gz",
        Layout(
            (
                Field("gene_symbol", "GeneSymbol", required=False),
                Field("gene_id", "GeneID", "bigint"),
                Field("disease_name", "DiseaseName", required=False),
                Field("disease_id", "DiseaseID"),
                Field("direct_evidence", "DirectEvidence"),
                Field("inference_chemical", "InferenceChemicalName", required=False),
                Field("inference_score", "InferenceScore", "double", required=False),
                Field("omim_ids", "OmimIDs", required=False),
                Field("pubmed_ids", "PubMedIDs"),
            ),
            skip_rows=27,
            header=True,
            skip_after_header=1,
        ),
        DISEASE_LINES_TABLE,
    ),
    Feed(
        "knowledge",
        "target-disease/human_disease_knowledge_filtered*.tsv",
        _channel_layout("source", "type", "confidence"),
        DISEASE_LINES_TABLE,
    ),
    Feed(
        "textmining",
        "target-disease/human_disease_textmining_filtered*.tsv",
        _channel_layout("z_score", "confidence", "source"),
        DISEASE_LINES_TABLE,
    ),
    Feed(
        "experiment",
        "target-disease/human_disease_experiments_filtered*.tsv",
        _channel_layout("source", "mean_rank_score", "confidence"),
        DISEASE_LINES_TABLE,
    ),
    Feed(
        "psygenet",
        "target-disease/all_GeneDiseaseAssociations*.tar.gz",
        Layout(
            (
                Field("gene_id", "Gene_Id", "bigint", positional=True),
                Field("gene_symbol", "Gene_Symbol", required=False),
                Field("disease_id", "Disease_Id"),
                Field("disease_name", "DiseaseName", required=False),
                Field("psychiatric_disorder", "PsychiatricDisorder"),
                Field("score", "Score", "double"),
                Field("abstracts", "Number_of_Abstracts", "bigint"),
                Field("validated_abstracts", "Number_of_AbstractsValidated", "bigint"),
            ),
            header=True,
            lenient=True,
        ),
        DISEASE_LINES_TABLE,
        members="psygenet*",
    ),
    Feed(
        "ttd_disease",
        "target-disease/P1-06-Target_disease*.txt",
        Layout(
            make_string_fields("target", "attribute", "value", "label"),
            skip_rows=22,
            lenient=True,
        ),
        DISEASE_LINES_TABLE,
    ),
    Feed(
        "ttd_uniprot",
        "ttd/P2-01-TTD_uniprot_all*.txt",
        Layout(
            make_string_fields("target", "attribute", "value"),
            skip_rows=22,
            lenient=True,
        ),
        DISEASE_LINES_TABLE,
    ),
    Feed(
        "interactome",
        "target-target/{H-I-05,HI-II-14,HI-union,Lit-BM,Venkatesan-09,Yang-16,Yu-11}*.tsv",
        Layout(make_string_fields("ensembl_id_1", "ensembl_id_2")),
        INTERACTION_LINES_TABLE,
    ),
    Feed(
        "pathwaycommons",
        "target-target/PathwayCommons*.hgnc.txt.gz",
        Layout(
            (
                Field("participant_a", "PARTICIPANT_A"),
                Field("interaction_type", "INTERACTION_TYPE"),
                Field("participant_b", "PARTICIPANT_B"),
                Field("interaction_data_source", "INTERACTION_DATA_SOURCE"),
                Field("interaction_pubmed_id", "INTERACTION_PUBMED_ID"),
                Field("pathway_names", "PATHWAY_NAMES", required=False),
            ),
            header=True,
            lenient=True,
        ),
        INTERACTION_LINES_TABLE,
    ),
)

FEEDS = {feed.name: feed for feed in _FEEDS}
TABLE_FEEDS = tuple(feed.name for feed in _FEEDS if feed.line_table is None)
LINE_FEEDS = tuple(feed.name for feed in _FEEDS if feed.line_table is not None)

# DisGeNET database: file glob and mappings from source to internal table and column names.
DATABASE_FEED = "disgenet"
DATABASE_GLOB = "disgenet/*.db"
DATABASE_TABLES = {
    "geneDiseaseNetwork": "gene_disease_network",
    "geneAttributes": "gene_attributes",
    "diseaseAttributes": "disease_attributes",
}
DATABASE_COLUMNS = {
    "NID": "nid",
    "geneNID": "gene_nid",
    "diseaseNID": "disease_nid",
    "source": "source_name",
    "associationType": "association_type",
    "year": "pub_year",
    "geneId": "gene_id",
    "geneName": "gene_name",
    "diseaseId": "disease_id",
    "diseaseName": "disease_name",
    "type": "disease_type",
}
