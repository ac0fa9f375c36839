"""Write test feeds (a list of row tuples per table) as Parquet files or raw downloads."""

import csv
import gzip
import io
import sqlite3
import tarfile
from contextlib import closing
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq


def _parse_schema(column_spec):
    types = {"": pa.string(), "int": pa.int64(), "float": pa.float64()}
    types |= {"date": pa.date32(), "time": pa.timestamp("us")}
    parts = (column.partition(":") for column in column_spec.split())
    return pa.schema([(name, types[type_name]) for name, _, type_name in parts])


SCHEMAS = {
    "gene_info": _parse_schema(
        "gene_id:int symbol synonyms dbxrefs chromosome map_location description type_of_gene "
        "full_name other_designations modification_date:date"
    ),
    "hgnc": _parse_schema("hgnc_id symbol approved_name"),
    "gene2accession": _parse_schema(
        "line_no:int taxon:int gene_id:int review_status protein_accession_version"
    ),
    "uniprot": _parse_schema(
        "entry entry_name protein_names reviewed seq_length:int gene_names_primary pathway"
    ),
    "string_info": _parse_schema("string_protein_id preferred_name protein_size:int"),
    "string_links": _parse_schema(
        "protein1 protein2 coexpression:int experiments:int curated:int textmining:int "
        "combined_score:int"
    ),
    "biogrid": _parse_schema(
        "interaction_id:int entrez_gene_a entrez_gene_b organism_a:int organism_b:int "
        "qualifications pubmed_id score source_database curated_at:time"
    ),
    "gene_disease_network": _parse_schema(
        "nid:int gene_nid:int disease_nid:int score:float source_name association_type pmid "
        "sentence pub_year:int"
    ),
    "gene_attributes": _parse_schema("gene_nid:int gene_id:int gene_name"),
    "disease_attributes": _parse_schema(
        "disease_nid:int disease_id disease_name disease_type"
    ),
    "disease_feed_lines": _parse_schema("file_name line_no:int feed line_text"),
    "interaction_feed_lines": _parse_schema("file_name line_no:int feed line_text"),
}

# Upstream file name and header of each tabular feed; {} is a placeholder for the part number.
_TABLE_FILES = {
    "gene_info": (
        "entrez/Homo_sapiens{}.gene_info.gz",
        "GeneID,Symbol,Synonyms,dbXrefs,chromosome,map_location,description,type_of_gene,"
        "Full_name_from_nomenclature_authority,Other_designations,Modification_date",
    ),
    "hgnc": ("hgnc/gene_with_protein_product{}.txt", "hgnc_id,symbol,name"),
    "gene2accession": (
        "entrez/gene2accession{}.gz",
        "#tax_id,GeneID,status,protein_accession.version",
    ),
    "uniprot": (
        "uniprot/uniprot_human{}.tsv",
        "Entry,Entry Name,Protein names,Reviewed,Length,Gene Names (primary),Pathway",
    ),
    "string_info": (
        "string/9606.protein.info.v11.5{}.txt.gz",
        "#string_protein_id,preferred_name,protein_size",
    ),
    "string_links": (
        "target-target/9606.protein.links.full.v11.5{}.txt.gz",
        "protein1,protein2,coexpression,experiments,database,textmining,combined_score",
    ),
    "biogrid": (
        "target-target/BIOGRID-ALL-4.4.218{}.tab2.txt",
        "#BioGRID Interaction ID,Entrez Gene Interactor A,Entrez Gene Interactor B,"
        "Organism Interactor A,Organism Interactor B,Qualifications,Pubmed ID,Score,"
        "Source Database,curated_at",
    ),
}
_LINE_FILES = {
    "ctd": "target-disease/CTD_genes_diseases{}.tsv.gz",
    "knowledge": "target-disease/human_disease_knowledge_filtered{}.tsv",
    "textmining": "target-disease/human_disease_textmining_filtered{}.tsv",
    "experiment": "target-disease/human_disease_experiments_filtered{}.tsv",
    "psygenet": "target-disease/all_GeneDiseaseAssociations{}.tar.gz",
    "ttd_disease": "target-disease/P1-06-Target_disease{}.txt",
    "ttd_uniprot": "ttd/P2-01-TTD_uniprot_all{}.txt",
    "interactome": "target-target/HI-union{}.tsv",
    "pathwaycommons": "target-target/PathwayCommons12{}.All.hgnc.txt.gz",
}
_DATABASE_TABLES = {
    "gene_disease_network": "geneDiseaseNetwork (NID INTEGER PRIMARY KEY, geneNID INT, "
    "diseaseNID INT, score REAL, source TEXT, associationType TEXT, pmid INT, sentence TEXT, "
    "year INT)",
    "gene_attributes": "geneAttributes (geneNID INT, geneId INT, geneName TEXT)",
    "disease_attributes": "diseaseAttributes (diseaseNID INT, diseaseId TEXT, diseaseName TEXT, "
    "type TEXT)",
}


def read_tables(directory):
    tables = {
        name: pq.read_table(directory / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
    }


def write_table(name, rows, path):
    records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, SCHEMAS[name]), path)


def write_tables(tables, directory):
    """Write every feed as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(name, tables.get(name, []), directory / f"{name}.parquet")
    return str(directory)


def write_downloads(tables, directory):
    """Write the feeds in their upstream formats, splitting each tabular feed into two files."""
    for name, (pattern, header) in _TABLE_FILES.items():
        rows = (
            [r[1:] for r in sorted(tables[name])]
            if name == "gene2accession"
            else tables[name]
        )
        midpoint = len(rows) // 2
        for part_no, part_rows in enumerate([rows[:midpoint], rows[midpoint:]]):
            text = io.StringIO()
            delimiter = " " if name == "string_links" else "\t"
            csv.writer(text, delimiter=delimiter).writerows(
                [header.split(","), *part_rows]
            )
            write_file(directory / pattern.format(f"-{part_no}"), text.getvalue())
    lines = sorted(tables["disease_feed_lines"] + tables["interaction_feed_lines"])
    for part_no, ((_, feed), file_lines) in enumerate(
        groupby(lines, lambda line: (line[0], line[2]))
    ):
        text = "".join(f"{line[3]}\n" for line in file_lines)
        write_file(directory / _LINE_FILES[feed].format(f"-{part_no}"), text)
    (directory / "disgenet").mkdir()
    with closing(
        sqlite3.connect(directory / "disgenet/disgenet_2020.db")
    ) as connection:
        for name, table_ddl in _DATABASE_TABLES.items():
            connection.execute(f"CREATE TABLE {table_ddl}")
            placeholders = ", ".join("?" * len(SCHEMAS[name]))
            insert_sql = f"INSERT INTO {table_ddl.split()[0]} VALUES ({placeholders})"
            connection.executemany(insert_sql, tables[name])
        connection.commit()
    return str(directory)


def write_file(path, text):
    """Write a text file, archived or compressed according to its extension."""
    data = text.encode()
    if path.name.endswith(".tar.gz"):
        data = make_tar_bytes(
            {"psygenet_v02.txt": data, "README": b"No data in here.\n"}
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


def make_tar_bytes(members):
    """Build an uncompressed tar archive containing a directory entry and the given members."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        dir_entry = tarfile.TarInfo("notes")
        dir_entry.type = tarfile.DIRTYPE
        archive.addfile(dir_entry)
        for name, data in members.items():
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            archive.addfile(entry, io.BytesIO(data))
    return buffer.getvalue()
