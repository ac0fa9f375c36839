"""Synthetic sample rows for every feed, small enough to compute expected results by hand."""

from datetime import date, datetime

_PREAMBLE = ["# Made up for the tests.", "", "T0\tTARGETID\tlooks like data"]
_FEED_HEADERS = {
    "ctd": [
        *_PREAMBLE,
        *["#"] * 24,
        "# GeneSymbol\tGeneID\tDiseaseName\tDiseaseID\tDirectEvidence\tInferenceChemicalName"
        "\tInferenceScore\tOmimIDs\tPubMedIDs",
        "#",
    ],
    "psygenet": [
        "Gene_Id\tGene_Symbol\tDisease_Id\tDiseaseName\tPsychiatricDisorder\tScore"
        "\tNumber_of_Abstracts\tNumber_of_AbstractsValidated"
    ],
    "ttd_disease": [*_PREAMBLE, *["-"] * 19],
    "ttd_uniprot": [*_PREAMBLE, *["-"] * 19],
    "pathwaycommons": [
        "PARTICIPANT_A\tINTERACTION_TYPE\tPARTICIPANT_B\tINTERACTION_DATA_SOURCE"
        "\tINTERACTION_PUBMED_ID\tPATHWAY_NAMES"
    ],
}


def make_feed_lines(feed, *lines, name="example"):
    """Build line-table rows for one file, header included. Commas in ``lines`` become tabs."""
    all_lines = [
        *_FEED_HEADERS.get(feed, []),
        *(line.replace(",", "\t") for line in lines),
    ]
    return [
        (f"{feed}_{name}.tsv", line_no, feed, text)
        for line_no, text in enumerate(all_lines, 1)
    ]


def _make_gene_row(line):
    gene_id, *fields = line.split(",")
    return (int(gene_id), *fields, date(2020, 1, 1))


def _make_biogrid_row(row_id, gene_a, gene_b, score, notes="-", organism_b=9606):
    return (
        row_id,
        gene_a,
        gene_b,
        9606,
        organism_b,
        notes,
        str(row_id),
        score,
        "DB",
        datetime(2020, 1, 1),
    )


TABLES = {
    "gene_info": [
        _make_gene_row(
            "1,GA,A1|A2,MIM:1|Ensembl:ENSG1,1,1p1,gene a,coding,alpha,first|prime"
        ),
        _make_gene_row("2,GB,B1,Ensembl:ENSG2|ENSEMBL:ENSG22,X,-,gene b,coding,-,-"),
        _make_gene_row("3,GC,-,Ensembl:ENSG3,2,2q1,gene c,ncRNA,gamma,-"),
        _make_gene_row("4,GD,-,-,3,3p1,gene d,pseudo,-,-"),
    ],
    "hgnc": [("HGNC:1", "GA", "alpha"), ("HGNC:2", "GB", "beta")],
    "gene2accession": [
        (1, 9606, 2, "MODEL", "-"),
        (2, 9606, 1, "MODEL", "NP_2.1"),
        (3, 9606, 1, "MODEL", "NP_1.1"),
        (4, 9606, 1, "MODEL", "NP_2.1"),
        (9, 10090, 3, "MODEL", "NP_9.1"),
    ],
    "uniprot": [("U1", "AK1_HUMAN", 'Alpha\t"kinase" ', "yes", 120, "GA", "")],
    "string_info": [
        ("9606.P1", "GA", 10),
        ("9606.P2", "GB", 20),
        ("9606.P4", "GD", 40),
    ],
    "string_links": [
        ("9606.P1", "9606.P2", 0, 0, 0, 0, 900),
        ("9606.P2", "9606.P1", 0, 0, 0, 0, 900),
        ("9606.P1", "9606.P4", 0, 0, 0, 0, 150),
    ],
    "biogrid": [
        _make_biogrid_row(11, "1", "2", "10.5"),
        _make_biogrid_row(12, "1", "2", "9.0"),
        _make_biogrid_row(13, "1", "2", "20.0", notes="note"),
        _make_biogrid_row(14, "1", "3", "3.0"),
        _make_biogrid_row(15, "1", "3", "3.0"),
        _make_biogrid_row(16, "2", "3", "-"),
        _make_biogrid_row(17, "2", "1", "0.5"),
        _make_biogrid_row(18, "-", "1", "1.0"),
        _make_biogrid_row(19, "1", "4", "1.0", organism_b=10090),
    ],
    "gene_disease_network": [
        (1, 10, 20, 0.3, "SrcA", "Biomarker", "11", "DNA repair fails", 2001),
        (7, 99, 20, 0.1, "SrcB", "Biomarker", "NA", "NA", 2002),
    ],
    "gene_attributes": [(10, 1, "GA")],
    "disease_attributes": [(20, "C001", "Fever", "disease")],
    "disease_feed_lines": [
        *make_feed_lines(
            "ctd",
            "GA,1,d1,MESH:D1,marker,,,,11|12",
            "GB,2,d2,MESH:D2,,,,,13",
            "cut,short",
        ),
        *make_feed_lines("knowledge", "P1,GA,DOID:1,d1,SrcK,CURATED,4"),
        *make_feed_lines(
            "textmining", "P2,A2,DOID:2,d2,5.0,2.5,SrcT", "P3,GB,DOID:2,d2,7.0,3.5,SrcT"
        ),
        *make_feed_lines(
            "experiment",
            "P4,NP_1.1,DOID:3,d3,SrcE,12,0.5",
            "P5,ZZ,DOID:3,d3,SrcE,40,1.6",
        ),
        *make_feed_lines("psygenet", "1,GA,umls:C001,d4,Depression,0.6,5,3"),
        *make_feed_lines(
            "ttd_disease",
            "T1,TARGETID,T1",
            "T1,TARGNAME,Alpha kinase",
            "T1,INDICATI,Approved,Fever [ICD-11: MG26]",
            "T1,INDICATI,Phase 2,Tumour [ICD-11: 2A00-2F9Z]",
            "",
            "T2,TARGETID,T2",
            "T2,INDICATI,Phase 1,Non-specific pain",
        ),
        *make_feed_lines(
            "ttd_uniprot", "T1,TARGETID,T1", "T1,UNIPROID,AK1_HUMAN; AK2_HUMAN"
        ),
    ],
    "interaction_feed_lines": [
        *make_feed_lines("interactome", "ENSG1,ENSG2", "ENSG1,ENSG22", name="first"),
        *make_feed_lines(
            "interactome", "ENSG1,ENSG2", "ENSG2,ENSG1", "ENSG1,ENSG9", "a,b,c"
        ),
        *make_feed_lines(
            "pathwaycommons",
            "GA,interacts-with,GB,SrcA;SrcB,11;12,",
            "GA,controls,GC,SrcB",
            "GA,interacts-with,CHEBI:1,SrcA,13",
        ),
    ],
}
