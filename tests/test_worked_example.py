"""Test every build table against hand-computed rows, for both input formats and both modes."""

import pytest

from biograph.plans.build import Build
from tests.support.compare import assert_rows_equal, collect_rows

GENE_A = (1, "gene a", "GA", "1", "1p1", "coding", "A1;A2", "alpha|first|prime")
GENE_B = (2, "gene b", "GB", "X", None, "coding", "B1", "-|-")
GENE_C = (3, "gene c", "GC", "2", "2q1", "ncRNA", None, "gamma|-")
INDICATIONS = [
    ("ICD11_MG26", "Fever", "Approved"),
    ("ICD11_2A00", "Tumour", "Phase 2"),
    ("ICD11_2F9Z", "Tumour", "Phase 2"),
]
CHANNEL_EDGES = [
    ("GA", "SrcK", 4, "CURATED", "DOID_1", 1),
    ("GB", "SrcT", 4, "textmining", "DOID_2", 2),
    ("NP_1.1", "SrcE", 0, "experiment", "DOID_3", 1),
    ("ZZ", "SrcE", 2, "experiment", "DOID_3", None),
]
UNMATCHED_EVIDENCE = (None, "C001", 0.1, "SrcB", "Biomarker", None, None)
PATHWAY_EDGES = [
    (1, 2, "interacts-with", "SrcA;SrcB", "11;12"),
    (1, 3, "controls", "SrcB", None),
]

EXPECTED_CORRECTED = {
    "entrez_genes": [
        (*GENE_A, "Ensembl:ENSG1", "HGNC:1", "NP_2.1|NP_1.1"),
        (*GENE_B, "Ensembl:ENSG2", "HGNC:2", None),
        (*GENE_B, "ENSEMBL:ENSG22", "HGNC:2", None),
        (*GENE_C, "Ensembl:ENSG3", None, None),
    ],
    "uniprot_proteins": [("U1", "AK1_HUMAN", 'Alpha\t"kinase" ', "yes", 120, "GA", "")],
    "string_proteins": [("GA", "P1"), ("GB", "P2"), ("GD", "P4")],
    "gene_disease_network": [
        (1, 10, 20, 0.3, "SrcA", "Biomarker", "11", "DNA repair fails", 2001),
        (7, 99, 20, 0.1, "SrcB", "Biomarker", None, None, 2002),
    ],
    "gene_attributes": [(10, 1, "GA")],
    "disease_attributes": [(20, "C001", "Fever", "disease")],
    "ctd_target_disease": [(1, "MESH_D1", "marker", "11|12")],
    "disgenet_target_disease": [
        (1, "C001", 0.3, "SrcA", "Biomarker", 11, "DNA repair fails"),
        UNMATCHED_EVIDENCE,
    ],
    "jensenlab_target_disease": [
        *CHANNEL_EDGES,
        ("A2", "SrcT", 2, "textmining", "DOID_2", 1),
    ],
    "psygene_target_disease": [(1, "Depression", 5, 3, 0.6, "UMLS_C001")],
    "ttd_target_disease": [
        *(
            (p, "Alpha kinase", *row)
            for p in ("AK1_HUMAN", "AK2_HUMAN")
            for row in INDICATIONS
        ),
        (None, None, None, "Non-specific pain", "Phase 1"),
    ],
    "biogrid_target_target": [
        (1, 2, "note", "13", 20.0, "DB"),
        (1, 3, None, "14", 3.0, "DB"),
        (2, 3, None, "16", None, "DB"),
        (2, 1, None, "17", 0.5, "DB"),
    ],
    "human_interactome_target_target": [
        (*pair, "human_interactome") for pair in [(1, 2), (1, 2), (2, 1)]
    ],
    "pathwaycommons_target_target": PATHWAY_EDGES,
    "string_target_target": [(1, 2, 900), (2, 1, 900)],
}
EXPECTED_LEGACY = EXPECTED_CORRECTED | {
    "gene_disease_network": [
        (1, 10, 20, 0.3, "SrcA", "Biomarker", "11", None, 2001),
        (7, 99, 20, 0.1, "SrcB", "Biomarker", None, None, 2002),
    ],
    "ctd_target_disease": [(1, "MESH:D1", "marker", "11|12")],
    "disgenet_target_disease": [
        (1, "C001", 0.3, "SrcA", "Biomarker", 11, None),
        UNMATCHED_EVIDENCE,
    ],
    "jensenlab_target_disease": [
        *CHANNEL_EDGES,
        CHANNEL_EDGES[1],
        ("A2", "SrcT", 2, "textmining", "DOID_2", None),
    ],
    "ttd_target_disease": [
        *(
            (protein, "Alpha kinase", code, name, phase)
            for protein in ("AK1_HUMAN", " AK2_HUMAN")
            for code, name, _ in INDICATIONS
            for phase in ("Approved", "Phase 2")
        ),
        (None, None, "ICD11_Non", "Non-specific pain", "Phase 1"),
        (None, None, "ICD11_specific pain", "Non-specific pain", "Phase 1"),
    ],
    "biogrid_target_target": [
        (1, 2, None, "11", 10.5, "DB"),
        (2, 1, None, "17", 0.5, "DB"),
    ],
    "pathwaycommons_target_target": [*PATHWAY_EDGES, PATHWAY_EDGES[0]],
    "string_target_target": [(1, 2, 900), (2, 1, 900)] * 2,
}


@pytest.fixture(scope="module", params=[False, True], ids=["corrected", "legacy"])
def compat(request):
    return request.param


@pytest.fixture(scope="module", params=["example_root", "example_downloads"])
def build(spark, request, compat):
    example_build = Build(spark, request.getfixturevalue(request.param), compat=compat)
    assert {
        result.table_name for result in example_build.run()
    } == EXPECTED_CORRECTED.keys()
    return example_build


@pytest.mark.parametrize("table", EXPECTED_CORRECTED)
def test_table_matches_expected_rows(build, table):
    assert_rows_equal(
        build.stored(table).read(),
        (EXPECTED_LEGACY if build.compat else EXPECTED_CORRECTED)[table],
    )


def test_malformed_lines_are_quarantined_with_file_and_line_number(build):
    ((ctd_file, *ctd_line),) = collect_rows(build.rejected("ctd").read())
    assert "ctd" in ctd_file.lower()
    assert ctd_line == [32, "too_few_fields", "cut\tshort"]
    rejected_df = build.rejected("interactome").read().drop("file_name")
    assert_rows_equal(rejected_df, [(4, "too_many_fields", "a\tb\tc")])
    assert build.rejected("pathwaycommons").read().isEmpty()
