"""Build protein-disease edges from Therapeutic Target Database (TTD) key-value records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.functions.identifiers import (
    add_namespace,
    extract_label_codes,
    extract_label_name,
)
from biograph.functions.text import split_literal, trim_both
from biograph.operators.records import RecordPart, assemble_records
from biograph.storage.scratch import materialize

# TTD attribute names, the clinical phase of a marketed drug, and the disease code prefixes.
TARGET_ID = "TARGETID"
TARGET_NAME = "TARGNAME"
INDICATION = "INDICATI"
PROTEINS = "UNIPROID"
APPROVED = "Approved"
CODE_MARKER = "ICD-11:"
CODE_PREFIX = "ICD11_"

_ANCHOR_PART = RecordPart(TARGET_ID, {"value": "target_id"})


def parse_target_proteins(ttd_uniprot: DataFrame, *, compat: bool = False) -> DataFrame:
    """Return one row per ``target`` and listed ``protein_id``; ``compat`` skips trimming IDs."""
    proteins = ttd_uniprot.filter(F.col("attribute") == PROTEINS).select(
        "target", F.explode(split_literal("value", ";")).alias("protein_id")
    )
    return (
        proteins
        if compat
        else proteins.withColumn("protein_id", trim_both("protein_id"))
    )


def parse_target_indications(
    ttd_disease: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Return one row per target, name, indication and disease code."""
    lines = materialize(_parse_indication_labels(ttd_disease, compat))
    return _explode_disease_codes(
        assemble_records(
            lines, "target", "attribute", _ANCHOR_PART, _build_record_parts(compat)
        )
    )


def ttd_edges(
    ttd_disease: DataFrame, ttd_uniprot: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Return one edge per row of `parse_target_indications` and protein of the target.

    With ``compat``, each target's phases are cross-joined with its diseases, and a label without
    a code is itself used as the code.
    """
    proteins = parse_target_proteins(ttd_uniprot, compat=compat).withColumn(
        "attribute", F.lit(PROTEINS)
    )
    lines = _parse_indication_labels(ttd_disease, compat).unionByName(
        proteins, allowMissingColumns=True
    )
    parts = [
        *_build_record_parts(compat),
        RecordPart(PROTEINS, {"protein_id": "protein_id"}),
    ]
    records = assemble_records(
        materialize(lines), "target", "attribute", _ANCHOR_PART, parts
    )
    return _explode_disease_codes(records).select(
        "protein_id", "gene_name", "disease_id", "disease_name", "phase_evidence"
    )


def _parse_indication_labels(ttd_disease: DataFrame, compat: bool) -> DataFrame:
    """Parse each label into a disease name and codes once, before the joins fan out the rows."""
    return ttd_disease.filter(
        F.col("attribute").isin(TARGET_ID, TARGET_NAME, INDICATION)
    ).select(
        "target",
        "attribute",
        "value",
        extract_label_name("label", CODE_MARKER).alias("disease_name"),
        extract_label_codes("label", CODE_MARKER, marker_required=not compat).alias(
            "codes"
        ),
    )


def _build_record_parts(compat: bool) -> list[RecordPart]:
    name_part = RecordPart(TARGET_NAME, {"value": "gene_name"})
    phase_columns = {"value": "phase_evidence"}
    disease_columns = {"disease_name": "disease_name", "codes": "codes"}
    if compat:
        return [
            name_part,
            RecordPart(INDICATION, phase_columns),
            RecordPart(INDICATION, disease_columns),
        ]
    return [name_part, RecordPart(INDICATION, phase_columns | disease_columns)]


def _explode_disease_codes(records: DataFrame) -> DataFrame:
    exploded = records.withColumn("code", F.explode_outer("codes"))
    return exploded.withColumn("disease_id", add_namespace(CODE_PREFIX, "code")).drop(
        "codes", "code"
    )
