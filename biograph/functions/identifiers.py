"""Column expressions for namespaced identifiers and labels with embedded codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from biograph.functions.text import (
    replace_literal,
    split_literal,
    trim_left,
    trim_right,
)


def strip_namespace(identifier: Column | str, separator: str) -> Column:
    """Return the substring after the last ``separator``, or the whole string if there is none."""
    return F.substring_index(identifier, separator, -1)


def add_namespace(prefix: str, identifier: Column | str) -> Column:
    """Prepend ``prefix`` to the identifier, preserving nulls."""
    return F.concat(F.lit(prefix), identifier)


def bare_protein_id(identifier: Column | str) -> Column:
    """Strip the taxonomy prefix, e.g. ``9606.ENSP1`` becomes ``ENSP1``."""
    return strip_namespace(identifier, ".")


def strip_ensembl_prefix(identifier: Column | str) -> Column:
    """``ENSG1`` for ``Ensembl:ENSG1``."""
    return strip_namespace(identifier, ":")


def extract_label_name(label: Column | str, marker: str) -> Column:
    """Extract the name from a label of the form ``Name [<marker> code]``."""
    return trim_right(replace_literal(F.substring_index(label, marker, 1), "[", ""))


def extract_label_codes(
    label: Column | str, marker: str, *, marker_required: bool = True
) -> Column:
    """Extract an array of codes from ``Name [<marker> A]`` or ``Name [<marker> A-B]``.

    A range yields only its two endpoints. A label without the marker yields null, or is itself
    parsed as the code if ``marker_required`` is false.
    """
    code_text = trim_left(replace_literal(strip_namespace(label, marker), "]", ""))
    codes = split_literal(code_text, "-")
    return F.when(F.contains(label, F.lit(marker)), codes) if marker_required else codes
