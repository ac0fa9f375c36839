"""Inject dirty data into generated feeds. All edge-case and corrupt values are synthetic."""

import random

from tests.support.example_feeds import make_feed_lines

MAX_INT64 = 2**63 - 1

# Number of leading non-nullable columns per table.
_NON_NULL_COLUMNS = {"gene2accession": 3, "string_links": 2}
_TABLES_ALLOWING_DUPLICATES = (
    "gene_info",
    "uniprot",
    "string_info",
    "string_links",
    "biogrid",
)
# Index of the column to skew: about a third of the rows get the same hot key.
_SKEW_COLUMN_INDEX = {
    "gene2accession": 2,
    "string_links": 0,
    "biogrid": 1,
    "gene_disease_network": 1,
}
_EDGE_CASE_NUMBERS = (
    "",
    " 7",
    "+7",
    "007",
    "7.0",
    "1e2",
    "1d",
    "NaN",
    "٣",
    str(MAX_INT64),
    str(2**63),
)
_EDGE_CASE_STRINGS = (
    "",
    " ",
    "-",
    "NA",
    '"',
    'say "hi"',
    "back\\slash",
    "a|b;c",
    " é😀 ",
    "#note",
)

_EDGE_CASE_DISEASE_LINES = [
    *make_feed_lines(
        "ctd",
        *(
            f"X,{number},Odd—NAME,MESH:D:1, ,,,,{number}|7|+7"
            for number in _EDGE_CASE_NUMBERS
        ),
        'X,1,,,"""",,,,',
        'X,1,x,y,"",,,,',
        ",,,,,,,,",
        name="odd",
    ),
    *make_feed_lines("ctd", name="cut")[:9],
    *make_feed_lines(
        "knowledge",
        *(
            f"P,,DOID:1,odd name!,S,,{n}"
            for n in (*_EDGE_CASE_NUMBERS, "-2.5", ".5", "3.", "1e30")
        ),
        name="odd",
    ),
    *make_feed_lines(
        "psygenet", '"7","NA",umls:umls:1,?!,"",1e-3', "7,x,UMLS:1", ",", name="odd"
    ),
    *make_feed_lines(
        "ttd_disease",
        "X1,TARGETID",
        "X1,TARGETID,X1",
        "X1,TARGNAME,NA",
        "X1,INDICATI,Approved,[A]\u2003[ICD-11:\u00a01-] [ICD-11: 2--3]",
        "X1,INDICATI,,ICD-11:",
        "X1,INDICATI,Approved",
        "X1,UNIPROID,WRONG_FEED",
        "X2,INDICATI,Approved,No id line [ICD-11: 9]",
        "X3,TARGETID,X3",
        "NA,TARGETID,X4",
        name="odd",
    ),
    *make_feed_lines(
        "ttd_uniprot",
        "X1,UNIPROID,\u3000A ;; B",
        "X3,UNIPROID",
        "X2,TARGETID",
        name="odd",
    ),
]
_EDGE_CASE_INTERACTION_LINES = [
    *make_feed_lines("interactome", ",", '"",""', '"A,B"', " ", name="odd"),
    *make_feed_lines("pathwaycommons", "NA,x,NA", ",,,,,,", " ", name="odd"),
]


def inject_dirty_data(tables):
    """Add nulls, edge-case values, hot keys and duplicate rows, preserving unique keys."""
    rng = random.Random(7)
    dirty_tables = {
        "disease_feed_lines": tables["disease_feed_lines"] + _EDGE_CASE_DISEASE_LINES,
        "interaction_feed_lines": tables["interaction_feed_lines"]
        + _EDGE_CASE_INTERACTION_LINES,
    }
    for name in sorted(tables.keys() - dirty_tables.keys()):
        rows = [list(row) for row in dict.fromkeys(tables[name])]
        for row in rows:
            if name in _SKEW_COLUMN_INDEX and rng.random() < 1 / 3:
                row[_SKEW_COLUMN_INDEX[name]] = tables[name][20][
                    _SKEW_COLUMN_INDEX[name]
                ]
            for column_index in range(_NON_NULL_COLUMNS.get(name, 1), len(row)):
                row[column_index] = _perturb_value(row[column_index], rng)
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        dirty_tables[name] = [tuple(row) for row in rows]
    return dirty_tables


def _perturb_value(value, rng):
    random_value = rng.random()
    if random_value < 0.02:
        return None
    if random_value < 0.05 and isinstance(value, str):
        return rng.choice(
            _EDGE_CASE_NUMBERS if value[:1].isdigit() else _EDGE_CASE_STRINGS
        )
    if random_value < 0.05 and isinstance(value, float):
        return float("nan")
    return value
