"""Synthetic corpora for testing the corpus operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from biograph.session import create_literal_df

SYLLABLES = (
    "an be co da el fi go hu in jo ka le mo nu or pa qui re sa ti um ve wo".split()
)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row row_id spans score label fingerprint block about length piece start offset size tie "
    "sequence_id host path rule verdict rank terms weights query_id n_bytes keep trusted toxic"
).split()


def generate_text(seed, num_words):
    """Generate text made of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank, very long or duplicate text and null or duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text("long", 40_000)),
        (904, generate_text("repeated", 60)),
        (904, generate_text("repeated", 60)),
        (905, generate_text("one id", 50)),
        (905, generate_text("two texts", 50)),
        (None, generate_text("no id", 50)),
        (None, generate_text("no id either", 50)),
        (-(2**63), "Ünï çødé 漢字かな 🙂 e\u0301 ΟΔΟΣ İ \u00a0\u2003 \x00 end"),
    ]


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(create_literal_df(spark, rows, schema).coalesce(3))


def read_rows(root, name, *columns):
    table = pq.read_table(f"{root}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def write_table(root, name, **columns):
    pq.write_table(pa.table(columns), f"{root}/{name}.parquet")
    return str(root)
