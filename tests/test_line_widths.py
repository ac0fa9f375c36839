"""Counting delimiters must detect the same malformed lines as splitting into fields."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from biograph.session import create_literal_df
from biograph.sources.layout import Layout, make_string_fields
from biograph.sources.records import ParsedLines


@pytest.mark.parametrize("quotes_shield", [False, True])
@pytest.mark.parametrize("delimiter", ["\t", " ", "|", "§", "::"])
def test_width_matches_split_field_count(spark, delimiter, quotes_shield):
    tokens = ["", "é", '"', delimiter, delimiter[0]]
    texts = [None, *{"".join(parts) for parts in product(tokens, repeat=5)}]
    layout = Layout((), delimiter, quotes_shield=quotes_shield)
    line = F.col("line")
    counts_match = layout.width(line).eqNullSafe(F.array_size(layout.split(line)))
    assert (
        create_literal_df(spark, zip(texts), "line string")
        .filter(~counts_match)
        .collect()
        == []
    )


def test_rejects_are_detected_without_splitting_lines(spark, capsys):
    text = F.repeat(F.lit("a\t"), F.col("id").cast("int")).alias("line_text")
    lines_df = spark.range(1, 4).select(
        F.lit("f").alias("file_name"), F.expr("id AS line_no"), text
    )
    rejects_df = ParsedLines(
        lines_df, Layout(make_string_fields("a", "b", "c"))
    ).rejects()
    reasons = {row.line_no: row.reason for row in rejects_df.collect()}
    assert reasons == {1: "too_few_fields", 3: "too_many_fields"}
    rejects_df.explain()
    assert "split(" not in capsys.readouterr().out
