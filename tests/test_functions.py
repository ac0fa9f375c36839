"""Edge-case tests for column expressions."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from biograph.functions import identifiers, numbers, text
from biograph.functions.statistics import hypergeometric_tail
from biograph.functions.tags import TagBitmask
from biograph.session import create_literal_df
from tests.support.compare import assert_rows_equal, collect_rows, settings


def assert_column_function(spark, function, cases):
    df = create_literal_df(spark, [(value,) for value in cases], "value string")
    assert dict(collect_rows(df.select("value", function(F.col("value"))))) == cases


@pytest.fixture(params=["true", "false"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_to_integer(any_mode):
    valid = {"7": 7, "+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    invalid = [None, "", "-", " 7", "7\n", "7.0", "1e2", "٣", "7L", str(2**63)]
    assert_column_function(any_mode, numbers.to_integer, valid | dict.fromkeys(invalid))


def test_to_number(any_mode):
    valid = {"7": 7.0, "-.5": -0.5, "3.": 3.0, "+1.5E-2": 0.015}
    invalid = [
        None,
        "",
        ".",
        "e5",
        "1e",
        " 1",
        "1d",
        "NaN",
        "Infinity",
        "0x1p3",
        "high",
    ]
    assert_column_function(any_mode, numbers.to_number, valid | dict.fromkeys(invalid))


def test_round_half_even(any_mode):
    cases = {
        "0.5": 0,
        "1.5": 2,
        "2.5": 2,
        "-2.5": -2,
        "2.51": 3,
        str(2**63): None,
        "-1e30": None,
    }
    assert_column_function(
        any_mode, lambda value: numbers.round_half_even(numbers.to_number(value)), cases
    )


@pytest.mark.parametrize("separator", ["|", ".", "\t", " ", "ICD-11:", "\\"])
def test_split_literal_escapes_separator_and_keeps_empty_fields(spark, separator):
    cases = {separator.join(["", "a", "", ""]): ["", "a", "", ""], "": [""], None: None}
    assert_column_function(
        spark, lambda value: text.split_literal(value, separator), cases
    )


def test_split_delimited_list_returns_empty_array_for_null(spark):
    assert_column_function(
        spark,
        lambda value: text.split_delimited_list(value, ";"),
        {None: [], "a;": ["a", ""]},
    )


def test_concat_or_null_propagates_null(spark):
    assert_column_function(
        spark,
        lambda value: text.concat_or_null(value, F.lit("-"), "|"),
        {None: None, "-": "-|-"},
    )


def test_trim_removes_unicode_whitespace(spark):
    padded = "\t\u00a0\u2003a \u3000b\u3000\n"
    assert_column_function(
        spark, text.trim_left, {padded: "a \u3000b\u3000\n", " ": ""}
    )
    assert_column_function(
        spark, text.trim_right, {padded: "\t\u00a0\u2003a \u3000b", " ": ""}
    )
    assert_column_function(
        spark, text.trim_both, {padded: "a \u3000b", "\u200bx": "\u200bx"}
    )


def test_starts_with_ignore_case(spark):
    cases = {
        "ENSEMBL:1": True,
        "ensembl": True,
        " Ensembl": False,
        "x\nEnsembl": False,
        None: None,
    }
    assert_column_function(
        spark, lambda value: text.starts_with_ignore_case(value, "ensembl"), cases
    )


def test_ascii_lower_leaves_non_ascii_letters_unchanged(spark):
    assert_column_function(spark, text.ascii_lower, {"AbΔÉ": "abΔÉ"})


def test_name_keys_ignore_case_and_punctuation_but_not_accents(spark):
    assert_column_function(
        spark,
        text.name_key,
        {" FIÈVRE,  type-2. ": "fièvre type 2", "?!": None, None: None},
    )


def test_unquote_only_changes_quoted_fields(spark):
    assert_column_function(
        spark, text.unquote, {'"a ""b"""': 'a "b"', '""': "", '"': '"', 'a""b': 'a""b'}
    )


def test_strip_and_add_namespace(spark):
    assert_column_function(
        spark,
        identifiers.bare_protein_id,
        {"9606.1.P": "P", "P": "P", "P.": "", None: None},
    )
    assert_column_function(
        spark,
        lambda value: identifiers.add_namespace("X_", value),
        {"": "X_", None: None},
    )


def test_extract_label_name_and_codes(spark):
    marker = "ICD-11:"
    range_label = "Tumour\u00a0[ICD-11: 2A-2F]"
    multi_marker_label = "A [ICD-11: 1] [ICD-11: 2 ]"
    names = {
        range_label: "Tumour",
        multi_marker_label: "A",
        "No-code [x]": "No-code x]",
        None: None,
    }
    assert_column_function(
        spark, lambda value: identifiers.extract_label_name(value, marker), names
    )
    codes = {
        range_label: ["2A", "2F"],
        multi_marker_label: ["2 "],
        "No-code": None,
        marker: [""],
    }
    assert_column_function(
        spark, lambda value: identifiers.extract_label_codes(value, marker), codes
    )
    codes["No-code"] = ["No", "code"]
    assert_column_function(
        spark,
        lambda value: identifiers.extract_label_codes(
            value, marker, marker_required=False
        ),
        codes,
    )


def test_tag_bitmask_aggregates_distinct_tags(spark):
    df = create_literal_df(
        spark, [(1, "c"), (1, "a"), (1, "c"), (2, "b")], "key int, tag string"
    )
    tags = TagBitmask("tag", ["a", "b", "c"])
    actual_df = df.groupBy("key").agg(tags.joined("|"), tags.count())
    assert_rows_equal(actual_df, [(1, "a|c", 2), (2, "b", 1)])


def test_hypergeometric_tail_matches_exact_fractions(spark):
    def compute_exact_tail(observed, draws, successes, population):
        favourable_outcomes = sum(
            math.comb(successes, k) * math.comb(population - successes, draws - k)
            for k in range(observed, min(draws, successes) + 1)
        )
        return float(Fraction(favourable_outcomes, math.comb(population, draws)))

    cases = [
        (1, 1, 1, 1),
        (3, 10, 20, 100),
        (8, 9, 9, 10),
        (1, 2_000, 2_000, 6_000),
        (700, 2_000, 2_000, 6_000),
        (100, 100, 100, 10_000),
        (2_000, 2_000, 2_000, 6_000),
        (2, 300, 500, 10**12),
    ]
    df = create_literal_df(spark, cases, "k bigint, d bigint, m bigint, n bigint")
    for *case, actual in collect_rows(
        df.select("*", hypergeometric_tail(*map(F.col, df.columns)))
    ):
        assert actual == pytest.approx(compute_exact_tail(*case), rel=1e-12, abs=1e-305)
