"""Test the generic operators against plain Python and pandas on generated rows with nulls and ties."""

import random
from collections import Counter
from itertools import product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from biograph.operators import cleaning, lists, overlaps, profiling, ranking
from biograph.operators.grid import grid_join
from biograph.operators.mapping import EdgeMapping, enrich
from biograph.operators.overlaps import by_overlap, find_top_overlaps
from biograph.operators.records import RecordPart, assemble_records
from biograph.session import create_literal_df
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows_equal, collect_rows

NULLABLE_SMALL_INTS = st.none() | st.integers(-2, 3)
PAIR_LISTS = st.lists(
    st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS), min_size=8, max_size=60
)
OWNERS = ("owner", "item", "weight")
CANDIDATES = ("candidate", "item", "size")
hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def make_key_value_df(spark, pairs):
    return create_literal_df(spark, pairs, "key bigint, value bigint")


@hypothesis_settings
@given(PAIR_LISTS)
def test_rank_max_ties_matches_pandas(spark, pairs):
    ranks = pd.DataFrame(pairs, dtype=float).groupby(0)[1].rank(method="max")
    expected = [
        (*p, None if pd.isna(r) else r) for p, r in zip(pairs, ranks, strict=True)
    ]
    assert_rows_equal(
        ranking.rank_max_ties(
            make_key_value_df(spark, pairs), ["key"], "value", "rank"
        ),
        expected,
    )


@hypothesis_settings
@given(PAIR_LISTS, st.integers(1, 5))
def test_first_per_group_ignores_partitioning_and_is_idempotent(
    spark, pairs, num_partitions
):
    df = make_key_value_df(spark, pairs).repartition(num_partitions)
    order_by = [F.desc_nulls_last("value")]
    expected = [
        (key, max(vs - {None}, default=None)) for key, vs in group_by_key(pairs).items()
    ]
    first_df = ranking.first_per_group(df, ["key"], order_by)
    assert_rows_equal(first_df, expected)
    assert_rows_equal(ranking.first_per_group(first_df, ["key"], order_by), expected)


def test_unique_min_per_group_drops_tied_and_all_null_groups(spark):
    pairs = [
        (1, 5),
        (1, 7),
        (1, 7),
        (2, 3),
        (2, 3),
        (2, 4),
        (3, None),
        (4, None),
        (4, 9),
    ]
    min_df = ranking.unique_min_per_group(
        make_key_value_df(spark, pairs), ["key"], "value"
    )
    assert_rows_equal(min_df, [(1, 5), (4, 9)])


def test_row_numbers_are_consecutive_across_partitions_for_skewed_group(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("key")
    df = spark.range(6_000).select(key, "id")
    numbered_df = ranking.add_row_number(df, ["key"], [F.desc("id")], "number")
    group_counts = Counter()
    for group, _, row_number in sorted(
        collect_rows(numbered_df), key=lambda row: -row[1]
    ):
        group_counts[group] += 1
        assert row_number == group_counts[group]
    assert group_counts[None] == 2_000


def test_explode_sequence_distributes_long_sequence_across_partitions(spark):
    exploded_df = ranking.explode_sequence(
        make_key_value_df(spark, [(1, 1), (2, 50_001)]), F.col("value"), "number"
    )
    rows = collect_rows(exploded_df.select("key", "number", F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [
        (1, 1),
        *((2, n) for n in range(1, 50_002)),
    ]
    assert len({partition_id for key, _, partition_id in rows if key == 2}) > 1


def test_top_n_per_group_supports_n_above_spark_limit(spark):
    df = spark.range(4_000).withColumn("key", F.col("id") % 2)
    top_df = ranking.top_n_per_group(df, ["key"], ["id"], 1_500)
    assert_rows_equal(
        top_df, [(value, value % 2, value // 2 + 1) for value in range(3_000)]
    )


def test_concat_distinct_preserves_first_occurrence_order(spark):
    data = [
        (1, "b", 2**40),
        (1, "a", 70_000),
        (1, "b", -5),
        (1, None, 0),
        (1, "", 9),
        (2, None, 1),
    ]
    df = create_literal_df(spark, data, "key int, value string, place bigint")
    assert_rows_equal(
        lists.concat_distinct(df, ["key"], "value", "place", "|"), [(1, "b||a")]
    )


def test_sentinels_are_nullified_only_in_string_columns(spark):
    df = create_literal_df(
        spark, [("-", 1), ("a-", -1), ("x\nDNA", 2)], "`a.b c` string, n int"
    )
    assert_rows_equal(
        cleaning.nullify_sentinel(df, "-"), [(None, 1), ("a-", -1), ("x\nDNA", 2)]
    )
    assert_rows_equal(
        cleaning.nullify_matching(df, "NA"), [("-", 1), ("a-", -1), (None, 2)]
    )


@hypothesis_settings
@given(PAIR_LISTS, PAIR_LISTS)
def test_edge_mapping_and_loss_counts_match_nested_loop_join(spark, edges, lookup_rows):
    def find_matches(endpoint):
        return [
            value
            for key, value in lookup_rows
            if key == endpoint and endpoint is not None
        ]

    edges_df = make_key_value_df(spark, edges).toDF("a", "b")
    mapping = EdgeMapping(
        edges_df, ("a", "b"), make_key_value_df(spark, lookup_rows), "key", "value"
    )
    expected = [
        (x, y) for a, b in edges for x in find_matches(a) for y in find_matches(b)
    ]
    match_counts = Counter(
        bool(find_matches(a)) + bool(find_matches(b)) for a, b in edges
    )
    assert_rows_equal(mapping.mapped(), expected)
    assert_rows_equal(
        mapping.losses(),
        [
            (
                len(edges),
                match_counts[2],
                match_counts[1],
                match_counts[0],
                len(expected),
            )
        ],
    )


def test_enrich_preserves_all_fact_rows(spark):
    facts_df = make_key_value_df(spark, [(1, 10), (2, 20), (None, 30)]).select(
        "value", "key"
    )
    lookup_df = make_key_value_df(spark, [(1, 7), (1, 8), (None, 9)]).toDF(
        "key", "found"
    )
    expected = [(10, 1, 7), (10, 1, 8), (20, 2, None), (30, None, None)]
    assert_rows_equal(enrich(facts_df, {"key": lookup_df}), expected)


def test_assemble_records_expands_repeated_attributes_and_requires_anchor(spark):
    lines = [
        (1, "id", "a"),
        (1, "x", "p"),
        (1, "x", "q"),
        (1, "y", "r"),
        (2, "id", None),
    ]
    lines += [(2, "id", None), (3, "x", "s"), (None, "id", "t"), (1, "other", "u")]
    df = create_literal_df(spark, lines, "key int, kind string, value string")
    parts = [RecordPart("x", {"value": "x"}), RecordPart("y", {"value": "y"})]
    records_df = assemble_records(df, "key", "kind", RecordPart("id", {}), parts)
    assert_rows_equal(
        records_df, [(1, "p", "r"), (1, "q", "r"), (2, None, None), (2, None, None)]
    )


def test_column_and_row_profiles(spark):
    data = [("é😀", 0.0), ("é😀", -0.0), ("", None), ("-", 1.0), (None, None)]
    df = create_literal_df(spark, data, "word string, number double")
    expected = [
        ("full", "word", 5, 1, 1, 1, 3, 2),
        ("full", "number", 5, 2, 0, 0, 2, 3),
        ("empty", "word", 0, 0, 0, 0, 0, None),
    ]
    tables = {"full": df, "empty": df.select("word").limit(0)}
    assert_rows_equal(profiling.profile_columns(tables), expected)
    assert_rows_equal(profiling.profile_rows(df), [(5, 4, 3)])


@hypothesis_settings
@given(PAIR_LISTS, PAIR_LISTS)
def test_compare_multisets_matches_counter_difference(spark, left, right):
    diff_counts = [
        (Counter(a) - Counter(b)).total() for a, b in ((left, right), (right, left))
    ]
    result_df = profiling.compare_multisets(
        make_key_value_df(spark, left), make_key_value_df(spark, right)
    )
    assert_rows_equal(result_df, [(len(left), len(right), *diff_counts)])


def test_grid_join_emits_each_pair_once_and_splits_skewed_key(spark):
    left = [(0, value) for value in range(60)] + [(0, 0), (1, 1), (2, 2), (None, 3)]
    right = [(0, value) for value in range(40)] + [(1, 1), (1, 1), (None, 3)]
    dfs = make_key_value_df(spark, left), make_key_value_df(spark, right).toDF(
        "key", "other"
    )
    joined_df = grid_join(dfs, "key", block_rows=10)
    rows = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (k, a, b)
        for k, a in left
        for right_key, b in right
        if k == right_key and k is not None
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 3


def test_grid_join_splits_key_skewed_only_by_multiway_fanout(spark):
    dfs = [
        spark.range(10).select(F.lit(0).alias("key"), F.col("id").alias(c))
        for c in "abc"
    ]
    rows = collect_rows(
        grid_join(dfs, "key", block_rows=10).withColumn("task", F.spark_partition_id())
    )
    assert sorted(row[1:4] for row in rows) == list(product(range(10), repeat=3))
    assert max(Counter(row[4] for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("hubs", [0, 1, 3, 20])
def test_find_top_overlaps_matches_brute_force(spark, hubs):
    rng, limit = random.Random(hubs), 3

    def generate_item_sets(count):
        return {
            member: {hub for hub in range(hubs) if rng.random() < 0.6}
            | set(rng.sample(range(100, 400), rng.randrange(3)))
            for member in range(count)
        }

    owner_items = generate_item_sets(60)
    candidate_items = generate_item_sets(90)
    weights, sizes = (
        {key: rng.randrange(1, 4) for key in range(400)} for _ in range(2)
    )
    excluded = {
        (owner, c) for owner in owner_items for c in rng.sample(range(90), owner)
    }
    all_pairs = {
        (
            owner,
            candidate,
            sizes[candidate],
            sum(map(weights.get, owner_items[owner] & candidate_items[candidate])),
        )
        for owner in owner_items
        for candidate in candidate_items
        if owner_items[owner] & candidate_items[candidate]
        and (owner, candidate) not in excluded
    }
    owners = [
        (owner, item, weights[item])
        for owner in owner_items
        for item in owner_items[owner]
    ]
    candidates = [
        (c, item, sizes[c]) for c in candidate_items for item in candidate_items[c]
    ]
    dfs = [
        create_literal_df(spark, owners, "owner int, item int, weight int"),
        create_literal_df(spark, candidates, "candidate int, item int, size int"),
        create_literal_df(spark, excluded, "owner int, candidate int"),
    ]
    for rank_fn in (by_overlap, lambda overlap, size: [-overlap / size]):
        top_pairs = (
            sorted(pairs, key=lambda p: (*rank_fn(p[3], p[2]), p[1]))[:limit]
            for pairs in group_by_key((pair[0], pair) for pair in all_pairs).values()
        )
        expected = [
            (*pair, rank)
            for pairs in top_pairs
            for rank, pair in enumerate(pairs, start=1)
        ]
        assert_rows_equal(
            find_top_overlaps(*dfs, limit, block_rows=10, ranking=rank_fn), expected
        )


@pytest.fixture
def pairs_measured(spark, monkeypatch):
    """Return a function that counts the pairs scored to find each member's top three overlaps."""
    counts, original_summed = [], overlaps._summed

    def summed_spy(pairs):
        counts.append(original_summed(pairs).count())
        return original_summed(pairs)

    def count_scored_pairs(memberships):
        members_df = create_literal_df(
            spark, memberships, "member int, hub int"
        ).selectExpr("*", "1")
        input_dfs = (members_df.toDF(*columns) for columns in (OWNERS, CANDIDATES))
        find_top_overlaps(
            *input_dfs, create_literal_df(spark, [], "owner int, candidate int"), 3, 100
        )
        return sum(counts)

    monkeypatch.setattr(overlaps, "_summed", summed_spy)
    return count_scored_pairs


@pytest.mark.parametrize("hubs", [20, 200])
def test_scored_pairs_per_member_are_independent_of_hub_count(pairs_measured, hubs):
    assert (
        pairs_measured([(member, member % hubs) for member in range(150 * hubs)])
        == 600 * hubs
    )


def test_most_pairs_are_pruned_for_overlapping_hubs(pairs_measured):
    rng = random.Random(1)
    memberships = [
        pair for pair in product(range(1_000), range(16)) if rng.random() < 0.5
    ]
    assert pairs_measured(memberships) < 1_000**2 / 10


def test_large_hub_yields_only_top_n_pairs_per_owner(spark):
    members_df = spark.range(100_000).select("id", F.lit("hub"), F.lit(1))
    result_df = find_top_overlaps(
        members_df.toDF("owner", "item", "weight"),
        members_df.toDF("candidate", "item", "size"),
        create_literal_df(spark, [], "owner bigint, candidate bigint"),
        limit=3,
    )
    assert_rows_equal(
        result_df.groupBy("candidate").count(),
        [(candidate, 100_000) for candidate in range(3)],
    )
