import random

import duckdb

from biograph.llm import jobs, url_filter
from biograph.llm.url_filter import filter_urls
from biograph.session import create_literal_df
from biograph.sql_definitions import get_definition_query
from tests.llm.support import create_documents_df, read_rows, write_table
from tests.support.compare import assert_rows_equal, get_executed_plan, settings

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    *(None, "", "example.com/en/", "://", "http:///en/", "http://com", "http://com/"),
    *(
        "HTTP://WWW.Example.COM/en/x",
        "http://a.www.example.com/en/",
        "http://example.com/EN/",
    ),
    *(
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://example.com./en/",
    ),
    *(
        "http://example.com?/en/",
        "x?u=ftp://a.net/es/://b",
        "http://É.net/fr/\n#",
        "a://.net/es/",
    ),
    *(
        "http://u@example.com/en/",
        "http://a.net/fr/\U0010ffff",
        "http://a.net/es/" + "é" * 50_000,
    ),
]


def test_job_matches_sql_definition_without_python_udfs(spark, sample_root, tmp_path):
    rows = read_rows(sample_root, "pages", "page_id", "url")
    ids, urls = zip(
        *rows, *rows[:9], *((None, url) for url in EDGE_CASE_URLS), strict=True
    )
    root = write_table(tmp_path, "pages", page_id=ids, url=urls)
    duckdb.read_parquet(f"{root}/pages.parquet").create_view("pages")
    result_df = jobs.url_verdicts(spark, root)
    assert_rows_equal(
        result_df, duckdb.sql(get_definition_query("url_verdicts")).fetchall()
    )
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_nested_rules_apply_across_range_partitions_and_skewed_host_is_split(
    spark, monkeypatch
):
    rng = random.Random(10)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c" * 70], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/a", "/ab", "/", "/é" * 20], k=rng.randint(0, 4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(250)
    ]
    host_path_pairs = [generate_host_and_path() for _ in range(800)] + [
        ("a.b", f"/a/{i}") for i in range(800)
    ]
    expected = []
    for page_id, (host, path) in enumerate(host_path_pairs):
        matching_rules = (
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        )
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "block"))[-2:])
        )

    max_partition_fractions = []
    original_store = url_filter.store

    def store_and_record_skew(df):
        stored_df = original_store(df)
        if "range" in stored_df.columns:
            partition_sizes = [
                size for _, size in stored_df.groupBy("range").count().collect()
            ]
            max_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return stored_df

    monkeypatch.setattr(url_filter, "store", store_and_record_skew)
    pages_df = create_documents_df(
        spark,
        [(page_id, f"http://{host}{path}?q") for page_id, host, path, _, _ in expected],
        PAGES,
    )
    rules += [(None, "/", "allow"), ("", "", "allow"), ("a", None, None)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(
            filter_urls(pages_df, create_literal_df(spark, rules, RULES), "block"),
            expected,
        )
    assert len(max_partition_fractions) == 2
    assert max(max_partition_fractions) < 0.25


def test_handles_empty_inputs(spark):
    rules_df = create_literal_df(spark, [("COM", None, "block")], RULES)
    pages_df = create_documents_df(spark, [(1, "http://a.com")], PAGES)
    assert_rows_equal(
        filter_urls(pages_df, rules_df), [(1, "a.com", "", "com", "block")]
    )
    assert_rows_equal(
        filter_urls(pages_df, rules_df.limit(0)), [(1, "a.com", "", None, "allow")]
    )
    assert_rows_equal(filter_urls(pages_df.limit(0), rules_df), [])
