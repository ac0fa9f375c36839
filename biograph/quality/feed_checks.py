"""Data quality checks for raw feeds, to run on a new download before building the graph."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets.interactions import PROTEIN_PAIR, normalize_protein_links
from biograph.feeds.catalog import FEEDS, LINE_FEEDS, TABLE_FEEDS
from biograph.feeds.readers import FeedReader, open_feeds
from biograph.operators.cleaning import get_string_columns
from biograph.operators.mapping import to_unordered_pairs
from biograph.operators.profiling import profile_columns
from biograph.operators.unions import union_all, union_tagged
from biograph.session import create_literal_df, run_concurrently
from biograph.sources import records
from biograph.storage.scratch import resolve_output_dir
from biograph.storage.tables import StoredTable

log = logging.getLogger(__name__)


def feed_line_validation(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    feed_names: Sequence[str] = LINE_FEEDS,
) -> DataFrame:
    """Count each file's lines by validation status and quarantine malformed lines.

    Malformed lines are written to ``validation/rejected_lines`` with their location and a reason.
    Columns missing from a header go to ``validation/missing_columns``. Neither fails the job.
    """
    feeds = open_feeds(spark, input_root)
    validation_dir = f"{resolve_output_dir(spark, output_root)}/validation"
    lines = union_tagged(
        {name: feeds.parsed(name).classified() for name in feed_names}, "feed"
    )
    status = F.col("status")
    is_malformed = status.isin(records.TOO_FEW_FIELDS, records.TOO_MANY_FIELDS)
    rejected_lines = lines.filter(is_malformed).withColumnRenamed("status", "reason")
    run_concurrently(
        spark,
        [
            lambda: StoredTable(spark, f"{validation_dir}/rejected_lines").write(
                rejected_lines
            ),
            lambda: _report_missing_columns(
                feeds, feed_names, f"{validation_dir}/missing_columns"
            ),
        ],
    )
    return lines.groupBy("feed", "file_name").agg(
        F.count("*").alias("total_lines"),
        F.count_if(status == records.HEAD).alias("head_lines"),
        F.count_if(status == records.BLANK).alias("blank_lines"),
        F.count_if(status == records.COMPLETE).alias("complete_lines"),
        F.count_if(status == records.PADDED).alias("padded_lines"),
        F.count_if(is_malformed).alias("rejected_lines"),
    )


def feed_column_profile(spark: SparkSession, input_root: str) -> DataFrame:
    """Profile the string columns of the tabular feeds to detect drift between downloads."""
    feeds = open_feeds(spark, input_root)
    tables = {name: feeds.records(name) for name in TABLE_FEEDS}
    return profile_columns(
        {name: df.select(get_string_columns(df)) for name, df in tables.items()}
    )


def link_symmetry(spark: SparkSession, input_root: str) -> DataFrame:
    """List protein pairs that are linked in only one direction or have asymmetric scores."""
    links = normalize_protein_links(
        open_feeds(spark, input_root).records("string_links"), "combined_score"
    )
    pair_cols = ("protein_a", "protein_b")
    forward_flag = (F.col("protein1") < F.col("protein2")).alias("forward")
    is_forward = F.col("forward")
    score = F.col("combined_score")
    direction_stats = (
        to_unordered_pairs(links, PROTEIN_PAIR, pair_cols, forward_flag, score)
        .groupBy(*pair_cols)
        .agg(
            F.count_if(is_forward).alias("forward_rows"),
            F.count_if(~is_forward).alias("backward_rows"),
            F.max(F.when(is_forward, score)).alias("forward_score"),
            F.max(F.when(~is_forward, score)).alias("backward_score"),
        )
    )
    is_one_way = F.least("forward_rows", "backward_rows") == 0
    has_score_mismatch = ~F.col("forward_score").eqNullSafe(F.col("backward_score"))
    problem = F.when(is_one_way, "one_way").when(has_score_mismatch, "unequal")
    return direction_stats.withColumn("problem", problem).dropna(subset="problem")


def _report_missing_columns(
    feeds: FeedReader, feed_names: Sequence[str], path: str
) -> None:
    empty_df = create_literal_df(
        feeds.spark, [], "feed string, file_name string, column_name string"
    )
    missing_column_dfs = [
        records.match_headers(feeds.lines(name), FEEDS[name].layout).select(
            F.lit(name).alias("feed"),
            "file_name",
            F.explode("missing").alias("column_name"),
        )
        for name in feed_names
        if FEEDS[name].layout.header
    ]
    report = StoredTable(feeds.spark, path)
    report.write(union_all([empty_df, *missing_column_dfs]))
    example = report.read().first()
    if example is not None:
        log.warning(
            "%s lacks column %s; see %s", example.file_name, example.column_name, path
        )
