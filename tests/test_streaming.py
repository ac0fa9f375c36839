"""Test that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from biograph.sql_definitions import get_definition_query
from biograph.storage.keyed import KeyedTable
from biograph.streaming import jobs
from biograph.streaming.runner import deduplicate_stream
from tests.support import example_feeds, feed_files
from tests.support.compare import assert_matches_sql, assert_rows_equal

# Each entry is (job, streaming source table, SQL definition of the final result).
STREAMS = [
    (jobs.stream_ctd_ingest, "disease_feed_lines", "traceable_ctd_edges"),
    (jobs.stream_string_edges, "string_links", "string_target_target"),
    (jobs.stream_interactome_dedupe, "interaction_feed_lines", "interactome_pairs"),
    (jobs.stream_target_records, "disease_feed_lines", "target_records"),
    (jobs.stream_monthly_interactions, "biogrid", "monthly_interactions"),
    (jobs.stream_association_upsert, "gene_disease_network", "association_summaries"),
]


def delete_last_checkpoint_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash just after the sink wrote a batch."""
    for commits_dir in output_dir.glob("streams/*/progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink()


@pytest.mark.parametrize(("job", "arriving", "result"), STREAMS)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, rough_root, tmp_path, job, arriving, result
):
    feeds_dir = tmp_path / "feeds"
    output_dir = tmp_path / "output"
    tables = feed_files.read_tables(Path(rough_root))
    stream_rows = tables.pop(arriving)
    random.Random(1).shuffle(stream_rows)
    for name, static_rows in tables.items():
        feed_files.write_table(name, static_rows, feeds_dir / f"{name}.parquet")
    for batch in range(3):
        feed_files.write_table(
            arriving, stream_rows[batch::3], feeds_dir / f"{arriving}.parquet/{batch}"
        )
        result_df = job(spark, str(feeds_dir), str(output_dir))
        if batch == 1:
            delete_last_checkpoint_commits(output_dir)
    assert_matches_sql(result_df, rough_root, get_definition_query(result))
    assert_matches_sql(
        job(spark, str(feeds_dir), str(output_dir)),
        rough_root,
        get_definition_query(result),
    )


def test_stream_quarantines_malformed_lines(spark, example_root, tmp_path):
    jobs.stream_ctd_ingest(spark, example_root, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "streams/ctd_edges/rejected"))
    assert_rows_equal(
        rejected_df, [("ctd_example.tsv", 32, "too_few_fields", "cut\tshort")]
    )


def test_deduplicate_stream_keeps_one_state_row_per_key_across_partitions(
    spark, tmp_path
):
    duplicates_df = spark.range(90_000, numPartitions=6).selectExpr(
        "nullif(id % 3, 0) AS key"
    )
    duplicates_df.write.parquet(source_path := str(tmp_path / "copies"))
    stream_df = spark.readStream.schema(duplicates_df.schema).parquet(source_path)
    writer = deduplicate_stream(stream_df, ["key"]).writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "state")).trigger(
        availableNow=True
    )
    query = writer.start(sink_path := str(tmp_path / "distinct"))
    query.awaitTermination()
    assert_rows_equal(spark.read.parquet(sink_path), [(None,), (1,), (2,)])
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 3
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 3 * 6


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    reports = example_feeds.TABLES["biogrid"]
    path = f"{tmp_path}/streams/monthly_interactions/table"
    counts_table = KeyedTable(spark, path, ["month", "source"])

    def publish_batch(name, rows):
        feed_files.write_table("biogrid", rows, tmp_path / "biogrid.parquet/.arriving")
        (tmp_path / "biogrid.parquet/.arriving").rename(
            tmp_path / "biogrid.parquet" / name
        )

    def wait_for_reports(min_count):
        deadline = time.monotonic() + 120
        while (
            counts_table.read() is None
            or counts_table.read().first().reports < min_count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    publish_batch("first", reports[:4])
    with ThreadPoolExecutor(1) as pool:
        root = str(tmp_path)
        future = pool.submit(
            jobs.stream_monthly_interactions, spark, root, root, "1 second"
        )
        try:
            wait_for_reports(4)
            publish_batch("second", reports[2:])
            wait_for_reports(len(reports))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result().select("reports", "human_reports"), [(9, 8)])
