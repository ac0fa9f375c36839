"""Test that job results are independent of the Arrow batch size."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from biograph.llm import jobs

JOBS = [
    jobs.packed_pieces,
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.repeated_bytes,
    jobs.toxicity_scores,
    jobs.benchmark_leaks,
    jobs.nearest_vectors,
    jobs.token_counts,
    jobs.secret_spans,
]
# One size is smaller than a single long document; the other is larger than the whole table.
BATCH_SIZES = ["8k", "64m"]


@pytest.fixture(scope="module")
def results(spark, sample_root):
    """Map each job to futures of its collected rows, one per batch size."""

    def run_job(job, batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch_size)
        result_df = job(session, sample_root)
        return result_df.orderBy(result_df.columns).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            job: [pool.submit(run_job, job, batch_size) for batch_size in BATCH_SIZES]
            for job in JOBS
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_results_are_independent_of_batch_size(results, job):
    small_batch_rows, large_batch_rows = (future.result() for future in results[job])
    assert large_batch_rows
    for actual, expected in zip(small_batch_rows, large_batch_rows, strict=True):
        assert list(actual) == [
            pytest.approx(v) if isinstance(v, float) else v for v in expected
        ]
