import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from biograph.job_index import JOBS
from biograph.session import start_session
from tests.support import example_feeds, feed_files, rough_feeds

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Generated code is too short-lived in tests to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def start_jobs(spark, request):
    """Yield a function that submits the job for each selected test's ``name`` parameter.

    The function returns futures of Arrow tables, keyed by job name. Small jobs spend most of their
    time waiting for Spark, so several run concurrently.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]

    def run_job(name, root):
        return JOBS[name](spark, root).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield lambda root: {
            name: pool.submit(run_job, name, root) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_root(data_dir):
    """Generated feeds that are large enough to measure the quality of estimates and models."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_root(data_dir, tmp_path_factory):
    """The smallest generated feeds with injected nulls, duplicates, skewed keys and edge cases."""
    tables = rough_feeds.inject_dirty_data(feed_files.read_tables(data_dir / "sf0.001"))
    return feed_files.write_tables(tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_root(tmp_path_factory):
    return feed_files.write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_root(tmp_path_factory):
    """A few hand-written rows for every feed, as Parquet tables."""
    return feed_files.write_tables(
        example_feeds.TABLES, tmp_path_factory.mktemp("example")
    )


@pytest.fixture(scope="session")
def example_downloads(tmp_path_factory):
    """The ``example_root`` rows as text files, gzip files, an archive and a SQLite database."""
    return feed_files.write_downloads(
        example_feeds.TABLES, tmp_path_factory.mktemp("downloads")
    )
