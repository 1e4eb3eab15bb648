from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from lotledger import build_session
from lotledger.__main__ import JOBS
from lotledger.schemas import SCHEMAS
from lotledger.workspace import materialize
from tests.dirty_data import generate_dirty_tables
from tests.support import get_sample_dir, write_table

# Each example runs a Spark job over a whole list of values, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    resource_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", resource_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    data_dir: Path = tmp_path_factory.mktemp("dirty")
    for table, rows in generate_dirty_tables().items():
        write_table(data_dir, table, rows[::2], "part-0")
        write_table(data_dir, table, rows[1::2], "part-1")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir: Path = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def folders(dirty_dir, empty_dir) -> dict[str, str]:
    return {"dirty": dirty_dir, "empty": empty_dir, "sample": get_sample_dir("sf0.001")}


@pytest.fixture(scope="module")
def started_jobs(request, spark, folders):
    """Submit the jobs for a module's tests and yield their futures, keyed by (`name`, `tables`).

    A small job uses only one core, so several run concurrently.
    """

    def run_job(name: str, tables: str) -> DataFrame:
        return materialize(JOBS[name](spark, folders[tables]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)
