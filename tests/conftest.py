import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.comparison import ExpectedResults
from tests.rough_data import write_dirty_data
from tests.running import JobResults, watched_writer
from tests.tiny_shop import write_shop
from tillwise.config import RunConfig
from tillwise.definitions import Definitions
from tillwise.jobs import JOBS
from tillwise.session import local_session

JOB_FIXTURES = {"results", "shop_results"}

# Tests run many short jobs, where the overhead of the optimizing JIT compiler outweighs its benefit.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
}


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Order end-to-end job tests last so that the jobs can run in the background during the other tests."""
    items.sort(key=lambda test: not JOB_FIXTURES.isdisjoint(test.fixturenames))


@pytest.fixture(scope="session", autouse=True)
def jobs_start_early(request: pytest.FixtureRequest) -> None:
    for name in JOB_FIXTURES.intersection(
        name for test in request.session.items for name in test.fixturenames
    ):
        request.getfixturevalue(name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(8, settings=FAST_STARTUP_CONF | settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def unmerged(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large data: more shuffle partitions, no AQE coalescing, no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the sf0.01 tables with injected nulls, duplicates, conflicting records and hot keys."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_data(f"{data_root}/sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def expected(data_dir: str) -> ExpectedResults:
    return ExpectedResults(data_dir, Definitions())


@pytest.fixture(scope="session")
def results(
    spark: SparkSession, data_dir: str, request: pytest.FixtureRequest
) -> Iterator[JobResults]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", property(watched_writer))
        with JobResults(spark, data_dir, JOBS, request) as job_results:
            yield job_results


@pytest.fixture(scope="session")
def shop_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(spark, tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="session")
def shop_results(
    spark: SparkSession, shop_dir: str, request: pytest.FixtureRequest
) -> Iterator[JobResults]:
    config = RunConfig(extract_dir=shop_dir, output_dir=f"{shop_dir}/outputs")
    with JobResults(spark, shop_dir, JOBS, request, config) as job_results:
        yield job_results


@pytest.fixture
def result(results: JobResults, request: pytest.FixtureRequest) -> list[dict]:
    """Return the output rows of the job named by the test's `job` marker."""
    return results[request.node.get_closest_marker("job").args[0]].table.to_pylist()
