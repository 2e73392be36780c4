import os

import pytest

from jobmart.session import create_session
from tests.page_model import parse_page
from tests.support import connect_duckdb

# The tests run many small jobs, for which the JVM's optimizing JIT compiler costs more time than it saves.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xms3g",
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which whole queries are tested",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        # Hadoop spawns a process for every local file it writes, so checksum files would double that cost.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC and with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def database(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def modelled_pages(database):
    return [
        parse_page(page)
        for page in database.sql("FROM result_pages").to_arrow_table().to_pylist()
    ]
