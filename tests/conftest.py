import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.builders import create_arrow_table
from tests.odd_rows import EDGE_CASE_ROWS
from viewlake import Lake, build_session

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to compare queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        # Many short queries finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Share one class loader across queries so generated code is compiled only once.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Performance tests read every stage's metrics. Above this limit, Spark evicts even recent skipped stages.
        "spark.ui.retainedStages": "100000",
        # Results must not depend on the recommended settings, so override the main ones.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    session = build_session("viewlake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def _outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, spark, _outcomes):
    """Run ``check(session, name)`` concurrently for the cases of a test parametrized by ``name``.

    Small queries leave most cores idle, so the first case runs the checks for all selected cases
    in a thread pool, each in its own Spark session. Every case then reports its own result.
    """

    def run_in_new_session(
        check: Callable[[SparkSession, str], None], name: str
    ) -> None:
        session = spark.newSession()
        session._jvm.SparkSession.setActiveSession(session._jsparkSession)
        check(session, name)

    def run_check(check: Callable[[SparkSession, str], None]) -> None:
        if request.node not in _outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    _outcomes[case] = pool.submit(
                        run_in_new_session, check, case.callspec.params["name"]
                    )
        _outcomes[request.node].result()

    return run_check


@pytest.fixture(scope="session")
def odd_tables(request, data_root, tmp_path_factory) -> Path:
    """Return a directory containing the input tables with edge-case rows appended."""
    input_dir = data_root / request.config.getoption("--tables", "sf0.001")
    output_dir = tmp_path_factory.mktemp("odd tables")
    for name, rows in EDGE_CASE_ROWS.items():
        edge_case_table = create_arrow_table(name, rows)
        base_table = pq.read_table(input_dir / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
    return output_dir


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        pq.write_table(create_arrow_table(name, []), output_dir / f"{name}.parquet")
    return output_dir
