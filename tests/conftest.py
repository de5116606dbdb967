import os
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import SparkSession

from cuadre.session import build_session, run_concurrently
from tests.tables import EdgeCaseDataGenerator, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled and thresholds low enough to split groups of a few hundred rows.

    Its time zone is far from both UTC and the bank's time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.cuadre.smallRows", "150")
    session.conf.set("spark.cuadre.sliceRows", "150")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return EdgeCaseDataGenerator(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_all_tables(spark, strained, sample_dir, odd_dir, empty_dir) -> Callable:
    """Run ``check(session, data_dir)`` concurrently on the sample, edge-case (using ``strained``) and empty datasets."""

    def run_with_error_context(
        check: Callable, session: SparkSession, data_dir: str
    ) -> None:
        try:
            check(session, data_dir)
        except Exception as exc:
            exc.add_note(f"tables: {data_dir}")
            raise

    def run(check: Callable) -> None:
        cases = ((spark, sample_dir), (strained, odd_dir), (spark, empty_dir))
        run_concurrently(
            spark, *(partial(run_with_error_context, check, *case) for case in cases)
        )

    return run
