import os

import pytest

from flowscope.session import overriding, create_spark_session
from flowscope.sources.reports import create_report_df
from tests import made_up


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The DST transition on 2025-03-09 exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_spark_session("flowscope-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Sample tables with about 1,000 flows."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample tables with about 10,000 flows, enough to train a model."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    """Small edge-case tables with nulls, duplicates, extreme values and malformed text."""
    return made_up.create_data_dir(
        tmp_path_factory.mktemp("odd"), small_dir, made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    """Schemas and models, but no flows, messages, lines or verdicts."""
    return made_up.create_data_dir(tmp_path_factory.mktemp("empty"), small_dir, {})


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_report_df(spark, rows, schema)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
