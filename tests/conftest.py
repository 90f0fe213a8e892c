import os

import pytest

from connsift.operators import joins, ordering
from connsift.session import build_session
from connsift.sources.tables import default_attack_classes
from tests.records import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, which the JVM's optimising compiler only slows down.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC"
        ),
    }
    with build_session("local[4]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(sample_tables):
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def attack_classes(spark):
    return default_attack_classes(spark)


@pytest.fixture
def as_if_large(monkeypatch):
    """Override size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(ordering, "BYTES_PER_RANGE", 2)
    monkeypatch.setattr(ordering, "MAX_RANGES", 5)
