import os
from pathlib import Path

import pytest

from cistern.session import build_session
from cistern.sources.warehouse import Warehouse
from tests.support import generated
from tests.support.data import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny jobs that finish before the optimizing JIT pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session configuration for the rest of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    """Return a directory of generated tables consisting mostly of edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generated.generate_tables(seed=7)
    )


@pytest.fixture(scope="session", params=["sample", "hostile", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    """Return the input directory, parametrized over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    if request.param == "hostile":
        return request.getfixturevalue("hostile_dir")
    return write_tables(tmp_path_factory.mktemp("empty"))
