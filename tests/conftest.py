from __future__ import annotations

import os

import pytest

from basketline.operators.skew import HOT_GROUP_SETTING
from basketline.session import build_session
from basketline.sources.catalog import default_catalog
from tests.odd_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder with the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, empty=True)
    return str(data_dir)


@pytest.fixture(scope="session")
def catalog(spark):
    return default_catalog(spark)


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster scale by disabling auto-broadcast and lowering the hot-key threshold."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_GROUP_SETTING: "3"}
    ):
        yield


@pytest.fixture
def foreign_session(spark):
    """Simulate an externally configured session with an unusual time zone and ANSI mode off."""
    overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, overrides):
        yield
