import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from trackside.session import build_session, override_settings
from trackside.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a time zone with daylight saving, far from the data's, to expose time zone bugs.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def _own_scratch_space():
    with scratch_scope():
        yield


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(override_settings(spark, settings))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
