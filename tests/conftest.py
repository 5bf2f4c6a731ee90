import os
from pathlib import Path

import hypothesis
import pytest

from basketloom.session import build_session
from tests.odd_shop import make_edge_case_tables
from tests.support import write_shop
from tests.worked_shop import TABLES as WORKED_TABLES

# Disable Hypothesis deadlines because load from Spark makes example timings unreliable.
hypothesis.settings.register_profile(
    "unhurried", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("unhurried")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to catch any step that shifts timestamp_ntz values.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with build_session("basketloom tests", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def small_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("odd_shop"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def worked_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("worked_shop"), **WORKED_TABLES)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
