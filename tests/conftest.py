import os
import uuid
from pathlib import Path

import pytest

from tripstrata.session import build_session
from tripstrata.sources.database import Database
from tripstrata.sources.layers import Layers


@pytest.fixture(scope="session")
def scratch_root(tmp_path_factory):
    """Temporary directory that simulates a cluster's shared checkpoint directory."""
    return tmp_path_factory.mktemp("scratch")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, scratch_root):
    """Local SparkSession. Results must not depend on the session or JVM time zone."""
    conf = {
        "spark.checkpoint.dir": str(scratch_root),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Duser.timezone=GMT-05:00",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("tripstrata-tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def without_broadcasts(spark):
    """SparkSession with automatic broadcast joins disabled to simulate full-scale joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "without_broadcasts"])
def session(request):
    """SparkSession parametrized with and without automatic broadcast joins."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_folder():
    """Path to the sample snapshot, which has a few thousand rows per table."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def database(spark):
    """Embedded database shared by all tests."""
    return Database.embedded(spark)


@pytest.fixture
def table_name():
    """Unique database table name for the current test."""
    return f"t{uuid.uuid4().hex[:12]}"


@pytest.fixture
def layers(spark, tmp_path):
    """Bronze, silver, gold and checkpoint tables in directories that do not exist yet."""
    return Layers.in_folder(spark, tmp_path / "tables")
