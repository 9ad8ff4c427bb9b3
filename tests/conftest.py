import os
from pathlib import Path

import pytest

from martlet.session import session_builder
from martlet.sources.raw import RawData
from martlet.sources.warehouse import Warehouse
from tests.support import odd_shop, small_shop
from tests.support.tables import write_inputs

SETTINGS = {
    "spark.driver.memory": "6g",
    # Short jobs finish before the optimizing JIT compiler would pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "2",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = session_builder("tests").master("local[*]").config(map=SETTINGS)
    catalog_dir = str(tmp_path_factory.mktemp("catalog"))
    session = builder.config("spark.sql.warehouse.dir", catalog_dir).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark):
    """A session that mimics large-scale plans: no auto broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample(spark):
    """The generated marketplace dataset of about 3,800 orders."""
    return RawData(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def small(spark, tmp_path_factory):
    return RawData(
        spark, write_inputs(tmp_path_factory.mktemp("small"), small_shop.TABLES)
    )


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return RawData(
        spark, write_inputs(tmp_path_factory.mktemp("odd"), odd_shop.tables())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return RawData(spark, write_inputs(tmp_path_factory.mktemp("empty"), {}))
