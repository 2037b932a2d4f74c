import os
import uuid

import pytest

from basketwise import limits
from basketwise.session import build_session
from tests import shops

# Thresholds low enough to force the large-table query plans on just a few rows.
LOW_LIMITS_CONF = {
    limits.BROADCAST_BYTES.setting: 0,
    limits.BROADCAST_VECTORS.setting: 7,
    limits.HOT_KEY_ROWS.setting: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small", "large"])
def either_plan(request, configure):
    """Run a test with both the small-table and the large-table query plans."""
    if request.param == "large":
        configure(LOW_LIMITS_CONF)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample datasets")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return shops.write_dataset(
        tmp_path_factory.mktemp("odd"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shops.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def new_table(spark, tmp_path):
    def create_table(table_cls, rows=None):
        name = f"table_{uuid.uuid4().hex}"
        table = table_cls(spark, name, str(tmp_path / f"the shop's {name}"))
        if rows is not None:
            table.append(rows)
        return table

    return create_table
