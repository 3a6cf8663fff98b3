from __future__ import annotations

import pytest

from hourbook.session import get_or_create_session, overridden
from hourbook.sources.scratch import CHECKPOINT_DIR_KEY
from tests.hostile import generate_edge_case_month
from tests.support import LARGE_DATA_CONF, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as if large"])
def any_size(request, spark):
    with overridden(spark, LARGE_DATA_CONF if request.param == "as if large" else {}):
        yield


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("hostile"), generate_edge_case_month(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})
