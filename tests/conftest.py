import os
from pathlib import Path

import pytest

from streamledger.plans.probes import HOT_KEY_SETTING
from streamledger.session import build_session
from tests.awkward import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "streamledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST and a half-hour offset exposes code that assumes UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Return a session that disables auto-broadcast joins and treats three-row keys as hot."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_SETTING, "2")
    return session


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir, awkward_rows)
    return str(data_dir)
