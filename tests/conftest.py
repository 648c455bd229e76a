from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from rxcadence.operators.skew import BROADCAST_BYTES_SETTING, SLICE_ROWS_SETTING
from rxcadence.session import build_session
from tests.building import write_skewed_tables, session_settings

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Force large-table code paths on small inputs: slicing, salted joins and many range partitions.
LARGE_TABLE_SETTINGS = {
    SLICE_ROWS_SETTING: "7",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rxcadence-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Skewed copy of the smallest dataset: extra nulls and a third of the lines on one customer."""
    skewed_dir = tmp_path_factory.mktemp("rough")
    write_skewed_tables(data_root / "sf0.001", skewed_dir)
    return str(skewed_dir)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
