import os
from pathlib import Path

import pytest

from partlife.session import build_session
from partlife.storage.scratch import CHECKPOINT_SETTING
from tests.building import write_tables
from tests.hostile import generate_adversarial_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Limit retained query plans to leave enough heap for the large-file tests.
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Simulate large inputs by disabling automatic broadcasts and splitting skewed partitions."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        }
    )


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )
