import os
from pathlib import Path

import pytest

from lineloom.operators.skew import HOT_KEY_ROWS_SETTING
from lineloom.session import build_session
from tests.builders import Tables
from tests.rough_tables import write_corrupted_copy


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_corrupted_copy(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", folder, seed=1)
    return str(folder)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    overridden_keys = []

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield override_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def hot_keys(settings):
    """Lower the hot-key threshold and disable AQE partition coalescing to simulate large, skewed data."""
    settings(
        {
            HOT_KEY_ROWS_SETTING: "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["sample", "rough"])
def data_dir(request) -> str:
    """Parametrize over the sample tables and a corrupted, skewed copy that exercises the hot-key code paths."""
    if request.param == "rough":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    return Tables(spark, tmp_path)
