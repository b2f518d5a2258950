import os
from pathlib import Path

import pytest

from lineweave.plans.timeline import HOT_KEY_SETTING
from lineweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_slicing(request, spark):
    """Run a test twice: with the default hot key threshold, and treating keys with more than three rows as hot."""
    if request.param == "sliced keys":
        spark.conf.set(HOT_KEY_SETTING, "3")
    yield
    spark.conf.unset(HOT_KEY_SETTING)
