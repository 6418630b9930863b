import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from tests.exports import generate_dirty_exports, write_exports


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks once to mimic cluster behavior.
    return build_session("local[*, 2]", config)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample exports at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("messy"), **generate_dirty_exports(seed=7)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))
