import os

import pytest

from tests import awkward_lake
from tests.support import SnapshotBuilder
from zonetally.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Test runs are too short to benefit from the optimising JIT compiler (C2).
    java_options = f"-XX:TieredStopAtLevel=1 -Xmn400m -Dderby.system.home={temp_dir}"
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            # Results must not depend on the session time zone; this one has a March DST transition.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_lake.build_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def snapshot(tmp_path):
    """Return a snapshot builder whose catalog has the CARS feed and its only table, ``cars``."""
    builder = SnapshotBuilder(tmp_path / "snapshot")
    builder.feed("CARS", "DAILY", "CAR", {"": "cars"})
    builder.table(
        "cars",
        "vehicle_id INTEGER required key",
        "vehicle_code STRING",
        "price NUMERIC",
    )
    return builder
