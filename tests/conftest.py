import os
from pathlib import Path

import pytest

from patchfirst.operators import lookup
from patchfirst.runtime.session import build_session
from patchfirst.sinks.lakehouse import Lakehouse
from tests.builders import write_extract
from tests.odd_rows import make_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a large UTC offset that keeps multiple partitions in small shuffles."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            # Test data is small, so favor fast JVM startup over JIT optimization.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_extract(spark, tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(spark, tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def house(spark) -> Lakehouse:
    return Lakehouse.temporary(spark)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast threshold, then again with salted joins forced."""
    if request.param == "salted":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
