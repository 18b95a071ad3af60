import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root():
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="orderflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


# Table folders the model-checked tests run on; TEST_SCALES overrides the list.
SCALES = os.environ.get("TEST_SCALES", "sf0.001,odd").split(",")


@pytest.fixture(scope="session", params=SCALES)
def table_dir(request, data_root):
    path = Path(data_root) / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(Path(data_root) / "sf0.001")
