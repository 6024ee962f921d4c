import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from shelfline.session import build_session

    base = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[4]", shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": str(base / "warehouse")})
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(str(base / "checkpoints"))
    session.conf.set("spark.shelfline.output.dir", str(base / "out"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_dir):
    return f"{data_dir}/sf0.01"
