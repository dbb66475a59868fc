import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerline.session import tune


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    tune(session)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def folder_small() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def folder_odd() -> str:
    # The odd tables sit beside the scale folders.
    return str(Path(data_dir()) / "odd")
