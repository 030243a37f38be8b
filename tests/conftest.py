from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import generate_edge_case_tables, append_input_files
from topicweir.operators.joins import BROADCAST_LIMIT_KEY
from topicweir.session import build_session
from topicweir.storage import Folder


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone with a fractional-hour UTC offset."""
    session = build_session(
        "topicweir-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset path: a two-hour log (~20,000 records) and its control tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def data(tmp_path) -> Path:
    """Return an input archive path for the test to populate."""
    return tmp_path / "data"


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def nothing_fits(spark) -> Iterator[None]:
    """Lower the broadcast thresholds to force every operator onto its large-table code path."""
    conf_overrides = {
        BROADCAST_LIMIT_KEY: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_fits")
