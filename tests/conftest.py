"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from marketledger.plans.warehouse import Warehouse
from marketledger.session import build_session
from tests.builders import InputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            # No scope uses this zone, so it exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def inputs(spark, tmp_path):
    return InputFolder(spark, tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
