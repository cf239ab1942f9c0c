"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 and the
`odd` copy of the tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from shoplens.session import REQUIRED_CONF


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (SparkSession.builder.master("local[8]").appName("shoplens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # Jobs keep results and streaming checkpoints under
               # spark.checkpoint.dir; a test run gets its own folder.
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints"))))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
