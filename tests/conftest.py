from __future__ import annotations

import os
import sys
import tempfile

import pytest

from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return s


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(DATA, "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(DATA, "odd")
    return path if os.path.isdir(path) else os.path.join(DATA, "sf0.001")


@pytest.fixture()
def work(spark) -> str:
    """A fresh lake root for one test."""
    from tierline.session import new_work_dir
    return new_work_dir(spark, "test")
