"""Shared fixtures for Spark sessions and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pagesift import settings
from tests import odd_wiki


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a local session in a time zone where daylight saving time starts within the test data's two weeks."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[4]").config(map=options).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Create a session that forces large-data plans on small tables: broadcasts are disabled and hot keys are split."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, "0")
    session.conf.set(settings.ROWS_PER_TASK, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request) -> SparkSession:
    """Run a test with both the default and the large-data query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def count_checkpoints(spark) -> Callable[[], int]:
    """Return a function that counts the checkpoints created during the test that are still on disk."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    preexisting = set(checkpoint_dir.glob("*/rdd-*"))
    return lambda: len(set(checkpoint_dir.glob("*/rdd-*")) - preexisting)


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys) -> Callable[[], str]:
    """Return a function that reads the query plans checkpointed or explained since its last call or test start."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    return lambda: capsys.readouterr().out


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_wiki.write(tmp_path_factory.mktemp("odd"), odd_wiki.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_wiki.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(
    params=[
        ("spark", "sample_dir"),
        ("spark", "odd_dir"),
        ("cramped_spark", "odd_dir"),
    ],
    ids="-".join,
)
def setup(request) -> tuple[SparkSession, str]:
    """Return ``(spark, data_dir)`` for sample data, edge-case data, and edge-case data with large-data plans."""
    return tuple(map(request.getfixturevalue, request.param))
