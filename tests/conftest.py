import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from strainlens.operators.lanes import LANE_SETTING
from strainlens.operators.relational import BROADCAST_SETTING
from strainlens.session import build_session
from strainlens.sources.storage import FileSystemStorage


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a DST time zone and tiny Arrow batches. Results must not depend on either."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def storage(spark):
    return FileSystemStorage(spark)


@pytest.fixture
def cluster_plans(spark):
    """Disable broadcasts and shuffle partition coalescing to get the query plans used for large inputs."""
    settings = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def narrow_lanes(spark):
    """Reduce the lane size so that even a small sample is partitioned across many lanes and shards."""
    spark.conf.set(LANE_SETTING, "5000")
    yield
    spark.conf.unset(LANE_SETTING)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects a write failure and asserts that the job raises it.

    The failure occurs just before writing to a table whose path contains all the given substrings.
    """
    original_save = DataFrameWriter.save

    @contextmanager
    def inject_write_failure(*path_parts):
        def save_or_fail(writer, path, *args, **kwargs):
            if all(part in f"{path}/" for part in path_parts):
                raise InterruptedError("stopped for the test")
            original_save(writer, path, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(DataFrameWriter, "save", save_or_fail)
            yield

    return inject_write_failure
