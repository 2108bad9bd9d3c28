import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from siftwell.__main__ import SPARK_CONFIG
from siftwell.schema import TABLE_SCHEMAS
from tests.brute_force.basics import Tables
from tests.odd_tables import write_edge_case_tables, write_table


@pytest.fixture(scope="session")
def spark():
    test_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries that finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONFIG | test_config)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Return synthetic tables of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return Tables(data_dir)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Return realistic sample tables with a few thousand objects."""
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes the given rows as input tables, leaving all other tables empty."""

    def _make_tables(**rows_by_table):
        data_dir = tmp_path_factory.mktemp("tables")
        for name in TABLE_SCHEMAS:
            write_table(data_dir, name, rows_by_table.get(name, []))
        return Tables(data_dir)

    return _make_tables


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_config(overrides):
        original_config = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_config.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_config
