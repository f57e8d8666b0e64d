"""Fixtures for the shared Spark session and the test data directories."""

import os
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from hourmill.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import TABLE_COLUMNS, event_log_path, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "hourmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.compress": "false",
            "spark.sql.maxMetadataStringLength": "500",
            "spark.sql.ui.explainMode": "simple",
            # Use a zone with daylight saving to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_plan_that_cannot_scale(request: pytest.FixtureRequest) -> Iterator[None]:
    """Fail a test if any plan, even an intermediate one, has a cross join or row-wise Python UDF."""
    if "spark" not in request.fixturenames:
        yield
        return
    spark = request.getfixturevalue("spark")
    with event_log_path(spark).open("rb") as event_log:
        event_log.seek(0, os.SEEK_END)
        yield
        event_log_path(spark)
        plan_nodes = set(re.findall(rb'"nodeName":"(\w+)', event_log.read()))
    assert not plan_nodes & {
        b"CartesianProduct",
        b"BroadcastNestedLoopJoin",
        b"BatchEvalPython",
    }


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample feed, which has about 30,000 landing rows."""
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{base_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def unloaded_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the edge-case tables with nothing listed or loaded yet."""
    empty_tables = dict.fromkeys(["loan_applicants", "load_runs", "landing_files"], [])
    return write_tables(
        spark,
        tmp_path_factory.mktemp("unloaded"),
        build_edge_case_tables() | empty_tables,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


def write_tables(
    spark: SparkSession, output_dir: Path, rows_by_table: Mapping[str, list[tuple]]
) -> str:
    for name in TABLE_COLUMNS:
        pq.write_table(
            table(spark, name, rows_by_table.get(name, [])).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
