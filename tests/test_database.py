"""Test JDBC loads against a Derby database embedded in the test JVM."""

import dataclasses
import math
from unittest import mock

import pytest
from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hourmill import loans
from hourmill.session import temporary_settings
from hourmill.sources import database
from hourmill.sources.database import DatabaseSettings, DatabaseTable
from tests.support import applicant_row, collect_sorted_rows, table

HOUR = "2023010109"


@pytest.fixture
def target(spark):
    settings = dataclasses.replace(
        DatabaseSettings.embedded(spark, "applicants"), connections=4
    )
    target = DatabaseTable(spark, settings, loans.SCHEMA_WITH_LINEAGE)
    target.create()
    return target


@pytest.fixture
def twins(spark):
    return table(spark, "loan_applicants", [applicant_row(1, 1, HOUR)] * 2)


def table_names(spark, target):
    tables_df = spark.read.jdbc(target.settings.url, "SYS.SYSTABLES").filter(
        "TABLETYPE = 'T'"
    )
    return [row.TABLENAME for row in tables_df.collect()]


def test_task_retry_does_not_add_duplicates(spark, target, twins, monkeypatch):
    original_write = target._write

    def write_twice(rows, name, mode):
        for _ in range(2 if mode == "append" else 1):
            original_write(rows, name, mode)

    monkeypatch.setattr(target, "_write", write_twice)
    assert target.append(twins) == 2
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(twins)
    assert table_names(spark, target) == ["APPLICANTS"]


def test_failed_append_leaves_no_partial_data(spark, target, twins, monkeypatch):
    original_write = target._write

    def fail_after_partial_write(rows, name, mode):
        original_write(rows.limit(1), name, mode)
        if mode == "append":
            raise ConnectionError("connection lost")

    monkeypatch.setattr(target, "_write", fail_after_partial_write)
    with pytest.raises(ConnectionError):
        target.append(twins)
    assert target.read().isEmpty() and table_names(spark, target) == ["APPLICANTS"]


def test_partitioned_read_is_balanced_and_complete_with_skewed_file_id(spark, target):
    rows = [applicant_row(5, row_no, HOUR) for row_no in range(-200, 200)]
    edge_case_rows = [
        applicant_row(-(2**63), 2**63 - 1, HOUR, age=-(2**31)),
        applicant_row(None, None, None, **dict.fromkeys(loans.FIELDS)),
    ]
    input_df = table(spark, "loan_applicants", rows + edge_case_rows)
    target.append(input_df)

    assert collect_sorted_rows(target.read()) == collect_sorted_rows(input_df)
    partition_sizes = [
        row[1] for row in target.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 110


def test_writes_nan_and_infinity_as_null(spark, target):
    row = applicant_row(
        1, 1, HOUR, debt_ratio=math.nan, revolving_utilization=-math.inf
    )
    target.append(table(spark, "loan_applicants", [row]))
    assert collect_sorted_rows(
        target.read().select("debt_ratio", "revolving_utilization")
    ) == [(None, None)]


def test_missing_table_raises_error(spark, target, twins):
    settings = dataclasses.replace(target.settings, table="absent")
    missing_table = DatabaseTable(spark, settings, loans.SCHEMA_WITH_LINEAGE)
    for action in (missing_table.read, lambda: missing_table.append(twins)):
        with pytest.raises((Py4JJavaError, PySparkException), match="(?i)absent"):
            action()


def test_settings_load_from_session_and_hide_password(spark):
    with pytest.raises(ValueError, match="url, driver"):
        DatabaseSettings.from_session(spark, "applicants")
    # The URL and credentials are dummy test values.
    jdbc_options = {
        "url": "jdbc:x://db.invalid",
        "driver": "x.Y",
        "user": "u",
        "password": "made-up",
    }
    with temporary_settings(
        spark, {f"spark.hourmill.jdbc.{k}": v for k, v in jdbc_options.items()}
    ):
        settings = DatabaseSettings.from_session(spark, "applicants")
    assert settings == DatabaseSettings(table="applicants", **jdbc_options)
    assert "made-up" not in repr(settings)


def test_rejects_embedded_database_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "runs_in_one_process", lambda session: False)
    with pytest.raises(ValueError, match="all executors"):
        DatabaseSettings.embedded(spark, "applicants")


def test_cleanup_failure_does_not_fail_committed_append(target, twins, caplog):
    with mock.patch.object(target, "_drop", side_effect=Py4JError("connection lost")):
        assert target.append(twins) == 2
    assert target.read().count() == 2 and "left over" in caplog.text


def test_range_partitioned_read_returns_each_row_once(spark, target):
    row_numbers = (None, *range(-3, 9))
    input_df = table(
        spark, "loan_applicants", [applicant_row(1, n, HOUR) for n in row_numbers]
    )
    target.append(input_df)
    result_df = target.read(ranges_of="row_no")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(input_df)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        == 4
    )


def test_existing_table_keeps_source_column_names(spark, target, twins):
    settings = dataclasses.replace(target.settings, table="theirs")
    expected_df = twins.select(*loans.FIELDS).toDF(*loans.HEADER_NAMES)
    DatabaseTable(spark, settings, expected_df.schema).create()
    existing_table = DatabaseTable(
        spark, settings, loans.SCHEMA, loans.SOURCE_NAME_BY_FIELD
    )
    existing_table.append(twins)
    assert existing_table.read().columns == expected_df.columns and collect_sorted_rows(
        existing_table.read()
    ) == collect_sorted_rows(expected_df)
