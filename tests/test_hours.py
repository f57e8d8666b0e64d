"""Tests for hour keys as Python arguments and as Spark columns."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, concat, lit

from hourmill import clock
from hourmill.functions import hours
from hourmill.jobs.hour_folders import partition_by_hour
from hourmill.operators.reshape import create_local_dataframe
from hourmill.operators.schedule import hours_before_ticks, generate_hour_range
from tests.support import collect_sorted_rows

VALID_HOURS = ["2023010100", "2024022923", "2023031202", "0001010100", "9999123123"]
INVALID_HOURS = [
    "",
    "202301010",
    "2023022900",
    "2023130100",
    "2023010124",
    "0000010100",
    "2023010109\n",
]


def test_hour_validation_matches_in_python_and_spark(spark):
    expected = {
        **dict.fromkeys(VALID_HOURS, True),
        **dict.fromkeys([*INVALID_HOURS, "２023010109"], False),
    }
    keys_df = create_local_dataframe(spark, zip(expected), "key string")
    assert {key: clock.is_valid_hour(key) for key in expected} == expected
    assert (
        dict(keys_df.select("key", hours.is_real_hour(col("key"))).collect())
        == expected
    )


def test_hour_keys_round_trip_through_timestamps_and_paths(spark):
    key = col("key")
    path = concat(hours.hour_folder_from_key(key), lit("/a.csv"))
    converted_df = create_local_dataframe(spark, zip(VALID_HOURS), "key string").select(
        hours.hour_key(hours.hour_start(key)),
        hours.hour_key_from_path(path),
        hours.hour_folder_from_key(key),
    )
    assert collect_sorted_rows(converted_df) == [
        (key, key, clock.hour_folder(key)) for key in sorted(VALID_HOURS)
    ]


def test_hour_range_crosses_year_boundary():
    expected = ["2022123123", "2023010100", "2023010101"]
    assert clock.hour_range("2022123123", "2023010101") == expected


def test_hour_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="comes after"):
        clock.hour_range("2023010101", "2023010100")


@pytest.mark.parametrize(
    "last", ["2023031105", "2023031204", "2023031205", "2024030100"]
)
def test_generated_hour_range_has_no_gaps(spark, last):
    bounds_df = create_local_dataframe(
        spark, zip(["2023031105", last]), "hour_key string"
    )
    assert collect_sorted_rows(generate_hour_range(bounds_df)) == list(
        zip(clock.hour_range("2023031105", last))
    )


def test_minimum_hour_has_no_previous_hour(spark):
    tick_times = ["0001-01-01T00:00:00Z", "2024-03-01T00:00:03Z"]
    ticks_df = create_local_dataframe(spark, zip(tick_times), "tick_time string")
    assert collect_sorted_rows(hours_before_ticks(ticks_df)) == [
        ("2024030100", "2024022923")
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_timezone_aware_timestamps_are_partitioned_by_utc_hour(
    spark, tmp_path, file_format
):
    rows = [(1, datetime(2023, 3, 12, 2, 59, tzinfo=UTC)), (2, None)]
    source_df = create_local_dataframe(spark, rows, "id int, at timestamp")

    counts_df = partition_by_hour(source_df, "at", str(tmp_path), file_format)

    assert collect_sorted_rows(counts_df.select("hour_key", "n_rows")) == [
        ("2023031202", 1)
    ]
    assert (tmp_path / "hours/yyyy=2023/mm=03/dd=12/hh=02").is_dir()
    null_timestamp_df = spark.read.load(
        f"{tmp_path}/without_time", file_format, source_df.schema, header=True
    )
    assert collect_sorted_rows(null_timestamp_df) == [(2, None)]
