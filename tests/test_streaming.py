"""Streaming results match batch results regardless of micro-batching, restarts and replays."""

import os
import shutil
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from hourmill import loans
from hourmill.plans import streams
from hourmill.session import temporary_settings
from hourmill.sources import tables
from hourmill.sources.landing import LandingArea
from hourmill.streaming import loads
from tests.support import (
    applicant_row,
    csv_line,
    write_landing_file,
    landing_row,
    collect_sorted_rows,
    table,
)

HOUR = "2023010109"

TABLE_BY_STREAM = {
    "stream_tick_loads": "clock_ticks",
    "stream_drop_repeats": "loan_landing",
    "stream_clean_applicants": "loan_landing",
    "stream_hourly_counts": "loan_landing",
    "stream_running_profile": "loan_landing",
    "stream_quality_alerts": "loan_landing",
    "stream_file_arrivals": "landing_files",
}


def delete_last_commit(output_dir):
    """Simulate a stream that stopped after writing its last batch but before committing it."""
    commits_dir = output_dir / "progress/commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def test_files_are_ingested_exactly_once_including_late_arrivals(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    landing_area = LandingArea(spark, str(landing_dir), loans.FIELDS)
    assert loads.ingest_files(landing_area, str(output_dir)).target.isEmpty()

    write_landing_file(
        landing_dir, HOUR, "a.csv", [csv_line(1, age="1"), csv_line(2, age="2")]
    )
    assert list(
        loads.ingest_files(landing_area, str(output_dir)).rows_per_batch.values()
    ) == [2]
    delete_last_commit(output_dir)
    old_mtime = 1_000_000_000
    os.utime(
        write_landing_file(landing_dir, HOUR, "late.csv", [csv_line(1, age="3")]),
        (old_mtime, old_mtime),
    )
    write_landing_file(landing_dir, "2023010110", "a.csv", [csv_line(1, age="4")])
    shutil.copytree(
        landing_dir / "yyyy=2023/mm=01/dd=01/hh=10",
        landing_dir / "yyyy=2023/mm=01/dd=01/hh=24",
    )
    loads.ingest_files(landing_area, str(output_dir))

    noop_load = loads.ingest_files(landing_area, str(output_dir))
    assert noop_load.rows_per_batch == {}
    assert collect_sorted_rows(noop_load.target.select("age", "hour_key")) == [
        *((age, HOUR) for age in (1, 2, 3)),
        (4, "2023010110"),
    ]


def test_ingestion_compacts_small_files_and_splits_skewed_partition(spark, tmp_path):
    for file_index in range(16):
        lines = [
            csv_line(row_index, monthly_income=str(row_index * file_index))
            for row_index in range(500)
        ]
        write_landing_file(tmp_path / "landing", HOUR, f"{file_index}.csv", lines)
        write_landing_file(
            tmp_path / "landing", "2023010110", f"{file_index}.csv", lines[:1]
        )
    landing_area = LandingArea(spark, f"{tmp_path}/landing", loans.FIELDS)

    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        load = loads.ingest_files(landing_area, f"{tmp_path}/output")

    assert load.rows_per_batch == {0: 16 * 501}
    assert len(list(tmp_path.glob(f"output/table/hour_key={HOUR}/*.parquet"))) > 1
    assert len(list(tmp_path.glob("output/table/hour_key=2023010110/*.parquet"))) == 1


def test_ticks_trigger_loads_directly_from_csv_files(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing", HOUR, "a.csv", [csv_line(1, serious_dlqin2yrs="Y")]
    )
    ticks_df = table(spark, "clock_ticks", [("a", "2023-01-01T10:00:03Z", None)])
    ticks_df.write.parquet(f"{tmp_path}/ticks.parquet")
    landing_area = LandingArea(spark, f"{tmp_path}/landing", loans.FIELDS)

    stream_df = tables.stream_table(spark, str(tmp_path), "ticks")
    load_log_df = loads.load_on_ticks(stream_df, landing_area, f"{tmp_path}/output")

    assert collect_sorted_rows(load_log_df) == [(HOUR, 1, "loaded", 1, 1, 5000)]


def test_imputation_values_persist_across_restarts(spark, tmp_path):
    for income in (1000, 9000):
        missing_income_df = table(
            spark, "loan_landing", [landing_row(income, 1, HOUR, monthly_income="NA")]
        )
        missing_income_df.write.parquet(f"{tmp_path}/landing.parquet", "append")
        loaded_df = table(
            spark, "loan_applicants", [applicant_row(1, 1, HOUR, monthly_income=income)]
        )
        stream_df = tables.stream_table(spark, str(tmp_path), "landing")
        cleaned_df = loads.clean_rows(stream_df, loaded_df, f"{tmp_path}/output")
    assert collect_sorted_rows(cleaned_df.select("monthly_income")) == [
        (1000,),
        (1000,),
    ]


@pytest.mark.parametrize(
    "name", ["ingest_stream", "stream_drop_repeats", "stream_file_arrivals"]
)
def test_streams_do_not_modify_caller_session_settings(spark, awkward_dir, name):
    with mock.patch.object(spark.conf, "set") as mock_set:
        assert not getattr(streams, name)(spark, awkward_dir).isEmpty()
    mock_set.assert_not_called()
