"""Tests for the side outputs of the validated load, repair and cleaning jobs."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from hourmill import loans
from hourmill.jobs import checked_load, cleaning, repair
from hourmill.operators.reconcile import CountMismatchError
from hourmill.plans import inputs
from hourmill.sources.landing import LandingArea
from hourmill.sources.line_archive import is_data_line
from hourmill.sources.tables import HourlyTable, read_table, write_table
from tests.support import (
    applicant_row,
    csv_line,
    list_files,
    write_landing_file,
    landing_row,
    collect_sorted_rows,
    table,
)

HOUR = "2023010109"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def landing(spark):
    # The unparseable and out-of-range values are synthetic test data.
    rows = [
        landing_row(1, 1, HOUR, age=" 30 ", monthly_income="NA"),
        landing_row(2, 1, HOUR, age="31"),
        landing_row(2, 2, HOUR, age="-0.4", late_90="9", dependents="two"),
    ]
    return table(spark, "loan_landing", rows)


def read_output_rows(spark, path, *columns):
    return collect_sorted_rows(spark.read.parquet(str(path)).select(*columns or "*"))


def test_every_data_line_is_accepted_or_quarantined(spark, awkward_dir, output):
    lines_df = read_table(spark, awkward_dir, "csv_lines")
    checked_load.quarantine_malformed_lines(lines_df, str(output))
    accepted = read_output_rows(
        spark, output / "destination=accepted", "file_id", "line_no"
    )
    rejected = read_output_rows(
        spark, output / "destination=quarantine", "file_id", "line_no"
    )
    all_lines = collect_sorted_rows(
        lines_df.where(is_data_line()).select("file_id", "line_no")
    )
    assert accepted and rejected and sorted(accepted + rejected) == sorted(all_lines)


def test_quarantined_rows_include_raw_text_and_rejection_reasons(
    spark, landing, output
):
    checked_load.load_valid_rows(landing, str(output))
    assert read_output_rows(
        spark, output / f"destination=accepted/hour_key={HOUR}", "age"
    ) == [(30,), (31,)]
    assert read_output_rows(
        spark, output / "destination=quarantine", "text.age", "reasons"
    ) == [("-0.4", "uncastable,bad_age,implausible_late")]


def test_all_rows_of_rejected_file_are_quarantined(spark, landing, output):
    checked_load.load_valid_files(landing, str(output))
    assert read_output_rows(
        spark, output / "destination=accepted", "file_id", "age"
    ) == [(1, 30)]
    assert read_output_rows(spark, output / "destination=quarantine", "text.age") == [
        ("-0.4",),
        ("31",),
    ]


def test_existing_output_is_not_overwritten(landing, output):
    checked_load.load_valid_rows(landing, str(output))
    with pytest.raises(AnalysisException, match="already exists"):
        checked_load.load_valid_rows(landing, str(output))


def test_removed_duplicates_are_reported_per_hour(spark, output):
    rows = [applicant_row(1, 1, HOUR)] * 3 + [applicant_row(2, 1, "2023010110")]
    result = repair.remove_retry_duplicates(
        table(spark, "loan_applicants", rows), str(output)
    )
    assert collect_sorted_rows(result.removed_per_hour) == [
        (HOUR, 2),
        ("2023010110", 0),
    ]


def test_merge_missing_rows_is_idempotent(spark, awkward_dir, output):
    landing_df = inputs.landing(spark, awkward_dir)
    runs_df = read_table(spark, awkward_dir, "load_runs")
    target = HourlyTable(spark, str(output), loans.SCHEMA_WITH_LINEAGE)
    initial_count = target.append(inputs.read_applicants(spark, awkward_dir))

    inserted_counts = dict(
        repair.merge_missing_rows(landing_df, runs_df, target).collect()
    )

    assert inserted_counts and target.read().count() == initial_count + sum(
        inserted_counts.values()
    )
    files_after_merge = list_files(output)
    assert repair.merge_missing_rows(landing_df, runs_df, target).isEmpty()
    assert list_files(output) == files_after_merge


def test_cleaning_writes_parameters_and_row_counts(spark, output):
    rows = [
        applicant_row(1, row_no, HOUR, revolving_utilization=value)
        for row_no, value in enumerate([1, 2, 3, 4, 100])
    ]
    cleaning.clean_applicants(table(spark, "loan_applicants", rows), str(output))
    assert read_output_rows(spark, output / "outlier_limits") == [
        ("revolving_utilization", -1, 7)
    ]
    assert read_output_rows(spark, output / "row_counts") == [(5, 1, 4)]
    assert read_output_rows(
        spark, output / "fill_values", "field_name", "fill_value"
    ) == [
        ("age", 40),
        ("dependents", 2),
        ("monthly_income", 5000),
    ]


@pytest.fixture
def area(spark, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        HOUR,
        "a.csv",
        [csv_line(1), csv_line(2, monthly_income="NA")],
    )
    return LandingArea(spark, f"{tmp_path}/landing", loans.FIELDS)


def test_loaded_files_are_profiled_before_imputation(spark, area, output):
    imputed_df = cleaning.files_to_clean_table(area, str(output))
    assert collect_sorted_rows(imputed_df.select("monthly_income")) == [
        (5000,),
        (5000,),
    ]
    assert pd.read_parquet(output / "null_counts").n_missing.sum() == 1
    assert ("monthly_income", 1) in read_output_rows(
        spark, output / "summary", "field_name", "n_present"
    )


def test_row_count_mismatch_fails_job(area, output, monkeypatch):
    monkeypatch.setattr(
        cleaning, "write_table", lambda df, path: write_table(df.limit(1), path)
    )
    with pytest.raises(
        CountMismatchError, match=f"{HOUR} has 2 rows in the source but 1"
    ):
        cleaning.files_to_clean_table(area, str(output))
    assert not (output / "imputed").exists()
