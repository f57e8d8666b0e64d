"""Check queries against hand-calculated results on a small synthetic feed."""

import math
from datetime import datetime

import pytest

from hourmill.clock import hour_folder
from hourmill.operators.imputation import impute_median, impute_mode
from hourmill.operators.rates import calibration, information_value
from hourmill.operators.reconcile import reconcile_counts
from hourmill.operators.reshape import create_local_dataframe
from hourmill.operators.summaries import describe
from hourmill.plans.index import all_queries
from tests.conftest import write_tables
from tests.support import (
    HEADER,
    applicant_row,
    assert_same_rows,
    csv_line,
    landing_row,
    collect_sorted_rows,
)

NINE = "2023010109"
TEN = "2023010110"
ELEVEN = "2023010111"


def at(hour, minute, second=0):
    return datetime(2023, 1, 1, hour, minute, second)


# File 1 was loaded with row 1 duplicated and row 3 missing. File 2 arrived late, and file 3 is in
# an hour that was reported empty. File 9 is not in landing_files, and its hour is still queued.
INPUT_TABLES = {
    "loan_landing": [
        landing_row(1, 1, NINE, age="25", monthly_income="1000", serious_dlqin2yrs="Y"),
        landing_row(1, 2, NINE, age="0", monthly_income="NA", late_90="98"),
        landing_row(1, 3, NINE, age="n/a", monthly_income="4000", dependents="NA"),
        landing_row(2, 1, NINE, age="25", monthly_income="NA"),
        landing_row(3, 1, TEN),
        landing_row(9, 1, ELEVEN),
    ],
    "loan_applicants": [
        applicant_row(1, 1, NINE, age=25, monthly_income=1000, serious_dlqin2yrs=True),
        applicant_row(1, 1, NINE, age=29, monthly_income=None, serious_dlqin2yrs=True),
        applicant_row(1, 2, NINE, age=0, monthly_income=0, late_90=98),
        applicant_row(1, 7, NINE, age=130, monthly_income=5000, dependents=None),
    ],
    "landing_files": [
        (1, f"{hour_folder(NINE)}/a.csv", at(9, 50), 10),
        (2, f"{hour_folder(NINE)}/b.CSV", at(10, 1, 30), 10),
        (3, f"{hour_folder(TEN)}/c.csv", at(10, 5), 10),
        (4, f"{hour_folder(NINE)}/d.csv", at(9, 58), 10),
        (5, f"{hour_folder(NINE)}/e.txt", at(9, 0), 10),
        (6, "yyyy=2023/mm=1/dd=1/hh=9/f.csv", at(9, 0), 10),
    ],
    "load_runs": [
        (1, NINE, 1, at(10, 0), at(10, 2), "loaded"),
        (2, TEN, 1, at(11, 0), at(11, 1), "failed"),
        (3, TEN, 2, at(11, 2), at(11, 3), "empty"),
    ],
    "queue_markers": [(f"queue/{ELEVEN}", at(12, 0))],
    "csv_lines": [
        (1, 1, "a.csv", HEADER.upper()),
        (1, 2, "a.csv", csv_line(1)),
        (1, 3, "a.csv", " "),
        (2, 1, "b.csv", "id,age,branch"),
        (3, 1, "c.csv", csv_line(1)),
    ],
}


def expected_age_drift():
    """Return the age PSI. Bin edges 0, 0, 25, 25, 25, 29, 29, 130, 130 group 40 with 130."""
    daily_counts = [1, 0, 2, 0, 0, 0, 0, 2, 0, 0, 1]
    baseline_counts = [1, 0, 1, 0, 0, 1, 0, 1, 0, 0, 0]
    proportions = [
        ((d + 0.5) / 11.5, (b + 0.5) / 9.5)
        for d, b in zip(daily_counts, baseline_counts)
    ]
    return sum((d - b) * math.log(d / b) for d, b in proportions)


# Query name -> (fields to check, expected rows). Only queries with per-field rows list fields.
EXPECTED = {
    "check_file_headers": (
        (),
        [(1, "ok", 0, 0, 1), (2, "different", 10, 1, 0), (3, "no_header", 11, 11, 0)],
    ),
    "reconcile_rows": (
        (),
        [
            (NINE, 1, 1, 1, 2, "duplicated"),
            (NINE, 1, 3, 1, 0, "missing"),
            (NINE, 1, 7, 0, 1, "unexpected"),
            (NINE, 2, 1, 1, 0, "missing"),
        ],
    ),
    "reconcile_values": (
        ("age", "monthly_income", "late_90"),
        [("age", 3, 0, 0, 1), ("monthly_income", 3, 1, 1, 0), ("late_90", 3, 0, 0, 0)],
    ),
    "reconcile_without_keys": ((), [(NINE, 1, 3, 3)]),
    "audit_landing_paths": (
        (),
        [
            (1, NINE, 3, "ok"),
            (2, NINE, 1, "ok"),
            (3, TEN, 1, "ok"),
            (4, NINE, 0, "no_rows"),
            (5, NINE, 0, "not_csv"),
            (6, None, 0, "bad_folder"),
            (9, None, 1, "unlisted"),
        ],
    ),
    "late_files": ((), [(2, NINE, 90, 1)]),
    "lost_hours": ((), [(TEN, 1, 0, 2, "reported_empty")]),
    "load_freshness": (
        (),
        [(NINE, 3, 1, 480.0, 696.0, 720.0), (TEN, 1, 1, None, None, None)],
    ),
    "daily_drift": (("age",), [("20230101", "age", 6, expected_age_drift())]),
    "rate_by_band": ((), [(0, 1, 0, 0.0), (20, 2, 2, 1.0), (130, 1, 0, 0.0)]),
    "rate_by_decile": (
        ("monthly_income", "debt_ratio"),
        [
            ("debt_ratio", 1, 0.5, 0.5, 4, 2, 0.5),
            ("monthly_income", 0, None, None, 1, 1, 1.0),
            ("monthly_income", 1, 0.0, 0.0, 1, 0, 0.0),
            ("monthly_income", 4, 1000.0, 1000.0, 1, 1, 1.0),
            ("monthly_income", 7, 5000.0, 5000.0, 1, 0, 0.0),
        ],
    ),
    "hourly_quality_report": (
        (),
        [
            (NINE, 4, 0.25, 0.5, 0.25, 1, 1, 2500.0),
            (TEN, 1, 0.0, 0.0, 0.0, 0, 0, 5000.0),
            (ELEVEN, 1, 0.0, 0.0, 0.0, 0, 0, 5000.0),
        ],
    ),
    "missing_patterns": (
        (),
        [
            ("none", 2, 0.5, 0.5),
            ("monthly_income", 1, 0.25, 1.0),
            ("dependents", 1, 0.25, 0.0),
        ],
    ),
    "missing_token_audit": (
        (),
        [
            ("age", "n/a", 1, 1, False),
            ("monthly_income", "NA", 2, 2, True),
            ("dependents", "NA", 1, 1, True),
        ],
    ),
    "range_violations": (
        ("age", "dependents"),
        [("age", 4, 1, 1), ("dependents", 3, 0, 0)],
    ),
    "implausible_counts": (
        ("late_90", "late_30_59"),
        [("late_90", 90, 4, 1, 98, 8820), ("late_30_59", 30, 4, 0, 0, 0)],
    ),
    "schema_conformance": (
        ("age", "monthly_income"),
        [
            ("age", "int", "string", 0, 5, 1, False),
            ("monthly_income", "int", "string", 2, 4, 0, True),
        ],
    ),
    "imputation_impact": (
        ("monthly_income", "dependents"),
        [
            (
                "monthly_income",
                "before",
                0,
                3,
                2000.0,
                1000 * 7**0.5,
                500.0,
                1000.0,
                3000.0,
            ),
            (
                "monthly_income",
                "after",
                1,
                4,
                1750.0,
                (14.75e6 / 3) ** 0.5,
                750.0,
                1000.0,
                2000.0,
            ),
            ("dependents", "before", 0, 3, 2.0, 0.0, 2.0, 2.0, 2.0),
            ("dependents", "after", 1, 4, 2.0, 0.0, 2.0, 2.0, 2.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("feed"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, feed_dir, name):
    (fields, expected), result_df = EXPECTED[name], all_queries()[name](spark, feed_dir)
    actual_df = (
        result_df.filter(result_df.field_name.isin(*fields)) if fields else result_df
    )
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_data_dictionary(spark, feed_dir):
    dictionary_df = all_queries()["data_dictionary"](spark, feed_dir)
    entries = {row.field_name: row for row in dictionary_df.collect()}
    assert len({row.description for row in entries.values()}) == 11
    assert entries["monthly_income"][1:5] == (6, "MonthlyIncome", "int", "Dollars")
    assert entries["monthly_income"][6:] == (1, 0.0, 5000.0)


@pytest.mark.parametrize(
    ("defaults", "expected"),
    [
        ((), None),
        (range(1000), None),
        # One default in 1,000 rows: after smoothing with ten pseudo-counts, its bin holds 6/11 of
        # the defaults and about half of the non-defaults.
        ([0], 0.0084),
        # Each class fills one bin, so its smoothed proportions are 505/510 and 5/510.
        (range(500), 2 * 500 / 510 * math.log(101)),
    ],
)
def test_information_value(spark, defaults, expected):
    df = create_local_dataframe(
        spark, [(n // 500, n in defaults) for n in range(1000)], "x int, y boolean"
    )
    assert information_value(df, ["x"], "y").first()[2] == pytest.approx(
        expected, abs=1e-4
    )


def test_calibration_assigns_ties_to_same_decile(spark):
    rows = [(0.1, False), (0.1, True), (0.1, False), (0.7, True), (0.9, None)]
    calibration_df = calibration(
        create_local_dataframe(spark, rows, "risk double, y boolean"), "risk", "y"
    )
    expected = [
        (1, 3, 1, 0.1, 0.1, 0.1, 1 / 3, 0.1 - 1 / 3),
        (8, 1, 1, 0.7, 0.7, 0.7, 1.0, -0.3),
    ]
    assert_same_rows(collect_sorted_rows(calibration_df), expected)


def test_chained_imputation_preserves_flags_and_supports_dotted_column_names(spark):
    df = create_local_dataframe(
        spark, [(None, 1), (2, None), (4, 1)], "`a.b` int, c int"
    )
    imputed_df = impute_mode(impute_median(df, "a.b"), "c")
    assert collect_sorted_rows(imputed_df) == [
        (2, 1, True),
        (3, 1, True),
        (4, 1, False),
    ]
    assert collect_sorted_rows(describe(imputed_df, ["a.b"])) == [
        ("a.b", 3, 3.0, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0)
    ]


def test_reconcile_counts_without_key_returns_single_total(spark):
    assert collect_sorted_rows(reconcile_counts(spark.range(3), spark.range(0))) == [
        ("total", 3, 0, 3, False)
    ]
