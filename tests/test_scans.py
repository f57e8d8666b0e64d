"""Tests that reports stay within their table scan limits, measured from the Spark event log."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from hourmill.plans.index import all_queries
from tests.support import event_log_path


def count_rows_scanned(spark, path):
    """Return the total number of rows output by all scans of a table so far."""
    accumulator_ids, total = set(), 0

    def collect_accumulator_ids(node):
        if path in node["metadata"].get("Location", ""):
            row_metrics = (
                m for m in node["metrics"] if m["name"] == "number of output rows"
            )
            accumulator_ids.update(metric["accumulatorId"] for metric in row_metrics)
        for child in node["children"]:
            collect_accumulator_ids(child)

    for line in event_log_path(spark).open(encoding="utf-8"):
        if path in line and "sparkPlanInfo" in line:
            collect_accumulator_ids(json.loads(line)["sparkPlanInfo"])
        elif accumulator_ids and line.startswith('{"Event":"SparkListenerTaskEnd"'):
            updates = json.loads(line)["Task Info"]["Accumulables"]
            total += sum(
                int(update["Update"])
                for update in updates
                if update["ID"] in accumulator_ids
            )
    return total


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("explore_applicants", "loan_applicants", 4),
        ("clean_applicants", "loan_applicants", 4),
        ("describe", "loan_applicants", 2),
        ("imputation_impact", "loan_applicants", 1),
        ("missing_patterns", "loan_applicants", 1),
        ("hourly_quality_report", "loan_landing", 1),
    ],
)
def test_report_stays_within_scan_limit(spark, sample_dir, tmp_path, name, table, most):
    path = shutil.copy(f"{sample_dir}/{table}.parquet", tmp_path)
    all_queries()[name](spark, str(tmp_path)).collect()
    assert (
        1 <= count_rows_scanned(spark, path) / pq.read_metadata(path).num_rows <= most
    )
