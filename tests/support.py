"""Helpers for building small inputs and comparing results."""

import io
import json
import math
import os
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hourmill import loans
from hourmill.clock import HOUR_PARTS, hour_folder
from hourmill.operators.reshape import create_local_dataframe

TABLE_COLUMNS = {
    "loan_landing": "file_id bigint, row_no bigint, "
    + ", ".join(f"{name} string" for name in (*loans.FIELDS, *HOUR_PARTS)),
    "loan_applicants": "file_id bigint, row_no bigint, hour_key string, "
    + ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in loans.SCHEMA
    ),
    "csv_lines": "file_id bigint, line_no bigint, file_path string, line_text string",
    "landing_files": "file_id bigint, file_path string, landed_at timestamp_ntz, size_bytes bigint",
    "clock_ticks": "tick_id string, tick_time string, received_at timestamp_ntz",
    "queue_markers": "marker_key string, created_at timestamp_ntz",
    "load_runs": "run_id bigint, hour_key string, attempt int, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, outcome string",
    "events": "event_id bigint, ts timestamp_ntz, props string",
}

# Default field values for a synthetic applicant, as raw strings and after casting.
RAW_DEFAULTS = dict(
    zip(loans.FIELDS, ["0", "0.25", "40", "0", "0.5", "5000", "7", "0", "1", "0", "2"])
)
TYPED_DEFAULTS = dict(zip(loans.FIELDS, [False, 0.25, 40, 0, 0.5, 5000, 7, 0, 1, 0, 2]))
HEADER = ",".join(['""', *(f'"{name}"' for name in loans.HEADER_NAMES)])

_STDOUT_LOCK = threading.Lock()


def landing_row(
    file_id: int, row_no: int | None, hour: str, **texts: str | None
) -> tuple:
    """Build a ``loan_landing`` row from ``RAW_DEFAULTS`` with the given field overrides."""
    return (
        file_id,
        row_no,
        *(RAW_DEFAULTS | texts).values(),
        *(hour[s] for s in HOUR_PARTS.values()),
    )


def applicant_row(
    file_id: int, row_no: int | None, hour: str, **values: object
) -> tuple:
    """Build a ``loan_applicants`` row from ``TYPED_DEFAULTS`` with the given field overrides."""
    return (file_id, row_no, hour, *(TYPED_DEFAULTS | values).values())


def csv_line(row_no: object, **texts: str) -> str:
    """Build a CSV data line from ``RAW_DEFAULTS`` with the given field overrides."""
    return ",".join([str(row_no), *(RAW_DEFAULTS | texts).values()])


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return create_local_dataframe(spark, rows, TABLE_COLUMNS[name])


def write_landing_file(root: Path, hour: str, name: str, lines: Iterable[str]) -> Path:
    """Write a CSV file to an hourly partition directory, simulating an upstream delivery."""
    path = root / hour_folder(hour) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (HEADER, *lines)), encoding="utf-8")
    return path


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_row_sort_key)


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def event_log_path(spark: SparkSession) -> Path:
    """Wait for the listener bus to drain, then return the session's event log path."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    [log_path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    return log_path


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    metrics: list[dict] = []
    with event_log_path(spark).open("rb") as log:
        log.seek(0, os.SEEK_END)
        yield metrics
        event_log_path(spark)
        task_end_events = (
            line for line in log if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        )
        metrics += [
            json.loads(line)["Task Metrics"]
            for line in task_end_events
            if b'"Task Metrics"' in line
        ]


def list_files(folder: Path) -> set[Path]:
    """List all files under a folder recursively. Spark gives each file it writes a unique name."""
    return {path for path in folder.rglob("*") if path.is_file()}


def read_applicants_as_doubles(data_dir: str) -> pd.DataFrame:
    """Read the applicant fields into pandas as doubles, with nulls and infinities as NaN."""
    pdf = pd.read_parquet(
        f"{data_dir}/loan_applicants.parquet", columns=list(loans.FIELDS)
    )
    return pdf.astype("float64").replace([math.inf, -math.inf], math.nan)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance; NaN equals NaN."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = tuple(TABLE_COLUMNS)
) -> None:
    """Assert that a DataFrame's column names and rows match those of a DuckDB query."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs and type(ours) is type(theirs)


def _row_sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, rounded_floats
