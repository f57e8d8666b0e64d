"""Test that every ingestion path parses synthetic edge-case CSV lines into the same expected rows."""

import pytest

from hourmill import loans
from hourmill.clock import hour_folder
from hourmill.plans.index import all_queries
from hourmill.session import temporary_settings
from hourmill.sources import landing, line_archive
from hourmill.sources.headers import parse_by_header
from hourmill.sources.landing import LandingArea, LandingTable
from hourmill.streaming.loads import ingest_files
from hourmill.workspace import unique_name
from tests.conftest import write_tables
from tests.support import (
    HEADER,
    RAW_DEFAULTS,
    assert_same_rows,
    csv_line,
    write_landing_file,
    collect_sorted_rows,
    table,
)

HOUR = "2023010109"
FILES = [
    [HEADER, csv_line(1, age="31") + "," * 600_000, "", "   "],
    ["", csv_line(1, age="32"), "\t"],
    [HEADER, csv_line(1, age="4\r0"), csv_line(2, age='"33"')],
    [HEADER + "\r", csv_line(1, age="34") + "\r"],
]
EXPECTED_AGES = [(31,), (32,), (None,), (None,), (33,), (34,)]
EXPECTED_TEXTS = [
    ("31", True),
    ("32", False),
    (None, True),
    ("4\r0", False),
    ("33", False),
    ("34", False),
]


def make_archive_rows(files):
    return [
        (file_id, line_no, f"{hour_folder(HOUR)}/{file_id}.csv", line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


@pytest.fixture(scope="module")
def archive_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("lines"), {"csv_lines": make_archive_rows(FILES)}
    )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("ingest_hour", ["age"], EXPECTED_AGES),
        ("backfill_hours", ["age"], EXPECTED_AGES),
        ("files_to_clean_table", ["age"], EXPECTED_AGES),
        (
            "ingest_stream",
            ["file_id", "age"],
            [(n, *a) for n, a in zip([0, 1, 1, 2, 2, 3], EXPECTED_AGES)],
        ),
        ("read_landing_csv", ["age", "malformed"], EXPECTED_TEXTS),
        ("register_hour_partitions", ["n_rows"], [(6,)]),
        ("quarantine_malformed_lines", ["line_no", "n_values"], [(2, 600_012), (3, 1)]),
        (
            "latest_hour_null_report",
            ["n_rows", "n_missing"],
            [(6, 1)] * 9 + [(6, 2)] * 2,
        ),
    ],
)
def test_parses_archived_files(spark, archive_dir, name, columns, expected):
    assert_same_rows(
        collect_sorted_rows(all_queries()[name](spark, archive_dir).select(columns)),
        expected,
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1000, landing.WHOLE_FILE_BYTES])
def test_parses_files_on_disk(spark, tmp_path, monkeypatch, whole_file_bytes):
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", whole_file_bytes)
    (folder := tmp_path / "in" / hour_folder(HOUR)).mkdir(parents=True)
    for file_no, lines in enumerate([*FILES, []]):
        (folder / f"{file_no}.csv").write_bytes("\n".join(lines).encode())
    area = LandingArea(spark, f"{tmp_path}/in", loans.FIELDS)
    landing_table = LandingTable(area, unique_name("landing"))
    landing_table.create()
    landing_table.register_all()
    assert_same_rows(
        collect_sorted_rows(area.read_marked().select("age", "malformed")),
        EXPECTED_TEXTS,
    )
    assert collect_sorted_rows(
        landing_table.read().drop("file_id")
    ) == collect_sorted_rows(area.read().drop("file_id"))
    assert_same_rows(
        collect_sorted_rows(ingest_files(area, f"{tmp_path}/out").target.select("age")),
        EXPECTED_AGES,
    )


def test_skips_only_header_when_file_spans_splits_and_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 1000)
    write_landing_file(tmp_path, HOUR, "bulk.csv", map(csv_line, range(300)))
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, small_split_settings):
        df = (
            LandingArea(spark, str(tmp_path), loans.FIELDS).read().filter("row_no >= 0")
        )
        assert sorted(row.row_no for row in df.collect()) == list(range(300))


def test_restored_files_preserve_original_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_archive, "LINES_PER_PART", 3)
    lines_df = table(
        spark, "csv_lines", make_archive_rows([["any header", "", 'é\r"', "\t", "x\r"]])
    )
    line_archive.restore_files(
        lines_df, LandingArea(spark, f"{tmp_path}/a b%", loans.FIELDS)
    )
    assert {
        path.name: path.read_bytes().decode()
        for path in tmp_path.glob("a b%/*/*/*/*/*")
    } == {
        "archived_0_0.csv": 'any header\n\né\r"\n',
        "archived_0_1.csv": "\n\t\nx\r\r\n",
    }


def test_parse_by_header_detects_layout_and_maps_columns(spark):
    values = list((RAW_DEFAULTS | {"serious_dlqin2yrs": "1"}).values())
    line = ",".join(["7", *values])
    files = [
        ["\ufeff" + ",".join(loans.HEADER_NAMES), ",".join(values)],
        [",".join(["row_no", *loans.FIELDS]), line],
        [HEADER, line, HEADER],
        [",".join(loans.HEADER_NAMES[7::-1]), ",".join(values[7::-1])],
        ["nr,ausfall,nutzung,age,rest", line],
        [line],
    ]
    lines_df = table(spark, "csv_lines", make_archive_rows(files))
    parsed_df = parse_by_header(lines_df, loans.FIELDS, loans.HEADER_NAMES)
    assert collect_sorted_rows(
        parsed_df.filter("repeated_header").select("file_id", "line_no")
    ) == [(2, 3)]
    columns = ["file_id", "layout", loans.LABEL, "monthly_income", "dependents"]
    assert collect_sorted_rows(
        parsed_df.filter("NOT repeated_header").select(columns)
    ) == [
        (0, "reordered", "1", "5000", "2"),
        (1, "agreed", "1", "5000", "2"),
        (2, "agreed", "1", "5000", "2"),
        (3, "partial", "1", "5000", None),
        (4, "unmatched", "1", "5000", "2"),
        (5, "no_header", "1", "5000", "2"),
    ]
