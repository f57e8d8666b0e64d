"""Test hourly loads from CSV files on disk. The files and their defects are synthetic."""

import os

import pytest

from hourmill import loans
from hourmill.sources.landing import LandingArea, LandingTable
from hourmill.workspace import unique_name
from tests.support import (
    HEADER,
    csv_line,
    write_landing_file,
    collect_sorted_rows,
    table,
)

FIRST = "2022123123"
SECOND = "2023010100"
SILENT = "2023010101"


@pytest.fixture
def root(tmp_path):
    root = tmp_path / "landing area"
    write_landing_file(
        root, FIRST, "a.csv", [csv_line(1, age="31"), "", csv_line(2, age="NA")]
    )
    write_landing_file(root, FIRST, "branch b.CSV", [csv_line(1, age='"32"')])
    write_landing_file(root, FIRST, "c.csv.tmp", [csv_line(1, age="99")])
    write_landing_file(root, SECOND, "a.csv", [csv_line(1, age="41")])
    for invalid_dir in (
        "incoming",
        "yyyy=2023/mm=01/dd=01",
        "yyyy=2023/mm=01/dd=01/hh=24",
    ):
        (root / invalid_dir).mkdir(exist_ok=True)
        (root / invalid_dir / "a.csv").write_text(
            f"{HEADER}\n{csv_line(1, age='99')}\n"
        )
    return root


@pytest.fixture
def area(spark, root):
    return LandingArea(spark, str(root), loans.FIELDS)


@pytest.fixture
def source(area):
    return LandingTable(area, f"{unique_name('feed')}.landing")


def test_rejects_empty_root_and_invalid_table_names(spark, area):
    with pytest.raises(ValueError, match="root folder"):
        LandingArea(spark, "", loans.FIELDS)
    for name in ("", "landing; DROP TABLE x"):
        with pytest.raises(ValueError, match="not a valid"):
            LandingTable(area, name)


def test_register_all_skips_invalid_partitions_and_is_idempotent(source):
    for _ in range(2):
        source.create()
        source.register_all()
        assert collect_sorted_rows(
            source.partition_counts().select("folder", "n_rows")
        ) == [
            ("yyyy=2022/mm=12/dd=31/hh=23", 3),
            ("yyyy=2023/mm=01/dd=01/hh=00", 1),
        ]


def test_each_file_has_unique_id(area):
    assert collect_sorted_rows(
        area.read().groupBy("file_id").count().select("count")
    ) == [(1,), (1,), (2,)]


def test_flags_malformed_lines_regardless_of_column_pruning(root, area):
    write_landing_file(
        root, SILENT, "a.csv", [csv_line(1), "2,0", csv_line(3) + ",", csv_line("r4")]
    )
    assert area.read_marked([SILENT]).filter("malformed").count() == 3


def test_strips_crlf_line_ending_from_last_field(root, area):
    write_landing_file(root, SILENT, "a.csv", [csv_line(1, dependents="3") + "\r"])
    assert collect_sorted_rows(area.read([SILENT]).select("dependents")) == [("3",)]
