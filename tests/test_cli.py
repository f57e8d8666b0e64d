"""End-to-end CLI tests, from landing files to a cleaned table."""

import pytest

from hourmill import loans
from hourmill.cli import main
from hourmill.clock import hour_range
from hourmill.operators.reshape import empty_table
from hourmill.session import temporary_settings
from hourmill.sources.database import DatabaseSettings
from hourmill.workspace import unique_name
from tests.support import csv_line, write_landing_file, collect_sorted_rows

FIRST, SECOND = "2022123123", "2023010100"


@pytest.fixture
def run(spark, tmp_path):
    """Write sample landing files and return a CLI runner that expands ``@`` to ``tmp_path``."""
    write_landing_file(
        tmp_path / "in", FIRST, "a.csv", [csv_line(1), csv_line(2, monthly_income="NA")]
    )
    write_landing_file(
        tmp_path / "in", SECOND, "a.csv", [csv_line(1, serious_dlqin2yrs="1")]
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_queue_load_reconcile_and_clean(spark, tmp_path, run, capsys):
    for hour in (SECOND, FIRST):
        run(f"enqueue --queue @/queue --hour {hour}")
    run("load-next --landing @/in --queue @/queue --path @/target")
    assert run("reconcile --landing @/in --path @/target") == 1
    assert f"{SECOND}: 1 rows in files, 0 in the target" in capsys.readouterr().out

    run("drain --landing @/in --queue @/queue --path @/target --ledger @/ledger")
    assert run("reconcile --landing @/in --path @/target") == 0
    run(f"backfill --landing @/in --path @/target {FIRST} {SECOND}")
    run("clean --path @/target --output @/clean")
    cleaned_df = spark.read.parquet(f"{tmp_path}/clean/cleaned")
    assert collect_sorted_rows(cleaned_df.select("monthly_income")) == [(5000,)] * 3


def test_load_and_explore_database_table(spark, tmp_path, run):
    embedded_db = DatabaseSettings.embedded(spark, "applicants")
    settings = {
        "spark.hourmill.jdbc.url": embedded_db.url,
        "spark.hourmill.jdbc.driver": embedded_db.driver,
    }
    landing_args = f"--landing @/in --landing-table {unique_name('landing')}"
    with temporary_settings(spark, settings):
        run(f"load-hour {landing_args} --database-table applicants --hour {FIRST}")
        run(f"enqueue --queue @/queue --hour {SECOND}")
        run("load-next --landing @/in --queue @/queue --database-table applicants")
        run("explore --database-table applicants --output @/analysis")
    report = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/analysis/report"))
    assert {
        ("monthly_income", "missing", 1),
        ("serious_dlqin2yrs", "count_0", 2),
    } <= set(report)


def test_supports_keyless_table_with_source_column_names(spark, tmp_path, run):
    name = unique_name("theirs")
    columns = loans.HEADER_NAMES[::-1]
    empty_df = (
        empty_table(spark, loans.SCHEMA).toDF(*loans.HEADER_NAMES).select(*columns)
    )
    empty_df.write.saveAsTable(name)
    empty_df.drop("age").write.saveAsTable(f"{name}_short")
    load_command = (
        f"load-hour --landing @/in --landing-table {name}_files --verify --table {name}"
    )
    for hour, exit_code in ((FIRST, 1), (SECOND, 0)):
        run(f"{load_command} --hour {hour}")
        assert run(f"reconcile --landing @/in --table {name}") == exit_code
    with pytest.raises(SystemExit):
        run(f"{load_command}_short --hour {FIRST}")

    run(f"explore --table {name} --output @/analysis")
    report = spark.read.parquet(f"{tmp_path}/analysis/report")
    assert ("MonthlyIncome", "p50", 5000) in collect_sorted_rows(report)
    run(f"clean --table {name} --output @/clean")
    assert spark.read.parquet(f"{tmp_path}/clean/cleaned").columns == [
        *columns,
        "n_imputed",
    ]


def test_reports_all_hours_without_truncation(tmp_path, run, capsys):
    hours = hour_range("2023020100", "2023020505")
    for hour in hours:
        write_landing_file(tmp_path / "in", hour, "a.csv", [csv_line(1)])
    for command in ("reconcile", f"backfill {hours[0]} {hours[-1]}"):
        run(f"{command} --landing @/in --path @/target")
        stdout = capsys.readouterr().out
        assert len(hours) > 100 and all(hour in stdout for hour in hours)


def test_compaction_and_backups(spark, tmp_path, run, capsys):
    for _ in range(2):
        run(f"enqueue --queue @/queue --hour {FIRST}")
        run("load-next --landing @/in --queue @/queue --daily-path @/daily")
    run("compact --daily-path @/daily")
    assert "replaced 2 file(s)" in capsys.readouterr().out

    run(f"backfill --landing @/in --path @/target {FIRST} {SECOND}")
    run("backup --path @/target --backups @/backups")
    run("restore --backups @/backups --output @/restored 1")
    assert run("reconcile --landing @/in --path @/restored") == 0


def test_stream_stops_when_caught_up(spark, tmp_path, run):
    run("stream --landing @/in --output @/stream")
    assert spark.read.parquet(f"{tmp_path}/stream/table").count() == 3


def test_query_by_name(spark, tmp_path, awkward_dir, run, capsys):
    run(f"query class_balance --data {awkward_dir} --output @/result")
    assert "class_share" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


@pytest.mark.parametrize(
    "line",
    [
        "load-hour --landing @/in --landing-table a --table b --hour 2023023000",
        "load-hour --landing @/in --landing-table a",
        "load-hour --landing-table a --table b",
        "load-hour --landing @/in --landing-table a --database-table without_settings",
        "load-hour --landing @/mistyped --landing-table a --table b",
        f"backfill --landing @/in --path @/target {SECOND} {FIRST}",
        "query nothing --data @",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2
