"""Tests for backups and compaction, covering data changes, crashes and corruption."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from hourmill import loans
from hourmill.jobs import compaction
from hourmill.jobs.backups import BackupStore, CorruptBackupError
from hourmill.sources import files
from hourmill.sources.tables import HourlyTable
from tests.support import (
    applicant_row,
    assert_same_rows,
    list_files,
    collect_sorted_rows,
    table,
    task_metrics,
)

FIRST = "2023010100"
SECOND = "2023010101"
THIRD = "2023010102"
NEXT_DAY = "2023010200"


def crash(*_):
    raise SystemExit


def count_rows_read(tasks):
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def corrupt_column(directory, column, transform):
    """Simulate corruption by rewriting a column in each Parquet file of a directory."""
    for path in directory.glob("*.parquet"):
        arrow_table = pq.ParquetFile(path).read()
        values = arrow_table.to_pydict()
        pq.write_table(
            pa.table(values | {column: transform(values[column])}, arrow_table.schema),
            path,
        )
        path.with_name(f".{path.name}.crc").unlink()


@pytest.fixture
def backups(spark, tmp_path):
    return BackupStore(spark, f"{tmp_path}/backups", loans.SCHEMA_WITH_LINEAGE)


def test_backups_are_incremental_and_every_snapshot_is_restorable(
    spark, tmp_path, backups
):
    unchanged_rows = [applicant_row(1, None, FIRST, debt_ratio=math.nan)] * 2
    rows_before = [
        *unchanged_rows,
        applicant_row(2, 1, SECOND, age=30),
        applicant_row(3, 1, THIRD),
    ]
    rows_after = [
        *unchanged_rows,
        applicant_row(2, 1, SECOND, age=31),
        applicant_row(4, 1, NEXT_DAY),
    ]
    assert backups.take(table(spark, "loan_applicants", rows_before)) == 1
    first_backup_files = list_files(tmp_path)
    assert backups.take(table(spark, "loan_applicants", rows_after)) == 2

    assert first_backup_files < list_files(tmp_path)
    assert spark.read.parquet(f"{tmp_path}/backups/rows/stored_in=2").count() == 2
    assert_same_rows(
        collect_sorted_rows(backups.restore(1, f"{tmp_path}/1")),
        [(*row, 1) for row in rows_before],
    )
    expected = [(*row, backup_id) for row, backup_id in zip(rows_after, (1, 1, 2, 2))]
    assert_same_rows(collect_sorted_rows(backups.restore(2, f"{tmp_path}/2")), expected)


def test_restore_rejects_incomplete_and_corrupt_backups(
    spark, tmp_path, backups, monkeypatch
):
    df = table(spark, "loan_applicants", [applicant_row(1, 1, FIRST)])
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(files, "write_text", crash)
        backups.take(df)
    assert backups.take(df) == 2 and backups.complete() == [2]
    with pytest.raises(ValueError, match="no complete backup 1"):
        backups.restore(1, f"{tmp_path}/restored")

    df.write.parquet(f"{tmp_path}/backups/rows/stored_in=2", "append")
    with pytest.raises(CorruptBackupError, match="0 of its 1 hours"):
        backups.restore(2, f"{tmp_path}/restored")
    assert not (tmp_path / "restored").exists()


def test_changed_hours_are_scanned_twice_on_backup_and_once_on_restore(
    spark, tmp_path, backups
):
    source_table = HourlyTable(spark, f"{tmp_path}/live", loans.SCHEMA_WITH_LINEAGE)
    for hours in ([FIRST, SECOND], [THIRD]):
        rows = [applicant_row(1, n, hour) for hour in hours for n in range(1000)]
        source_table.append(table(spark, "loan_applicants", rows))
        with task_metrics(spark) as backup_metrics:
            backups.take(source_table.read())
    with task_metrics(spark) as restore_metrics:
        restored_df = backups.restore(2, f"{tmp_path}/restored")
    assert restored_df.count() == 3000
    assert (
        count_rows_read(backup_metrics),
        count_rows_read(restore_metrics),
    ) == pytest.approx((4000, 3000), abs=50)


@pytest.mark.parametrize(
    ("folder", "column", "change", "n_intact"),
    [
        ("rows/stored_in=1", "row_no", lambda values: [min(n, 1) for n in values], 1),
        ("rows/stored_in=1", "hour_key", lambda values: [THIRD] * len(values), 0),
        ("manifests/1", "n_rows", lambda values: values[::-1], 0),
        ("manifests/1", "n_rows", lambda values: [0, sum(values)], 0),
        ("manifests/1", "checksum", lambda values: values[::-1], 0),
    ],
)
def test_corruption_with_same_row_count_fails_restore_without_output(
    spark, tmp_path, backups, folder, column, change, n_intact
):
    rows = [
        applicant_row(1, 1, FIRST),
        applicant_row(2, 1, SECOND),
        applicant_row(2, 2, SECOND),
    ]
    backups.take(table(spark, "loan_applicants", rows))
    corrupt_column(tmp_path / "backups" / folder, column, change)
    with pytest.raises(CorruptBackupError, match=f"{n_intact} of its 2 hours"):
        backups.restore(1, f"{tmp_path}/restored")
    assert [path.name for path in tmp_path.iterdir()] == ["backups"]


def test_restore_does_not_overwrite_existing_directory(spark, tmp_path, backups):
    backups.take(table(spark, "loan_applicants", [applicant_row(1, 1, FIRST)]))
    backups.restore(1, f"{tmp_path}/new/restored/")
    files_before = list_files(tmp_path)
    with pytest.raises(FileExistsError):
        backups.restore(1, f"{tmp_path}/new/restored")
    assert list_files(tmp_path) == files_before


def test_restore_handles_unusual_keys_and_unchanged_or_empty_tables(
    spark, tmp_path, backups
):
    unusual_key_rows = [
        applicant_row(1, None, hour, age=None) for hour in ("", "007", "7", "a/b")
    ] * 2
    snapshots = [([], 1), (unusual_key_rows, 2), (unusual_key_rows, 2), ([], 4)]
    for backup_id, (rows, stored_in) in enumerate(snapshots, 1):
        assert backups.take(table(spark, "loan_applicants", rows)) == backup_id
        restored_df = backups.restore(backup_id, f"{tmp_path}/{backup_id}")
        assert_same_rows(
            collect_sorted_rows(restored_df), [(*row, stored_in) for row in rows]
        )


def test_null_hour_rows_are_always_backed_up_but_fail_integrity_check(
    spark, tmp_path, backups
):
    df = table(
        spark,
        "loan_applicants",
        [applicant_row(1, 1, FIRST), applicant_row(2, 1, None)],
    )
    assert [backups.take(df), backups.take(df)] == [1, 2]
    assert collect_sorted_rows(backups.manifest(2).select("hour_key", "stored_in")) == [
        (FIRST, 1),
        (None, 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/backups/rows/stored_in=2").count() == 1
    with pytest.raises(CorruptBackupError, match="1 of its 2 hours"):
        backups.restore(2, f"{tmp_path}/restored")


def test_table_modified_during_backup_is_restored_as_written(spark, tmp_path, backups):
    df = table(spark, "loan_applicants", [applicant_row(1, 1, FIRST)])
    backups.take(df)
    nondeterministic_col = expr("xxhash64(reflect('java.util.UUID', 'randomUUID'))")
    backups.take(df.withColumn("row_no", nondeterministic_col))
    stored_df = spark.read.parquet(f"{tmp_path}/backups/rows").filter("stored_in = 2")
    assert (
        collect_sorted_rows(backups.restore(2, f"{tmp_path}/restored"))
        == collect_sorted_rows(stored_df)
        != []
    )


def test_compaction_preserves_rows_after_crash_and_later_appends(
    spark, tmp_path, monkeypatch
):
    rows = [
        applicant_row(1, n // 2, hour)
        for n in range(7)
        for hour in (FIRST, SECOND, THIRD)
    ]
    rows.append(applicant_row(2, 1, NEXT_DAY))
    daily_table = compaction.DailyTable(
        spark, f"{tmp_path}/daily", loans.SCHEMA_WITH_LINEAGE
    )
    daily_table.append(table(spark, "loan_applicants", rows))
    next_day_files = list_files(tmp_path / "daily/rows/day_key=20230102")
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(compaction, "require_equal_counts", crash)
        daily_table.compact(11)
    assert_same_rows(collect_sorted_rows(daily_table.read()), rows)

    assert collect_sorted_rows(compaction.compact_days(daily_table, 11)) == [
        ("20230101", 3, 2),
        ("20230102", 1, 1),
    ]
    assert sorted(row.n_rows for row in daily_table.data_files().collect()) == [
        1,
        10,
        11,
    ]
    assert list_files(tmp_path / "daily/rows/day_key=20230102") == next_day_files
    compacted_files = list_files(tmp_path)
    assert daily_table.compact(11) == 0 and list_files(tmp_path) == compacted_files

    daily_table.append(table(spark, "loan_applicants", rows[:1]))
    assert daily_table.read_hour(FIRST).count() == 8
    assert daily_table.compact(11) == 3
    assert_same_rows(collect_sorted_rows(daily_table.read()), rows + rows[:1])
