"""Tests for the queue, lock and ledger, covering reruns, lock contention and crashes."""

from datetime import datetime
from unittest import mock

import pytest

from hourmill import loans
from hourmill.jobs.backlog import load_pending, open_ledger
from hourmill.jobs.scheduled_load import (
    HourNotReadyError,
    RunResult,
    drain_queue,
    enqueue_ticks,
    load_oldest_hour,
)
from hourmill.operators.deliveries import lost_hours
from hourmill.operators.reshape import create_local_dataframe
from hourmill.sources.attempts import AttemptLog
from hourmill.sources.landing import LandingArea
from hourmill.sources.queue import HourQueue, LoadLock
from hourmill.sources.tables import HourlyTable
from tests.support import (
    applicant_row,
    csv_line,
    list_files,
    write_landing_file,
    landing_row,
    collect_sorted_rows,
    table,
)

OLDEST = "2022123123"
SILENT = "2023010100"
NEWEST = "2023010101"


def hours(spark, *keys):
    return create_local_dataframe(spark, zip(keys), "hour_key string")


def queued_hours(queue):
    return [key for (key,) in collect_sorted_rows(queue.hours())]


def never_called(hour):
    pytest.fail(f"hour {hour} should not be loaded")


@pytest.fixture
def queue(spark, tmp_path):
    queue = HourQueue(spark, f"{tmp_path}/queue")
    queue.add(hours(spark, NEWEST, OLDEST, SILENT, OLDEST))
    return queue


@pytest.fixture
def lock(spark, tmp_path):
    return LoadLock(spark, f"{tmp_path}/queue")


@pytest.fixture
def landing(spark):
    rows = [
        landing_row(1, 1, OLDEST),
        landing_row(1, 1, OLDEST),
        landing_row(2, 1, NEWEST),
    ]
    return table(spark, "loan_landing", rows)


@pytest.fixture
def target(spark, tmp_path):
    return HourlyTable(spark, f"{tmp_path}/target", loans.SCHEMA_WITH_LINEAGE)


@pytest.fixture
def ledger(spark, tmp_path):
    return open_ledger(spark, f"{tmp_path}/ledger")


def test_enqueue_is_idempotent_and_reports_invalid_ticks(spark, tmp_path, queue):
    received_at = datetime(2023, 1, 1)
    rows = [("a", "2023-01-01T00:00:07Z", received_at), ("b", "now", received_at)]
    files_before = list_files(tmp_path)
    rejected_df = enqueue_ticks(table(spark, "clock_ticks", rows), queue)
    assert collect_sorted_rows(rejected_df) == rows[1:]
    assert list_files(tmp_path) == files_before and queued_hours(queue) == [
        OLDEST,
        SILENT,
        NEWEST,
    ]


def test_removed_hour_can_be_enqueued_again(spark, queue):
    queue.remove([OLDEST])
    assert queued_hours(queue) == [SILENT, NEWEST]
    assert queue.add(hours(spark, OLDEST, NEWEST)) == 1
    assert queued_hours(queue) == [OLDEST, SILENT, NEWEST]


def test_each_run_loads_one_hour_while_holding_lock(queue, lock):
    def load(hour):
        assert lock.holder() == hour and hour in queued_hours(queue)
        return 0 if hour == SILENT else 5

    results = [
        load_oldest_hour(queue, lock, load, retry_wait_seconds=0) for _ in range(4)
    ]

    assert results == [
        RunResult("loaded", OLDEST, 5),
        RunResult("empty", SILENT),
        RunResult("loaded", NEWEST, 5),
        RunResult("idle"),
    ]
    assert lock.holder() is None and queued_hours(queue) == []


def test_run_is_noop_while_another_run_holds_lock(
    tmp_path, queue, lock, landing, target, ledger
):
    with lock.hold(NEWEST):
        files_before = list_files(tmp_path)
        assert load_oldest_hour(queue, lock, never_called) == RunResult("busy")
        assert drain_queue(queue, lock, landing, target, ledger) == []
        assert list_files(tmp_path) == files_before and lock.holder() == NEWEST


@pytest.mark.parametrize("failures", [3, 4])
def test_failed_load_is_retried_three_times(queue, lock, failures):
    attempts = []

    def flaky_load(hour):
        attempts.append(hour)
        if len(attempts) <= failures:
            raise OSError("storage is down")
        return 1

    if failures == 3:
        assert (
            load_oldest_hour(queue, lock, flaky_load, retry_wait_seconds=0).status
            == "loaded"
        )
    else:
        with pytest.raises(OSError):
            load_oldest_hour(queue, lock, flaky_load, retry_wait_seconds=0)
    assert attempts == [OLDEST] * 4
    assert lock.holder() is None and (OLDEST in queued_hours(queue)) == (failures == 4)


def test_backlog_is_committed_in_order_exactly_once(
    tmp_path, queue, landing, target, ledger
):
    loaded_hours = load_pending(
        landing, queue.hours(), target, ledger, hours_per_commit=2
    )

    assert loaded_hours == [OLDEST, SILENT, NEWEST]
    assert collect_sorted_rows(ledger.read()) == [
        (OLDEST, 1, "loaded", 2, 0, 10_000),
        (SILENT, 2, "empty", 0, 0, 0),
        (NEWEST, 3, "loaded", 1, 0, 5000),
    ]
    files_before = list_files(tmp_path)
    assert load_pending(landing, queue.hours(), target, ledger) == []
    assert list_files(tmp_path) == files_before


def test_crash_between_data_write_and_ledger_commit_leaves_no_duplicates(
    spark, tmp_path, queue, landing, target, ledger, monkeypatch
):
    existing_rows = [
        applicant_row(9, 1, hour) for hour in ("2022123100", OLDEST, SILENT)
    ]
    target.append(table(spark, "loan_applicants", existing_rows))
    unrelated_partition_files = list_files(tmp_path / "target/hour_key=2022123100")

    def crash(entries):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(ledger, "append", crash)
        load_pending(landing, queue.hours(), target, ledger)
    assert ledger.read().isEmpty()
    load_pending(landing, queue.hours(), target, ledger)

    assert collect_sorted_rows(target.read().select("file_id")) == [
        (1,),
        (1,),
        (2,),
        (9,),
    ]
    assert (
        list_files(tmp_path / "target/hour_key=2022123100") == unrelated_partition_files
    )


def test_failed_write_is_not_recorded_in_ledger(queue, landing, target, ledger):
    failing_df = landing.selectExpr(
        "* EXCEPT (age)", "string(raise_error('unreadable')) AS age"
    )
    with pytest.raises(Exception, match="unreadable"):
        load_pending(failing_df, queue.hours(), target, ledger)
    assert ledger.read().isEmpty() and target.read().isEmpty()


def test_draining_empties_the_queue(queue, lock, landing, target, ledger):
    assert drain_queue(queue, lock, landing, target, ledger) == [OLDEST, SILENT, NEWEST]
    assert (
        queued_hours(queue) == []
        and target.read().count() == 3
        and lock.holder() is None
    )


def test_requeued_hour_loads_late_arriving_file(spark, tmp_path, lock, target, ledger):
    queue = HourQueue(spark, f"{tmp_path}/queue")
    landing_area = LandingArea(spark, f"{tmp_path}/landing", loans.FIELDS)
    for row_no, file_name in enumerate(["a.csv", "late.csv"]):
        write_landing_file(tmp_path / "landing", OLDEST, file_name, [csv_line(row_no)])
        queue.add(hours(spark, OLDEST))
        assert drain_queue(queue, lock, landing_area, target, ledger) == [OLDEST]
    assert (
        collect_sorted_rows(target.read().select("row_no")) == [(0,), (1,)]
        and queued_hours(queue) == []
    )


def test_drain_recovers_from_crash_before_dequeue(queue, lock, landing, target, ledger):
    with mock.patch.object(queue, "remove", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        drain_queue(queue, lock, landing, target, ledger)
    drain_queue(queue, lock, landing, target, ledger)
    assert queued_hours(queue) == [] and target.read().count() == 3


def test_attempt_log_identifies_cause_of_missing_hour(
    spark, tmp_path, queue, lock, landing, target, ledger
):
    attempt_log = AttemptLog(spark, f"{tmp_path}/attempts")
    with pytest.raises(HourNotReadyError):
        drain_queue(
            queue,
            lock,
            landing,
            target,
            ledger,
            0,
            attempt_log,
            lambda hour: hour != NEWEST,
        )
    with pytest.raises(SystemExit):
        load_oldest_hour(queue, lock, mock.Mock(side_effect=SystemExit), 0, attempt_log)

    runs_df = attempt_log.read()
    assert collect_sorted_rows(
        runs_df.select("run_id", "hour_key", "attempt", "outcome", "n_rows")
    ) == [
        (1, OLDEST, 1, "loaded", 2),
        (2, SILENT, 1, "empty", 0),
        *((2 + attempt, NEWEST, attempt, "failed", 0) for attempt in (1, 2, 3, 4)),
        (7, NEWEST, 1, None, 0),
    ]
    assert runs_df.filter("started_at <= ended_at").count() == 6 and queued_hours(
        queue
    ) == [NEWEST]
    empty_markers_df = table(spark, "queue_markers", [])
    lost_hours_df = lost_hours(
        loans.to_text_rows(landing), target.read(), empty_markers_df, runs_df
    )
    assert collect_sorted_rows(lost_hours_df) == [(NEWEST, 1, 0, 5, "failed")]
