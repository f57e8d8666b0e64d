"""Scheduled jobs that enqueue hours and load them under a lock."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from hourmill.jobs.backlog import HOURS_PER_COMMIT, commit_hours
from hourmill.operators.schedule import (
    get_oldest_hours,
    find_invalid_ticks,
    count_ticks_per_hour,
)
from hourmill.sources.attempts import AttemptLog
from hourmill.sources.landing import Landing
from hourmill.sources.queue import HourQueue, LoadLock
from hourmill.sources.tables import HourlyTable, ParquetTable

log = logging.getLogger(__name__)

MAX_RETRIES = 3
RETRY_WAIT_SECONDS = 60


class RunResult(NamedTuple):
    """Outcome of a run: ``busy`` if another run holds the lock, ``idle`` if the queue is empty."""

    status: Literal["loaded", "empty", "busy", "idle"]
    hour: str | None = None
    n_rows: int = 0


class HourNotReadyError(RuntimeError):
    """Raised when an hour is still not ready to load on the final attempt."""


def enqueue_ticks(ticks: DataFrame, queue: HourQueue) -> DataFrame:
    """Enqueue the hour of every valid tick and return the invalid ticks."""
    log.info("enqueued %d new hours", queue.add(count_ticks_per_hour(ticks)))
    return find_invalid_ticks(ticks)


def load_oldest_hour(
    queue: HourQueue,
    lock: LoadLock,
    load_hour: Callable[[str], int],
    retry_wait_seconds: float = RETRY_WAIT_SECONDS,
    attempt_log: AttemptLog | None = None,
) -> RunResult:
    """Load and then dequeue the oldest queued hour while holding the lock.

    ``load_hour`` writes one hour and returns its row count. If it still fails after ``MAX_RETRIES``
    retries, the error is raised, the lock is released and the hour stays queued.
    """
    if (locked_hour := lock.holder()) is not None:
        log.info("another run is loading hour %s", locked_hour)
        return RunResult("busy")
    oldest = get_oldest_hours(queue.hours())
    if not oldest:
        return RunResult("idle")
    hour = oldest[0]
    with lock.hold(hour) as acquired:
        # Another run may have acquired the lock, or even loaded the hour, since the initial check.
        if not acquired or get_oldest_hours(queue.hours()) != oldest:
            return RunResult("busy")
        [row_counts] = _load_with_retries(
            oldest, lambda _: {hour: load_hour(hour)}, retry_wait_seconds, attempt_log
        )
        queue.remove([hour])
    return RunResult("loaded" if row_counts[hour] else "empty", hour, row_counts[hour])


def drain_queue(
    queue: HourQueue,
    lock: LoadLock,
    landing: Landing,
    target: HourlyTable,
    ledger: ParquetTable,
    retry_wait_seconds: float = RETRY_WAIT_SECONDS,
    attempt_log: AttemptLog | None = None,
    is_ready: Callable[[str], bool] | None = None,
) -> list[str]:
    """Load, record and dequeue all queued hours under the lock, oldest first; return their keys.

    The queue is the sole source of truth for pending work. An hour that is re-enqueued, or still
    queued after a crash, is overwritten with the current landing data and gets a new ledger entry.

    ``is_ready`` is called before each attempt; if it returns false, the attempt fails and later
    hours wait. After ``MAX_RETRIES`` failed retries the error is raised; unloaded hours stay queued.
    """

    def load_batch(hours: Sequence[str]) -> dict[str, int]:
        return commit_hours(landing, hours, target, ledger)

    loaded_hours: list[str] = []
    if oldest := get_oldest_hours(queue.hours()):
        with lock.hold(oldest[0]) as acquired:
            while acquired and (
                hours := get_oldest_hours(queue.hours(), HOURS_PER_COMMIT)
            ):
                for row_counts in _load_with_retries(
                    hours, load_batch, retry_wait_seconds, attempt_log, is_ready
                ):
                    queue.remove(list(row_counts))
                    loaded_hours += sorted(row_counts)
    return loaded_hours


def _load_with_retries(
    hours: Sequence[str],
    load_batch: Callable[[Sequence[str]], Mapping[str, int]],
    wait_seconds: float,
    attempt_log: AttemptLog | None,
    is_ready: Callable[[str], bool] | None = None,
) -> Iterator[Mapping[str, int]]:
    """Batch-load the hours before the first unready one, yield row counts and retry the rest."""
    attempt_counts: Counter[str] = Counter()
    while hours:
        unready_indices = (
            i for i, hour in enumerate(hours) if is_ready and not is_ready(hour)
        )
        n_ready = next(unready_indices, len(hours))
        attempt_counts.update(attempted := hours[: n_ready + 1])
        started = (
            attempt_log.start({hour: attempt_counts[hour] for hour in attempted})
            if attempt_log
            else []
        )
        row_counts = {}
        failure = HourNotReadyError(f"hour {attempted[-1]} is not ready")
        try:
            row_counts = load_batch(hours[:n_ready]) if n_ready else {}
        except Exception as error:
            failure = error
        if attempt_log:
            attempt_log.finish(started, row_counts)
        if row_counts:
            yield row_counts
        if hours := hours[len(row_counts) :]:
            if attempt_counts[hours[0]] > MAX_RETRIES:
                raise failure
            log.warning(
                "attempt %d at hour %s failed: %s",
                attempt_counts[hours[0]],
                hours[0],
                failure,
            )
            time.sleep(wait_seconds)
