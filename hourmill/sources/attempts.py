"""Audit log of hourly load attempts, in the schema used by the delivery reports."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.operators.reshape import create_local_dataframe
from hourmill.sources.tables import ParquetTable

_ATTEMPT_SCHEMA = (
    "run_id bigint, hour_key string, attempt int, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, outcome string, n_rows bigint"
)


class Attempt(NamedTuple):
    """A load attempt for one hour. ``ended_at`` and ``outcome`` are None until it finishes."""

    run_id: int
    hour_key: str
    attempt: int
    started_at: datetime
    ended_at: datetime | None = None
    outcome: Literal["loaded", "empty", "failed"] | None = None
    n_rows: int = 0


class AttemptLog:
    """Append-only log of attempt starts and completions, so that killed runs are still recorded.

    Only the run that holds the load lock may write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = ParquetTable(spark, path, _ATTEMPT_SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest state of each attempt."""
        completion_aggs = [F.max(name).alias(name) for name in Attempt._field_defaults]
        return (
            self._records.read()
            .groupBy(*Attempt._fields[: -len(completion_aggs)])
            .agg(*completion_aggs)
        )

    def start(self, attempt_numbers: Mapping[str, int]) -> list[Attempt]:
        """Record the start of an attempt for each hour key and attempt number."""
        last_run_id = self._records.read().agg(F.max("run_id")).first()[0] or 0
        entries = enumerate(attempt_numbers.items(), last_run_id + 1)
        return self._record(
            [Attempt(run_id, *entry, _utc_now()) for run_id, entry in entries]
        )

    def finish(
        self, attempts: Sequence[Attempt], row_counts: Mapping[str, int]
    ) -> None:
        """Record outcomes and row counts, marking hours missing from ``row_counts`` as failed."""

        def finalize_attempt(attempt: Attempt) -> Attempt:
            n_rows = row_counts.get(attempt.hour_key)
            outcome = "failed" if n_rows is None else "loaded" if n_rows else "empty"
            return attempt._replace(
                ended_at=_utc_now(), outcome=outcome, n_rows=n_rows or 0
            )

        self._record(list(map(finalize_attempt, attempts)))

    def _record(self, attempts: list[Attempt]) -> list[Attempt]:
        self._records.append(
            create_local_dataframe(
                self._records.spark, attempts, _ATTEMPT_SCHEMA
            ).coalesce(1)
        )
        return attempts


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
