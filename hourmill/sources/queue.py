"""The queue of hours to load, and a lock that prevents concurrent runs from processing it."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hourmill.sources import files
from hourmill.sources.tables import ParquetTable
from hourmill.workspace import unique_name

_ENTRY_SCHEMA = "hour_key string, ticket string"


class HourQueue:
    """A persistent set of hours waiting to be loaded.

    Additions and removals are stored in separate append-only tables, so the enqueue job and the
    load job never write to the same path. A removed hour can be enqueued again.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._added = ParquetTable(spark, f"{path}/added", _ENTRY_SCHEMA)
        self._removed = ParquetTable(spark, f"{path}/removed", _ENTRY_SCHEMA)

    def hours(self) -> DataFrame:
        """Return the distinct ``hour_key`` values in the queue."""
        return self._entries().select("hour_key").distinct()

    def add(self, hours_df: DataFrame) -> int:
        """Enqueue the hours that aren't already queued, and return the number added."""
        new_hours_df = (
            hours_df.select("hour_key")
            .distinct()
            .join(self._entries(), "hour_key", "left_anti")
        )
        if new_hours_df.isEmpty():
            return 0
        return self._added.append(
            new_hours_df.withColumn("ticket", lit(unique_name("ticket")))
        )

    def remove(self, hours: Sequence[str]) -> None:
        """Remove the given hours from the queue."""
        self._removed.append(self._entries().filter(col("hour_key").isin(list(hours))))

    def _entries(self) -> DataFrame:
        return self._added.read().join(
            self._removed.read(), ["hour_key", "ticket"], "left_anti"
        )


class LoadLock:
    """A lock file that exists while an hour is being loaded and contains that hour's key."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._file_system, self._file = files.locate(spark, f"{folder}/loading.lock")

    def holder(self) -> str | None:
        """Return the hour being loaded, or None if the lock is not held."""
        if not self._file_system.exists(self._file):
            return None
        with closing(self._file_system.open(self._file)) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def hold(self, hour: str) -> Iterator[bool]:
        """Try to acquire the lock for a ``with`` block, yielding whether it was acquired.

        The lock file is deleted on exit, even if the block raises, but only if this call created it.
        """
        try:
            stream = self._file_system.create(self._file, False)
        except Py4JJavaError:
            if not self._file_system.exists(self._file):
                raise
            stream = None
        if stream is None:
            yield False
            return
        try:
            with closing(stream):
                stream.writeBytes(hour)
            yield True
        finally:
            self._file_system.delete(self._file, False)
