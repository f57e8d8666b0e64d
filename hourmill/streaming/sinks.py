"""Streaming sinks that write to tables with exactly-once semantics."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hourmill.session import with_cloned_session, get_unset_settings
from hourmill.sources.tables import ParquetTable

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10

# Each shuffle partition gets a state store. A live table has few keys, so a few partitions suffice.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}

_ROW_COUNT_OBSERVATION = "counted"


def observe_row_count(stream_df: DataFrame) -> DataFrame:
    """Attach a row count metric to a stream for ``monitor_stream`` to report."""
    return stream_df.observe(_ROW_COUNT_OBSERVATION, count("*"))


def start_stream(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its ``progress`` checkpoint in ``output_dir``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def monitor_stream(query: StreamingQuery) -> dict[int, int]:
    """Log each micro-batch until the query terminates, and return the row count per batch.

    Reports input rows unless ``observe_row_count`` was applied. Stops the query if interrupted.
    """
    rows_per_batch: dict[int, int] = {}
    try:
        while True:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId not in rows_per_batch:
                    [n_rows] = progress.observedMetrics.get(
                        _ROW_COUNT_OBSERVATION, [progress.numInputRows]
                    )
                    rows_per_batch[progress.batchId] = n_rows
                    log.info("batch %d: %d rows", progress.batchId, n_rows)
            if terminated:
                return rows_per_batch
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame,
    output_dir: str,
    interval: str | None,
    default_settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append a stream to the ``table`` under ``output_dir``, and return that table.

    Readers see only the files of committed batches, so a replayed batch creates no duplicates.
    ``default_settings`` apply only to settings that are not already set on the session.
    """
    spark = stream_df.sparkSession
    table = ParquetTable(spark, f"{output_dir}/table", stream_df.schema)
    writer = with_cloned_session(
        stream_df, get_unset_settings(spark, default_settings or {})
    ).writeStream
    writer = writer.format("parquet").option("path", table.path)
    monitor_stream(start_stream(writer, output_dir, interval))
    return table.read()


def publish_stream(
    aggregated_df: DataFrame, output_dir: str, interval: str | None
) -> DataFrame:
    """Write a streaming aggregation to a ``LiveTable`` under ``output_dir``, and return its rows."""
    table = LiveTable(
        aggregated_df.sparkSession, f"{output_dir}/table", aggregated_df.schema
    )
    writer = with_cloned_session(
        aggregated_df, _SMALL_STATE_SETTINGS
    ).writeStream.outputMode("complete")
    monitor_stream(
        start_stream(writer.foreachBatch(table.publish), output_dir, interval)
    )
    return table.read()


class LiveTable:
    """A versioned table of aggregates by field, hour or window, replaced after every micro-batch.

    Batches overwrite a few ``slot`` partitions round-robin, so the table does not grow with the
    number of batches and the previous version stays intact for readers and replayed batches.
    """

    _SLOTS = 3

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.columns = schema.names
        versioned_schema = (
            StructType(list(schema)).add("batch_id", "long").add("slot", "integer")
        )
        self._versions = ParquetTable(spark, path, versioned_schema)

    def publish(self, snapshot_df: DataFrame, batch_id: int) -> None:
        """Write a full snapshot of the table as the version for ``batch_id``."""
        version_cols = {
            "batch_id": lit(batch_id).cast("long"),
            "slot": lit(batch_id % self._SLOTS),
        }
        writer = snapshot_df.withColumns(version_cols).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._versions.path, "overwrite", partitionBy="slot")

    def add(self, increments_df: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Add a batch's counts to the previous version's totals and publish the result."""
        sums = [F.sum(name).alias(name) for name in self.columns if name not in keys]
        combined_df = self.read(before_batch=batch_id).unionByName(increments_df)
        self.publish(combined_df.groupBy(*keys).agg(*sums), batch_id)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one preceding ``before_batch`` if given."""
        versions_df = self._versions.read()
        if before_batch is not None:
            versions_df = versions_df.filter(col("batch_id") < before_batch)
        latest_batch_id = versions_df.agg(F.max("batch_id")).first()[0]
        return versions_df.filter(col("batch_id") == lit(latest_batch_id)).select(
            self.columns
        )
