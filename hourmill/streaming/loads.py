"""Streaming load jobs: file ingestion, tick-triggered loads, deduplication and cleaning."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sha2, to_json, unhex

from hourmill import loans
from hourmill.jobs.backlog import load_pending, open_ledger
from hourmill.operators.imputation import (
    FILLS_SCHEMA,
    Fill,
    apply_fills,
    fills_to_dataframe,
    fit_fills,
)
from hourmill.operators.schedule import hours_before_ticks
from hourmill.session import clone_session, get_unset_settings
from hourmill.sources.landing import Landing, LandingArea
from hourmill.sources.tables import MANY_PARTITIONS_SETTINGS, HourlyTable, ParquetTable
from hourmill.streaming.sinks import (
    append_stream,
    observe_row_count,
    monitor_stream,
    start_stream,
)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Keep state in RocksDB instead of on the heap. Tracking its row count costs an extra lookup per write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingLoadResult(NamedTuple):
    """All rows loaded so far, and the row count of each micro-batch in the latest run."""

    target: DataFrame
    rows_per_batch: dict[int, int]


def ingest_files(
    area: LandingArea, output_dir: str, interval: str | None = None
) -> StreamingLoadResult:
    """Ingest each landed file exactly once into a typed ``table`` partitioned by hour.

    Progress is tracked per file, so late files for an already loaded hour are also ingested.
    """
    target = HourlyTable(area.spark, f"{output_dir}/table", loans.SCHEMA_WITH_LINEAGE)
    # Every micro-batch lists the hour directories and its new files, by default with one task per path.
    settings = {
        **MANY_PARTITIONS_SETTINGS,
        _LISTING_PARALLELISM_KEY: str(area.spark.sparkContext.defaultParallelism),
    }
    spark = clone_session(area.spark, get_unset_settings(area.spark, settings))
    typed_df = loans.to_typed_rows(LandingArea(spark, area.root, area.fields).stream())
    # Without the rebalance, nearly every small CSV file would become a small Parquet file.
    writer = observe_row_count(
        typed_df.hint("rebalance", "hour_key")
    ).writeStream.partitionBy("hour_key")
    query = start_stream(
        writer.format("parquet").option("path", target.path), output_dir, interval
    )
    rows_per_batch = monitor_stream(query)
    return StreamingLoadResult(target.read(), rows_per_batch)


def load_on_ticks(
    ticks_df: DataFrame, landing: Landing, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Load the hour preceding each valid tick in a stream into ``table``, and return ``ledger``.

    The ledger determines which hours are pending, so duplicate ticks and replayed batches never
    load an hour twice. With a ``LandingArea``, each batch lists only its own hours' directories.
    """
    target = HourlyTable(
        ticks_df.sparkSession, f"{output_dir}/table", loans.SCHEMA_WITH_LINEAGE
    )
    ledger = open_ledger(ticks_df.sparkSession, f"{output_dir}/ledger")

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_pending(landing, hours_before_ticks(batch_df), target, ledger)

    monitor_stream(
        start_stream(
            ticks_df.writeStream.foreachBatch(load_batch), output_dir, interval
        )
    )
    return ledger.read()


def deduplicate_stream(
    landing_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Deduplicate a stream of landing rows, appending the first occurrence of each to ``table``.

    Duplicates can arrive at any time, so there is no watermark and the state is unbounded. It is
    kept on disk and stores a 32-byte SHA-256 digest of each row instead of the row's text.
    """
    text_df = loans.to_text_rows(landing_df)
    row_json = to_json(array(*(col(name).cast("string") for name in text_df.columns)))
    digest = unhex(sha2(row_json, 256))
    deduplicated_df = (
        text_df.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    )
    return append_stream(deduplicated_df, output_dir, interval, _ROCKSDB_STATE_SETTINGS)


def clean_rows(
    landing_df: DataFrame,
    applicants_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Cast a stream of landing rows, impute missing values and append the result to ``table``.

    Fill values are fitted on ``applicants_df`` in the first run and stored as ``fill_values``. Later
    runs reuse them, so imputation stays consistent even if the loaded table changes.
    """
    fills_table = ParquetTable(
        landing_df.sparkSession, f"{output_dir}/fill_values", FILLS_SCHEMA
    )
    if fills_table.read().isEmpty():
        fills_table.append(
            fills_to_dataframe(
                fills_table.spark, fit_fills(applicants_df, loans.FILL_RULES)
            )
        )
    fills = [Fill(*row) for row in fills_table.read().collect()]
    return append_stream(
        apply_fills(loans.to_typed_rows(landing_df), fills), output_dir, interval
    )
