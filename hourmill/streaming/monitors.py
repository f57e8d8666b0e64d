"""Streaming jobs that monitor deliveries. None uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from hourmill import loans
from hourmill.operators import deliveries, quality
from hourmill.operators.reshape import unpivot_fields, alias_columns
from hourmill.operators.summaries import moments
from hourmill.streaming.sinks import (
    LiveTable,
    append_stream,
    monitor_stream,
    publish_stream,
    start_stream,
)


def hourly_counts(
    landing_df: DataFrame,
    listing_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of on-time, late and unlisted rows in a stream of landing rows.

    Each micro-batch is aggregated by file and joined only to the listing entries for those files.
    Joining the stream directly would cause skew by sending all rows of a bulk file to one task.
    """

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = deliveries.count_rows_by_timeliness(
            loans.to_text_rows(batch_df),
            deliveries.filter_listing_to_landed(listing_df, batch_df),
        )
        table.add(counts_df, ["hour_key"], batch_id)

    schema = deliveries.count_rows_by_timeliness(
        loans.to_text_rows(landing_df), listing_df
    ).schema
    table = LiveTable(landing_df.sparkSession, f"{output_dir}/table", schema)
    monitor_stream(
        start_stream(
            landing_df.writeStream.foreachBatch(update_counts), output_dir, interval
        )
    )
    return table.read()


def running_profile(
    landing_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain null counts and summary statistics for a stream of landing rows.

    The state is one row of running moments per field.
    """
    stats = moments(col("value"))
    counts = {
        "n_present": stats.pop("n_present"),
        "n_missing": count_if(isnull("value")),
    }
    unpivoted_df = unpivot_fields(loans.to_typed_rows(landing_df), loans.FIELDS)
    profile_df = unpivoted_df.groupBy("field_name").agg(
        *alias_columns(counts), *alias_columns(stats)
    )
    return publish_stream(profile_df, output_dir, interval)


def quality_alerts(
    landing_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Append an alert to ``table`` for every data quality violation in a stream of landing rows."""
    alerts_df = quality.build_alerts(
        loans.to_typed_rows(landing_df), loans.ROW_CHECKS, loans.LINEAGE_COLUMNS
    )
    return append_stream(alerts_df, output_dir, interval)


def file_arrivals(
    listing_df: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain five-minute totals for a file listing stream. The state is one row per window."""
    return publish_stream(deliveries.file_arrivals(listing_df), output_dir, interval)
