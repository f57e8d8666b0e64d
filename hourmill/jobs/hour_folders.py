"""Partition any timestamped feed by hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import TimestampType

from hourmill.clock import HOUR_PARTS
from hourmill.functions.hours import (
    hour_folder_from_key,
    hour_key,
    hour_key_from_parts,
    hour_parts_from_key,
    utc_time,
)
from hourmill.sources.tables import write_partitioned


def partition_by_hour(
    df: DataFrame, time_column: str, output_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write rows to ``hours``, partitioned by UTC hour; null timestamps go to ``without_time``.

    Returns each hour's key, partition columns, ``folder`` and ``n_rows``, read from the output.
    """
    timestamp = col(time_column)
    is_tz_aware = isinstance(df.schema[time_column].dataType, TimestampType)
    hourly_df = df.filter(timestamp.isNotNull()).withColumns(
        hour_parts_from_key(hour_key(utc_time(timestamp) if is_tz_aware else timestamp))
    )
    options = {"format": file_format, "header": True}
    write_partitioned(hourly_df, f"{output_path}/hours", list(HOUR_PARTS), **options)
    df.filter(timestamp.isNull()).write.save(f"{output_path}/without_time", **options)

    written_df = df.sparkSession.read.load(
        f"{output_path}/hours", schema=hourly_df.schema, **options
    )
    key = hour_key_from_parts()
    return (
        written_df.groupBy(*HOUR_PARTS)
        .agg(count("*").alias("n_rows"))
        .select(
            key.alias("hour_key"),
            *HOUR_PARTS,
            hour_folder_from_key(key).alias("folder"),
            "n_rows",
        )
    )
