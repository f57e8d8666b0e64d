"""Hourly batch scheduling based on clock ticks, queue markers and the log of load attempts.

Ticks have ``tick_id`` and ``tick_time``. Markers have ``marker_key`` and ``created_at``. Runs have
``run_id``, ``hour_key``, ``started_at``, ``ended_at`` and ``outcome``. Landed rows have
``file_id`` and ``hour_key``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    substring_index,
    when,
)

from hourmill.functions.hours import (
    ONE_HOUR,
    hour_key,
    hour_start,
    is_real_hour,
    parse_iso_timestamp,
)
from hourmill.operators.joins import join_lookup
from hourmill.operators.ranking import number_rows


def is_finished() -> Column:
    """Return whether a run finished processing its hour, with or without rows."""
    return col("outcome").isin("loaded", "empty")


def count_ticks_per_hour(ticks: DataFrame) -> DataFrame:
    """Count distinct valid ticks per hour as ``n_ticks``, omitting hours that have none."""
    tick_time = parse_iso_timestamp(col("tick_time"))
    return (
        ticks.filter(tick_time.isNotNull())
        .groupBy(hour_key(tick_time).alias("hour_key"))
        .agg(count_distinct("tick_id").alias("n_ticks"))
    )


def find_invalid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks whose time is not a valid ``YYYY-MM-DDTHH:MM:SSZ`` timestamp."""
    return ticks.filter(parse_iso_timestamp(col("tick_time")).isNull())


def hours_before_ticks(ticks: DataFrame) -> DataFrame:
    """Return each ``run_hour`` that has a valid tick, with the previous hour as ``hour_key``."""
    tick_time = parse_iso_timestamp(col("tick_time"))
    return (
        ticks.filter(tick_time.isNotNull())
        .select(
            hour_key(tick_time).alias("run_hour"),
            hour_key(tick_time - ONE_HOUR).alias("hour_key"),
        )
        # The zero timestamp used by many systems, 0001-01-01T00:00:00Z, has no previous hour.
        .filter(is_real_hour(col("hour_key")))
        .distinct()
    )


def previous_hour_batch(landed: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each scheduled run's batch: the landed rows from the hour before its ``run_hour``."""
    batches = join_lookup(landed, hours_before_ticks(ticks), ["hour_key"])
    return batches.select("run_hour", *landed.columns)


def generate_hour_range(hours: DataFrame) -> DataFrame:
    """Generate every ``hour_key`` from the earliest to the latest input hour, inclusive."""
    first, last, day, hour = (col(name) for name in ("first", "last", "day", "hour"))
    start = hour_start(col("hour_key"))
    # Explode days first, so a mistyped year is spread across tasks instead of one huge array.
    return (
        hours.agg(F.min(start).alias("first"), F.max(start).alias("last"))
        .select(last, explode(sequence(first, last, lit(24 * ONE_HOUR))).alias("day"))
        .repartition(day)
        .select(last, day, explode(sequence(lit(0), lit(23))).alias("offset"))
        .withColumn("hour", day + col("offset") * lit(ONE_HOUR))
        .filter(hour <= last)
        .select(hour_key(hour).alias("hour_key"))
    )


def hour_calendar(ticks: DataFrame, landed: DataFrame) -> DataFrame:
    """Return every hour from the first tick to the last, with its tick and row counts."""
    tick_counts = count_ticks_per_hour(ticks)
    return (
        generate_hour_range(tick_counts)
        .join(tick_counts, "hour_key", "left")
        .join(count_rows_per_hour(landed), "hour_key", "left")
        .fillna(0)
        .withColumn("missed", col("n_ticks") == 0)
    )


def count_rows_per_hour(df: DataFrame) -> DataFrame:
    """Count rows per ``hour_key`` as ``n_rows``."""
    return df.groupBy("hour_key").agg(count("*").alias("n_rows"))


def get_queued_hours(markers: DataFrame) -> DataFrame:
    """Return valid queued hours with ``n_markers`` and the first marker time as ``queued_at``."""
    marker_name = substring_index("marker_key", "/", -1)
    return (
        markers.filter(is_real_hour(marker_name))
        .groupBy(marker_name.alias("hour_key"))
        .agg(count("*").alias("n_markers"), F.min("created_at").alias("queued_at"))
    )


def get_finished_hours(runs: DataFrame) -> DataFrame:
    """Return the hours that any run reported as loaded or empty."""
    return runs.filter(is_finished()).select("hour_key").distinct()


def get_unfinished_hours(markers: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the queued hours that no run has finished."""
    return get_queued_hours(markers).join(
        get_finished_hours(runs), "hour_key", "left_anti"
    )


def get_pending_hours(markers: DataFrame, runs: DataFrame) -> DataFrame:
    """Return unfinished hours with their ``queue_position`` (oldest first) and ``n_attempts``."""
    attempts = runs.groupBy("hour_key").agg(count("*").alias("n_attempts"))
    pending = (
        get_unfinished_hours(markers, runs).join(attempts, "hour_key", "left").fillna(0)
    )
    return number_rows(pending, "queue_position", [], ["hour_key"]).select(
        "hour_key", "queue_position", "n_markers", "queued_at", "n_attempts"
    )


def get_oldest_hours(hours: DataFrame, n: int = 1) -> list[str]:
    """Return up to ``n`` of the oldest distinct hour keys, in ascending order."""
    oldest = hours.select("hour_key").distinct().orderBy("hour_key").take(n)
    return [row.hour_key for row in oldest]


def get_batch_status(hours: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each given hour's status (ready or empty) with its file and row counts."""
    counts = (
        landed.groupBy("hour_key", "file_id")
        .count()
        .groupBy("hour_key")
        .agg(count("*").alias("n_files"), F.sum("count").alias("n_rows"))
    )
    status = when(col("n_rows") > 0, "ready").otherwise("empty")
    batches = hours.select("hour_key").join(counts, "hour_key", "left").fillna(0)
    return batches.select("hour_key", status.alias("status"), "n_files", "n_rows")
