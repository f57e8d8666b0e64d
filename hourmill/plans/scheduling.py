"""Plans that populate, inspect and process the hourly load queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourmill import loans
from hourmill.functions.hours import hour_folder_from_key, hour_parts_from_key
from hourmill.jobs.backlog import load_pending, open_ledger, reload_hours
from hourmill.jobs.scheduled_load import enqueue_ticks, load_oldest_hour
from hourmill.operators import schedule
from hourmill.plans import inputs
from hourmill.sources.queue import HourQueue, LoadLock
from hourmill.sources.tables import HourlyTable, read_table, write_table
from hourmill.workspace import new_scratch_path


def enqueue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue hours from clock ticks and return the persisted queue with its partition paths."""
    scratch_dir = new_scratch_path(spark, "enqueue_hours")
    ticks_df = read_table(spark, data_dir, "clock_ticks")
    queue = HourQueue(spark, f"{scratch_dir}/queue")
    write_table(enqueue_ticks(ticks_df, queue), f"{scratch_dir}/refused_ticks")
    hour_key = col("hour_key")
    partitions_df = queue.hours().withColumns(
        {**hour_parts_from_key(hour_key), "folder": hour_folder_from_key(hour_key)}
    )
    return partitions_df.join(schedule.count_ticks_per_hour(ticks_df), "hour_key")


def scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one scheduled load on a queue copy: lock, load the oldest hour, dequeue and unlock."""
    scratch_dir = new_scratch_path(spark, "scheduled_load")
    landing = inputs.landing(spark, data_dir)
    target = HourlyTable(spark, f"{scratch_dir}/target", loans.SCHEMA_WITH_LINEAGE)
    queue = HourQueue(spark, f"{scratch_dir}/queue")
    queue.add(schedule.get_queued_hours(read_table(spark, data_dir, "queue_markers")))
    load_oldest_hour(
        queue,
        LoadLock(spark, scratch_dir),
        lambda hour: reload_hours(landing, [hour], target),
    )
    return target.read()


def drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all pending hours after an outage and return the load ledger."""
    scratch_dir = new_scratch_path(spark, "drain_backlog")
    target = HourlyTable(spark, f"{scratch_dir}/target", loans.SCHEMA_WITH_LINEAGE)
    ledger = open_ledger(spark, f"{scratch_dir}/ledger")
    load_pending(
        inputs.landing(spark, data_dir),
        _read_unfinished_hours(spark, data_dir),
        target,
        ledger,
    )
    return ledger.read()


def resume_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a failed load on a copy of the target without duplicating pending hours."""
    scratch_dir = new_scratch_path(spark, "resume_after_failure")
    target = HourlyTable(spark, f"{scratch_dir}/target", loans.SCHEMA_WITH_LINEAGE)
    target.append(inputs.read_applicants(spark, data_dir))
    ledger = open_ledger(spark, f"{scratch_dir}/ledger")
    load_pending(
        inputs.landing(spark, data_dir),
        _read_unfinished_hours(spark, data_dir),
        target,
        ledger,
    )
    return target.read()


def hour_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick and row counts for every hour to expose missed triggers and data gaps."""
    ticks_df = read_table(spark, data_dir, "clock_ticks")
    return schedule.hour_calendar(ticks_df, inputs.read_landing_text(spark, data_dir))


def pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued, unfinished hours in load order."""
    markers_df = read_table(spark, data_dir, "queue_markers")
    return schedule.get_pending_hours(
        markers_df, read_table(spark, data_dir, "load_runs")
    )


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each queued hour as ready or empty, with file and row counts, before loading."""
    queued_df = schedule.get_queued_hours(read_table(spark, data_dir, "queue_markers"))
    return schedule.get_batch_status(
        queued_df, inputs.read_landing_text(spark, data_dir)
    )


def previous_hour_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scheduled run to the previous hour's rows, which are complete by run time."""
    ticks_df = read_table(spark, data_dir, "clock_ticks")
    return schedule.previous_hour_batch(
        inputs.read_landing_text(spark, data_dir), ticks_df
    )


def _read_unfinished_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    markers_df = read_table(spark, data_dir, "queue_markers")
    return schedule.get_unfinished_hours(
        markers_df, read_table(spark, data_dir, "load_runs")
    )
