"""Audit delivered files against loaded data for completeness and timeliness.

The listing has one row per object: ``file_id``, ``file_path``, ``landed_at`` and ``size_bytes``.
The other inputs are described in ``operators.schedule``. Landed rows are aggregated per file or
hour before any join, so even a bulk file contributes only one row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    floor,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from hourmill.functions.hours import (
    ONE_HOUR,
    hour_start,
    hour_key_from_path,
    seconds_between,
)
from hourmill.operators.joins import join_lookup
from hourmill.operators.quantiles import quantiles
from hourmill.operators.reconcile import count_source_and_target
from hourmill.operators.reshape import alias_columns
from hourmill.operators.schedule import is_finished, get_queued_hours
from hourmill.workspace import checkpoint, checkpoint_with_metrics

# How often the scheduled job polls for work.
SCHEDULING_INTERVAL = timedelta(minutes=5)


def audit_paths(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Assign each file a ``verdict``: unlisted, bad_folder, not_csv, no_rows or ok."""
    status = (
        when(isnull("file_path"), "unlisted")
        .when(isnull("hour_key"), "bad_folder")
        .when(~_is_csv(), "not_csv")
        .when(col("n_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    files = (
        _with_hour_key(listing)
        .join(_count_rows_per_file(landed), "file_id", "full")
        .fillna(0, "n_rows")
    )
    return files.select("file_id", "hour_key", "n_rows", status.alias("verdict"))


def late_files(listing: DataFrame, runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the files that landed after the start of their hour's latest finished run."""
    cutoffs = (
        runs.filter(is_finished())
        .groupBy("hour_key")
        .agg(F.max("started_at").alias("cutoff"))
    )
    delay = seconds_between(col("cutoff"), col("landed_at"))
    return (
        join_lookup(_with_hour_key(listing), cutoffs, ["hour_key"])
        .filter(col("landed_at") > col("cutoff"))
        .select(
            "file_id", "hour_key", floor(delay).cast("bigint").alias("late_seconds")
        )
        .join(_count_rows_per_file(landed), "file_id", "left")
        .fillna(0, "n_rows")
    )


def lost_hours(
    landed: DataFrame, target: DataFrame, markers: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the hours that are missing target rows and are no longer queued, with the ``cause``."""
    last_run = F.max(struct("started_at", "run_id", "outcome"))
    run_history = runs.groupBy("hour_key").agg(
        count("*").alias("n_attempts"), last_run["outcome"].alias("outcome")
    )
    cause = (
        when(col("n_attempts") == 0, "never_run")
        .when(is_finished(), concat(lit("reported_"), "outcome"))
        .otherwise("failed")
    )
    return (
        count_source_and_target(landed, target, ["hour_key"])
        .filter(col("source_rows") > col("target_rows"))
        .join(get_queued_hours(markers), "hour_key", "left_anti")
        .join(run_history, "hour_key", "left")
        .fillna(0, "n_attempts")
        .select(
            "hour_key", "source_rows", "target_rows", "n_attempts", cause.alias("cause")
        )
    )


def load_freshness(listing: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each hour's pending CSV file count and the latency of its loaded files, in seconds."""
    csv_files = _with_hour_key(listing).filter(col("hour_key").isNotNull() & _is_csv())
    files = checkpoint(csv_files.select("hour_key", "landed_at"))
    landed_at = col("landed_at")
    window_start = col("opens")
    latencies = (
        join_lookup(files, _build_load_windows(runs), ["hour_key"])
        .filter(
            (window_start.isNull() | (window_start < landed_at))
            & (landed_at <= col("closes"))
        )
        .select("hour_key", seconds_between(landed_at, col("served_at")).alias("wait"))
    )
    quantile_levels = {"median_wait": 0.5, "p95_wait": 0.95, "max_wait": 1}
    n_pending = col("n_files") - coalesce("n_present", lit(0))
    return (
        files.groupBy("hour_key")
        .agg(count("*").alias("n_files"))
        .join(
            quantiles(latencies, ["wait"], quantile_levels, ["hour_key"]),
            "hour_key",
            "left",
        )
        .select("hour_key", "n_files", n_pending.alias("n_waiting"), *quantile_levels)
    )


def filter_listing_to_landed(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Filter the listing to the files in ``landed``, pushing their ID range down to the scan."""
    file_ids, id_bounds = checkpoint_with_metrics(
        landed.select("file_id").distinct(), low=F.min("file_id"), high=F.max("file_id")
    )
    pruned_listing = listing.filter(
        col("file_id").between(lit(id_bounds["low"]), lit(id_bounds["high"]))
    )
    return join_lookup(pruned_listing, file_ids, ["file_id"], "left_semi")


def count_rows_by_timeliness(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Count the rows from on-time, late and unlisted files for each valid hour.

    An hour's deadline is one scheduling interval after it ends.
    """
    deadline = hour_start(col("hour_key")) + (ONE_HOUR + SCHEDULING_INTERVAL)
    landed_at = col("landed_at")
    conditions = {
        "n_rows": lit(True),
        "n_on_time": landed_at <= deadline,
        "n_late": landed_at > deadline,
        "n_unlisted": landed_at.isNull(),
    }
    sums = {
        name: F.sum(when(cond, col("count")).otherwise(0))
        for name, cond in conditions.items()
    }
    return (
        landed.groupBy("hour_key", "file_id")
        .count()
        .join(listing.select("file_id", "landed_at"), "file_id", "left")
        .groupBy("hour_key")
        .agg(*alias_columns(sums), F.max(deadline).alias("deadline"))
        .filter(col("deadline").isNotNull())
        .drop("deadline")
    )


def file_arrivals(listing: DataFrame) -> DataFrame:
    """Count files, bytes, misplaced files and arrivals after the hour's end per scheduling interval.

    Supports both batch and streaming DataFrames.
    """
    hour_end = hour_start(col("hour_key")) + ONE_HOUR
    aggregates = {
        "n_files": count("*"),
        "total_bytes": F.sum("size_bytes"),
        "n_misplaced": count_if(isnull("hour_key")),
        "n_after_hour": count_if(col("landed_at") >= hour_end),
    }
    window = F.window("landed_at", f"{SCHEDULING_INTERVAL.seconds} seconds")
    windowed_df = (
        _with_hour_key(listing).groupBy(window).agg(*alias_columns(aggregates))
    )
    return windowed_df.select(col("window.start").alias("window_start"), *aggregates)


def _build_load_windows(runs: DataFrame) -> DataFrame:
    """Build each hour's load windows, mapping a file's arrival time to its load time, ``served_at``.

    A window closes when a successful run starts. ``served_at`` is the earliest end time among that
    run and later ones. An hour's windows don't overlap, so a file matches at most one.
    """
    successful_runs = (
        runs.filter((col("outcome") == "loaded") & col("ended_at").isNotNull())
        .groupBy("hour_key", col("started_at").alias("closes"))
        .agg(F.min("ended_at").alias("ended_at"))
    )
    latest_first = Window.partitionBy("hour_key").orderBy(desc("closes"))
    return successful_runs.select(
        "hour_key",
        lead("closes").over(latest_first).alias("opens"),
        "closes",
        F.min("ended_at").over(latest_first).alias("served_at"),
    )


def _with_hour_key(listing: DataFrame) -> DataFrame:
    return listing.withColumn("hour_key", hour_key_from_path(col("file_path")))


def _is_csv() -> Column:
    return col("file_path").rlike(r"(?i)\.csv\z")


def _count_rows_per_file(landed: DataFrame) -> DataFrame:
    return landed.groupBy("file_id").agg(count("*").alias("n_rows"))
