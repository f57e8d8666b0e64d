"""Load a backlog of hours into the target with exactly-once semantics.

Each hour's partition is overwritten before the hour is recorded in the ledger. If a run fails
between the two steps, the hour stays pending and the next run overwrites it again.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, struct, when

from hourmill import loans
from hourmill.operators.reshape import create_local_dataframe
from hourmill.operators.schedule import get_oldest_hours
from hourmill.sources.landing import Landing, read_rows_for_hours
from hourmill.sources.tables import HourlyTable, ParquetTable

log = logging.getLogger(__name__)

# Commit long backlogs in monthly batches, so that a crash loses at most one batch of work.
HOURS_PER_COMMIT = 31 * 24

_LEDGER_SCHEMA = (
    "hour_key string, load_order int, status string, "
    "n_rows bigint, n_defaults bigint, income_sum bigint"
)


def open_ledger(spark: SparkSession, path: str) -> ParquetTable:
    """Open the ledger of completed hours, which holds control totals computed from the target."""
    return ParquetTable(spark, path, _LEDGER_SCHEMA)


def load_pending(
    landing: Landing,
    hours_df: DataFrame,
    target: HourlyTable,
    ledger: ParquetTable,
    hours_per_commit: int = HOURS_PER_COMMIT,
) -> list[str]:
    """Load the given hours that are not yet in the ledger, oldest first, and return their keys."""
    loaded_hours: list[str] = []
    while True:
        batch = get_oldest_hours(
            hours_df.join(ledger.read(), "hour_key", "left_anti"), hours_per_commit
        )
        if batch:
            commit_hours(landing, batch, target, ledger)
        loaded_hours += batch
        if len(batch) < hours_per_commit:
            return loaded_hours


def commit_hours(
    landing: Landing, hours: Sequence[str], target: HourlyTable, ledger: ParquetTable
) -> dict[str, int]:
    """Overwrite the hours in one write, then update the ledger; return row counts by hour."""
    n_rows = reload_hours(landing, hours, target)
    entries_df = summarise_hours(target, hours, first_number=ledger.read().count() + 1)
    observation = Observation()
    row_counts = collect_list(struct("hour_key", "n_rows"))
    ledger.append(entries_df.observe(observation, row_counts.alias("all")))
    log.info(
        "loaded %d rows in %d hours from %s to %s",
        n_rows,
        len(hours),
        hours[0],
        hours[-1],
    )
    return dict(observation.get["all"])


def reload_hours(landing: Landing, hours: Sequence[str], target: HourlyTable) -> int:
    """Overwrite the given hours in the target with typed landing rows; return the row count."""
    return target.replace_hours(
        loans.to_typed_rows(read_rows_for_hours(landing, hours)), hours
    )


def summarise_hours(
    target: HourlyTable, hours: Sequence[str], first_number: int = 1
) -> DataFrame:
    """Build ledger entries for the given hours by aggregating their rows in the target."""
    load_order_df = create_local_dataframe(
        target.spark, enumerate(hours, first_number), "load_order int, hour_key string"
    )
    totals_df = (
        target.read_hours(hours)
        .groupBy("hour_key")
        .agg(
            count("*").alias("n_rows"),
            count_if(loans.LABEL).alias("n_defaults"),
            F.sum("monthly_income").alias("income_sum"),
        )
    )
    status = when(col("n_rows") > 0, "loaded").otherwise("empty")
    entries_df = (
        load_order_df.join(totals_df, "hour_key", "left")
        .fillna(0)
        .withColumn("status", status)
    )
    return entries_df.hint("rebalance")
