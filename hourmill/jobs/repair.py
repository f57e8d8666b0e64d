"""Repair a target table by removing retry duplicates and backfilling late-arriving rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hourmill import loans
from hourmill.operators.conversion import cast_to_target
from hourmill.operators.duplicates import deduplicate_with_counts
from hourmill.operators.joins import join_lookup
from hourmill.operators.reconcile import find_missing_rows
from hourmill.operators.schedule import get_finished_hours, count_rows_per_hour
from hourmill.sources.tables import ParquetTable, write_table
from hourmill.workspace import checkpoint_with_metrics


class DeduplicationResult(NamedTuple):
    """The deduplicated table with ``n_copies``, and the ``n_removed`` count per ``hour_key``."""

    repaired: DataFrame
    removed_per_hour: DataFrame


def remove_retry_duplicates(
    applicants: DataFrame, output_path: str
) -> DeduplicationResult:
    """Remove exact duplicates and write the ``repaired`` and ``removed_per_hour`` tables."""
    deduplicated = write_table(
        deduplicate_with_counts(applicants), f"{output_path}/repaired"
    )
    removed_counts = deduplicated.groupBy("hour_key").agg(
        F.sum(col("n_copies") - 1).alias("n_removed")
    )
    return DeduplicationResult(
        deduplicated, write_table(removed_counts, f"{output_path}/removed_per_hour")
    )


def merge_missing_rows(
    landing: DataFrame, runs: DataFrame, target: ParquetTable
) -> DataFrame:
    """Backfill missing landing rows for finished hours, matching on file and row number.

    The merge is insert-only and idempotent. If the target has an ``inserted`` column, it is set to
    true for the new rows. Returns the ``n_rows`` inserted per ``hour_key``.
    """
    expected = join_lookup(
        loans.to_text_rows(landing), get_finished_hours(runs), ["hour_key"], "left_semi"
    )
    missing = cast_to_target(
        find_missing_rows(expected, target.read(), loans.ROW_KEY), loans.SCHEMA
    )
    # Checkpoint first, because the append modifies the table these rows were compared against.
    missing, metrics = checkpoint_with_metrics(missing)
    if metrics["n_rows"]:
        target.append(missing.withColumn("inserted", lit(True)))
    return count_rows_per_hour(missing)
