"""Source-to-target reconciliation and repair queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourmill import loans
from hourmill.jobs import repair
from hourmill.operators import deliveries, duplicates, reconcile
from hourmill.plans import inputs
from hourmill.sources.tables import ParquetTable, read_table, write_table
from hourmill.workspace import new_scratch_path


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts, per hour and in total."""
    source_df = inputs.read_landing_text(spark, data_dir)
    target_df = inputs.read_applicants(spark, data_dir)
    return reconcile.reconcile_counts(source_df, target_df, "hour_key", grain="hour")


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace count mismatches to source rows that are missing or duplicated in the target."""
    source_df = inputs.read_landing_text(spark, data_dir)
    target_df = inputs.read_applicants(spark, data_dir)
    return reconcile.reconcile_rows(source_df, target_df, "hour_key", loans.ROW_KEY)


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target values field by field."""
    source_df = inputs.read_landing_typed(spark, data_dir)
    target_df = inputs.read_applicants(spark, data_dir)
    return reconcile.reconcile_values(source_df, target_df, loans.ROW_KEY, loans.FIELDS)


def reconcile_without_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare by content to detect missing and duplicate rows that cancel out in the counts."""
    source_df = inputs.read_landing_typed(spark, data_dir)
    target_df = inputs.read_applicants(spark, data_dir)
    return reconcile.reconcile_without_keys(
        source_df, target_df, "hour_key", loans.FIELDS
    )


def audit_landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed object against the expected path pattern and its landing rows."""
    files_df = read_table(spark, data_dir, "landing_files")
    return deliveries.audit_paths(files_df, inputs.landing(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that arrived after their hour was loaded, which the hourly job never picks up."""
    files_df = read_table(spark, data_dir, "landing_files")
    runs_df = read_table(spark, data_dir, "load_runs")
    return deliveries.late_files(files_df, runs_df, inputs.landing(spark, data_dir))


def lost_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with rows missing from the target and no pending load, and report the cause."""
    return deliveries.lost_hours(
        inputs.read_landing_text(spark, data_dir),
        inputs.read_applicants(spark, data_dir),
        read_table(spark, data_dir, "queue_markers"),
        read_table(spark, data_dir, "load_runs"),
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival-to-load latency and the number of pending files for each hour."""
    files_df = read_table(spark, data_dir, "landing_files")
    return deliveries.load_freshness(files_df, read_table(spark, data_dir, "load_runs"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate another file's content under a different name."""
    return duplicates.find_duplicate_files(
        inputs.landing(spark, data_dir), ["row_no", *loans.FIELDS]
    )


def remove_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the target, removing duplicates caused by retried or repeated appends."""
    output_dir = new_scratch_path(spark, "remove_retry_duplicates")
    return repair.remove_retry_duplicates(
        inputs.read_applicants(spark, data_dir), output_dir
    ).repaired


def merge_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving and skipped rows from completed hours into a copy of the target."""
    output_dir = new_scratch_path(spark, "merge_missing_rows")
    existing_df = inputs.read_applicants(spark, data_dir).withColumn(
        "inserted", lit(False)
    )
    target = ParquetTable(spark, f"{output_dir}/target", existing_df.schema)
    target.append(existing_df)
    runs_df = read_table(spark, data_dir, "load_runs")
    insert_counts_df = repair.merge_missing_rows(
        inputs.landing(spark, data_dir), runs_df, target
    )
    write_table(insert_counts_df, f"{output_dir}/inserted_per_hour")
    return target.read()
