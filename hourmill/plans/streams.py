"""Plans that run streaming jobs until all available input is processed.

Each job starts from scratch unless ``output`` points to a previous run's directory. In that case it
resumes from the checkpoint and processes only the files added since.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from hourmill import loans
from hourmill.plans import inputs
from hourmill.sources.landing import LandingArea
from hourmill.sources.line_archive import restore_files
from hourmill.sources.tables import read_table, stream_table
from hourmill.streaming import loads, monitors
from hourmill.workspace import new_scratch_path


def ingest_stream(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Ingest incoming CSV files exactly once, across restarts and late arrivals.

    All archived files are restored in ``waves`` batches that each span multiple hours. The stream
    restarts from its checkpoint after each batch.
    """
    scratch_dir = new_scratch_path(spark, "ingest_stream")
    area = LandingArea(spark, f"{scratch_dir}/landing", loans.FIELDS)
    lines_df = read_table(spark, data_dir, "csv_lines")
    file_bucket = pmod(xxhash64("file_id"), waves)
    for bucket in range(waves):
        restore_files(lines_df.filter(file_bucket == bucket), area)
        load_result = loads.ingest_files(area, scratch_dir)
    return load_result.target.drop("row_no")


def stream_tick_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the previous hour on each clock tick, skipping hours that are already loaded."""
    ticks_df = stream_table(spark, data_dir, "clock_ticks")
    output = output or new_scratch_path(spark, "tick_loads")
    ledger_df = loads.load_on_ticks(ticks_df, inputs.landing(spark, data_dir), output)
    return ledger_df.select("hour_key", "status", "n_rows", "n_defaults")


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the landing stream so that redelivered rows are emitted only once."""
    landing_df = stream_table(spark, data_dir, "loan_landing")
    return loads.deduplicate_stream(
        landing_df, output or new_scratch_path(spark, "drop_repeats")
    )


def stream_clean_applicants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming rows using imputation values computed from the loaded table."""
    landing_df = stream_table(spark, data_dir, "loan_landing")
    output = output or new_scratch_path(spark, "clean_rows")
    return loads.clean_rows(landing_df, inputs.read_applicants(spark, data_dir), output)


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of on-time and late source rows per hour."""
    landing_df = stream_table(spark, data_dir, "loan_landing")
    files_df = read_table(spark, data_dir, "landing_files")
    return monitors.hourly_counts(
        landing_df, files_df, output or new_scratch_path(spark, "hourly_counts")
    )


def stream_running_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each field's null count and statistics without rescanning old rows."""
    landing_df = stream_table(spark, data_dir, "loan_landing")
    return monitors.running_profile(
        landing_df, output or new_scratch_path(spark, "running_profile")
    )


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit data quality alerts for incoming rows with an invalid age or late-payment count."""
    landing_df = stream_table(spark, data_dir, "loan_landing")
    return monitors.quality_alerts(
        landing_df, output or new_scratch_path(spark, "quality_alerts")
    )


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate file counts, bytes and late-arriving files over five-minute windows."""
    files_df = stream_table(spark, data_dir, "landing_files")
    return monitors.file_arrivals(
        files_df, output or new_scratch_path(spark, "file_arrivals")
    )
