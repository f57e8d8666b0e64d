"""Data quality checks for raw landing data and loaded values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat

from hourmill import loans
from hourmill.jobs import hourly_reports
from hourmill.operators import quality
from hourmill.operators.conversion import cast_to_target
from hourmill.operators.drift import population_stability_index
from hourmill.plans import inputs
from hourmill.sources.headers import check_headers
from hourmill.sources.tables import read_table


def latest_hour_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per field for the latest landed hour, directly from its raw CSV."""
    return hourly_reports.latest_hour_null_report(
        read_table(spark, data_dir, "csv_lines")
    )


def hourly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main data quality checks for each landed hour to identify bad batches."""
    return hourly_reports.hourly_quality_report(
        inputs.read_landing_typed(spark, data_dir)
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the expected layout, which positional parsing needs."""
    return check_headers(read_table(spark, data_dir, "csv_lines"), loans.HEADER_NAMES)


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether raw landing values conform to the target schema's types."""
    return quality.schema_conformance(inputs.landing(spark, data_dir), loans.SCHEMA)


def missing_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tokens that fail to cast, exposing missing-value markers the NA rule does not cover."""
    return quality.missing_token_audit(
        inputs.landing(spark, data_dir), loans.SCHEMA, "file_id"
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside each field's plausible range, such as age 0."""
    return quality.range_violations(
        inputs.read_applicants(spark, data_dir), loans.PLAUSIBLE_RANGES
    )


def implausible_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-payment counts that are impossible within a two-year period."""
    applicants_df = inputs.read_applicants(spark, data_dir)
    return quality.implausible_counts(
        applicants_df, loans.LATE_DAYS, loans.HORIZON_DAYS
    )


def daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each landed day's distribution drift (PSI) against the applicants table."""
    typed_df = cast_to_target(inputs.landing(spark, data_dir), loans.SCHEMA)
    daily_df = typed_df.withColumn("day_key", concat("yyyy", "mm", "dd"))
    baseline_df = inputs.read_applicants(spark, data_dir)
    return population_stability_index(
        daily_df, baseline_df, loans.DRIFT_FIELDS, ["day_key"]
    )
