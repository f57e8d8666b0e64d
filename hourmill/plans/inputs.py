"""Shared readers for the loan feed's tables."""

from pyspark.sql import DataFrame, SparkSession

from hourmill import loans
from hourmill.sources.landing import LandingArea
from hourmill.sources.line_archive import restore_files
from hourmill.sources.tables import read_table

# The default hour for single-hour queries, and the hour after it.
DEFAULT_HOUR = "2023010109"
FOLLOWING_HOUR = "2023010110"


def read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed target table populated by previous loads."""
    return read_table(spark, data_dir, "loan_applicants")


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw landing table."""
    return read_table(spark, data_dir, "loan_landing")


def read_landing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing rows as strings, with their ``hour_key``."""
    return loans.to_text_rows(landing(spark, data_dir))


def read_landing_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing rows cast to the target schema, with their ``hour_key``."""
    return loans.to_typed_rows(landing(spark, data_dir))


def restore_landing_area(spark: SparkSession, data_dir: str, root: str) -> LandingArea:
    """Restore CSV files from the line archive to hourly partition directories under ``root``."""
    landing_area = LandingArea(spark, root, loans.FIELDS)
    restore_files(read_table(spark, data_dir, "csv_lines"), landing_area)
    return landing_area
