"""Ingestion of landed files into typed tables and databases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hourmill import loans
from hourmill.functions.hours import hour_key_from_path
from hourmill.jobs import checked_load, hourly_load
from hourmill.jobs.hour_folders import partition_by_hour
from hourmill.operators import conversion
from hourmill.operators.selection import select_hours
from hourmill.plans import inputs
from hourmill.sources.catalog import CatalogTable, create_database
from hourmill.sources.database import SETTINGS_PREFIX, DatabaseSettings, DatabaseTable
from hourmill.sources.headers import parse_by_header
from hourmill.sources.landing import LandingTable
from hourmill.sources.tables import HourlyTable, read_table, write_table
from hourmill.workspace import new_scratch_path, unique_name


def ingest_hour(
    spark: SparkSession, data_dir: str, hour: str = inputs.DEFAULT_HOUR
) -> DataFrame:
    """Load one hourly partition of CSV files into a new typed table."""
    database, source = _prepare_landing_table(spark, data_dir, "ingest_hour")
    target = CatalogTable(spark, f"{database}.applicants", loans.SCHEMA)
    hourly_load.load_hour(source, target, hour)
    return target.read()


def ingest_hour_to_database(
    spark: SparkSession,
    data_dir: str,
    hours: Sequence[str] = (inputs.DEFAULT_HOUR, inputs.FOLLOWING_HOUR),
) -> DataFrame:
    """Append the given hours sequentially to a new database table with no primary key."""
    landing_df = inputs.landing(spark, data_dir)
    target = _new_database_table(spark, loans.SCHEMA)
    for hour in hours:
        hourly_load.append_hour(landing_df, target, hour)
    return target.read()


def read_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applicants to a new database table and read it back over parallel connections."""
    table = _new_database_table(spark, loans.SCHEMA_WITH_LINEAGE)
    table.append(inputs.read_applicants(spark, data_dir))
    return table.read()


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed CSV files as strings by column position, flagging malformed lines."""
    landing_area = inputs.restore_landing_area(
        spark, data_dir, new_scratch_path(spark, "read_landing_csv")
    )
    return loans.to_text_rows(landing_area.read_marked(), "malformed")


def read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and cast all landed CSV files by header, handling reordered and headerless files."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    hourly_lines_df = lines_df.withColumn(
        "hour_key", hour_key_from_path(col("file_path"))
    ).dropna()
    parsed_df = parse_by_header(hourly_lines_df, loans.FIELDS, loans.HEADER_NAMES)
    typed_df = conversion.cast_to_target(
        parsed_df.filter("NOT repeated_header"), loans.SCHEMA
    )
    return typed_df.select("file_id", "line_no", "hour_key", *loans.FIELDS, "layout")


def register_hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the landing table, register all hourly partitions and count the rows in each."""
    _, table = _prepare_landing_table(spark, data_dir, "register_hour_partitions")
    table.create()
    table.register_all()
    return table.partition_counts()


def backfill_hours(
    spark: SparkSession,
    data_dir: str,
    first: str = "2022123118",
    last: str = "2023010111",
) -> DataFrame:
    """Backfill a range of hours from their CSV files in one job."""
    output_dir = new_scratch_path(spark, "backfill_hours")
    landing_area = inputs.restore_landing_area(spark, data_dir, f"{output_dir}/landing")
    target = HourlyTable(spark, f"{output_dir}/target", loans.SCHEMA_WITH_LINEAGE)
    write_table(
        hourly_load.backfill(landing_area, target, first, last),
        f"{output_dir}/rows_per_hour",
    )
    return target.read().drop(*loans.ROW_KEY)


def read_hour(
    spark: SparkSession, data_dir: str, hour: str = inputs.DEFAULT_HOUR
) -> DataFrame:
    """Read one hour's raw landing rows, pruning other hours from the scan."""
    return loans.to_text_rows(select_hours(inputs.landing(spark, data_dir), [hour]))


def drop_columns(
    spark: SparkSession,
    data_dir: str,
    setting: str = "row_no, yyyy,MM,dd,hh,branch_code",
) -> DataFrame:
    """Drop the landing columns listed in the comma-separated ``setting``."""
    return conversion.drop_columns(inputs.landing(spark, data_dir), setting)


def na_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace landing values that contain the source's NA marker with null."""
    return conversion.na_to_null(
        inputs.read_landing_text(spark, data_dir), loans.FIELDS
    )


def project_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select target fields as strings, with NA as null, for a database that casts implicitly."""
    return conversion.project_target(na_to_null(spark, data_dir), loans.SCHEMA)


def cast_to_target(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the landing rows to the target schema and count the cast failures in each row.

    With ``strict``, the query fails on the first uncastable value instead.
    """
    typed_df = conversion.cast_preserving_raw_text(
        inputs.read_landing_text(spark, data_dir), loans.SCHEMA, strict
    )
    n_uncastable = conversion.count_uncastable(loans.FIELDS)
    return typed_df.select(
        *loans.SCHEMA_WITH_LINEAGE.names, n_uncastable.alias("n_uncastable")
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines with their source location and rejection reason."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    return checked_load.quarantine_malformed_lines(
        lines_df, new_scratch_path(spark, "malformed_lines")
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file in full, or reject it if any value does not fit its target type."""
    landing_df = inputs.landing(spark, data_dir)
    return checked_load.load_valid_files(
        landing_df, new_scratch_path(spark, "strict_file_load")
    )


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows that pass validation and quarantine the rest with their rejection reasons."""
    landing_df = inputs.landing(spark, data_dir)
    return checked_load.load_valid_rows(
        landing_df, new_scratch_path(spark, "validated_load")
    )


def partition_events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write timestamped events to hourly partitions and count the rows in each."""
    events_df = read_table(spark, data_dir, "events")
    return partition_by_hour(events_df, "ts", new_scratch_path(spark, "events_by_hour"))


def _prepare_landing_table(
    spark: SparkSession, data_dir: str, purpose: str
) -> tuple[str, LandingTable]:
    """Create a catalog database and restore the landed CSV files.

    Return the database name and a landing table over those files, not yet registered in the catalog.
    """
    output_dir = new_scratch_path(spark, purpose)
    database = unique_name(purpose)
    create_database(spark, database, f"{output_dir}/warehouse")
    landing_area = inputs.restore_landing_area(spark, data_dir, f"{output_dir}/landing")
    return database, LandingTable(landing_area, f"{database}.landing")


def _new_database_table(spark: SparkSession, schema: StructType) -> DatabaseTable:
    """Create a table in the session's configured database, falling back to an embedded one."""
    table_name = unique_name("applicants")
    if spark.conf.get(f"{SETTINGS_PREFIX}.url", None):
        settings = DatabaseSettings.from_session(spark, table_name)
    else:
        settings = DatabaseSettings.embedded(spark, table_name)
    table = DatabaseTable(spark, settings, schema)
    table.create()
    return table
