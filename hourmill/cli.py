"""Load, reconcile, profile and clean hourly CSV deliveries of loan applicants."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hourmill import clock, loans
from hourmill.jobs import backlog, cleaning, exploration, hourly_load, scheduled_load
from hourmill.jobs.backups import BackupStore
from hourmill.jobs.compaction import MAX_FILE_ROWS, DailyTable
from hourmill.operators.reconcile import control_totals, reconcile_counts
from hourmill.operators.reshape import create_local_dataframe
from hourmill.plans.index import all_queries
from hourmill.session import build_session
from hourmill.sources.attempts import AttemptLog
from hourmill.sources.catalog import CatalogTable
from hourmill.sources.database import DatabaseSettings, DatabaseTable
from hourmill.sources.landing import LandingArea, LandingTable
from hourmill.sources.queue import HourQueue, LoadLock
from hourmill.sources.tables import HourlyTable, Target, write_table
from hourmill.streaming.loads import ingest_files
from hourmill.workspace import checkpoint

_MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Bad arguments or settings exit with 2."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is _backfill and options.first > options.last:
        parser.error("the first hour comes after the last hour")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hourmill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(options.spark_log_level)
    try:
        return options.command(spark, options) or 0
    except (ValueError, FileNotFoundError) as refusal:
        parser.error(str(refusal))


def _load_hour(spark: SparkSession, options: Namespace) -> None:
    """Append one hour's CSV files to a catalog or database table."""
    source = LandingTable(_open_landing_area(spark, options), options.landing_table)
    hourly_load.load_hour(
        source, _open_target_table(spark, options), options.hour, options.verify
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Replace a range of hours with what their folders hold now."""
    area = _open_landing_area(spark, options)
    target = _open_hourly_table(spark, options)
    report = hourly_load.backfill(area, target, options.first, options.last)
    for row in report.orderBy("hour_key").toLocalIterator():
        print(f"{row.hour_key}: {row.status}, {row.n_rows} rows")


def _enqueue(spark: SparkSession, options: Namespace) -> None:
    """Put an hour on the queue."""
    hour = create_local_dataframe(
        spark, [(options.hour or clock.previous_hour(),)], "hour_key string"
    )
    print(f"enqueued {HourQueue(spark, options.queue).add(hour)} new hour(s)")


def _load_next(spark: SparkSession, options: Namespace) -> None:
    """Load the oldest queued hour, unless another run is loading."""
    area = _open_landing_area(spark, options)

    def load(hour: str) -> int:
        if options.path:
            return backlog.reload_hours(
                area, [hour], _open_hourly_table(spark, options)
            )
        target = _open_target_table(spark, options)
        target.create()
        return hourly_load.append_hour(area.read([hour]), target, hour)

    queue = HourQueue(spark, options.queue)
    lock = LoadLock(spark, options.queue)
    attempts = AttemptLog(spark, f"{options.queue}/attempts")
    print(
        scheduled_load.load_oldest_hour(queue, lock, load, options.retry_wait, attempts)
    )


def _drain(spark: SparkSession, options: Namespace) -> None:
    """Load all queued hours at once, recording them in a ledger."""
    queue = HourQueue(spark, options.queue)
    lock = LoadLock(spark, options.queue)
    area = _open_landing_area(spark, options)
    target = _open_hourly_table(spark, options)
    ledger = backlog.open_ledger(spark, options.ledger)
    attempts = AttemptLog(spark, f"{options.queue}/attempts")
    loaded = scheduled_load.drain_queue(
        queue, lock, area, target, ledger, options.retry_wait, attempts
    )
    print(f"loaded {len(loaded)} hour(s)")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Load every new CSV file exactly once, however late it lands."""
    ingest_files(_open_landing_area(spark, options), options.output, options.interval)


def _reconcile(spark: SparkSession, options: Namespace) -> int:
    """Compare files and target by hour, or a keyless table in total; exit with 1 if rows differ."""
    source = loans.to_typed_rows(_open_landing_area(spark, options).read())
    status = 0
    if options.path:
        counts = reconcile_counts(
            source, _open_hourly_table(spark, options).read(), "hour_key"
        )
        differing = counts.filter("NOT matches").orderBy("hour_key")
        for _, hour, sent, stored, *_ in differing.toLocalIterator():
            print(f"{hour}: {sent} rows in files, {stored} in the target")
            status = 1
        return status
    target = loans.normalize_field_names(_open_target_table(spark, options).read())
    for name, measure, sent, stored, *_ in control_totals(
        source, target, loans.FIELDS
    ).collect():
        print(f"{name} {measure}: {sent} in files, {stored} in the target")
        status |= measure == "rows" and sent != stored
    return status


def _backup(spark: SparkSession, options: Namespace) -> None:
    """Back up the hours of a table that have changed since the last backup."""
    backups = BackupStore(spark, options.backups, loans.SCHEMA_WITH_LINEAGE)
    table = spark.read.schema(loans.SCHEMA_WITH_LINEAGE).parquet(options.path)
    print(f"took backup {backups.take(table)}")


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Write a table as it stood at one of its backups."""
    backups = BackupStore(spark, options.backups, loans.SCHEMA_WITH_LINEAGE)
    backups.restore(options.number, options.output)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a table that is stored by day."""
    table = DailyTable(spark, options.daily_path, loans.SCHEMA_WITH_LINEAGE)
    print(f"replaced {table.compact(options.max_file_rows)} file(s)")


def _explore(spark: SparkSession, options: Namespace) -> None:
    """Write the exploratory analysis of a typed table."""
    report = exploration.explore_applicants(_read_table(spark, options), options.output)
    _show(report.orderBy("field_name", "metric"))


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Write a typed table with its gaps filled and its outliers removed."""
    cleaning.clean_applicants(_read_table(spark, options), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of the feed's tables."""
    result = all_queries()[options.name](spark, options.data)
    _show(write_table(result, options.output) if options.output else result)


def _open_landing_area(spark: SparkSession, options: Namespace) -> LandingArea:
    area = LandingArea(spark, options.landing, loans.FIELDS)
    area.require_root()
    return area


def _open_hourly_table(spark: SparkSession, options: Namespace) -> HourlyTable:
    return HourlyTable(spark, options.path, loans.SCHEMA_WITH_LINEAGE)


def _open_target_table(spark: SparkSession, options: Namespace) -> Target:
    if options.daily_path:
        return DailyTable(spark, options.daily_path, loans.SCHEMA_WITH_LINEAGE)
    if options.table:
        return CatalogTable(
            spark, options.table, loans.SCHEMA, loans.SOURCE_NAME_BY_FIELD
        )
    settings = DatabaseSettings.from_session(spark, options.database_table)
    return DatabaseTable(spark, settings, loans.SCHEMA, loans.SOURCE_NAME_BY_FIELD)


def _read_table(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.path:
        return spark.read.parquet(options.path)
    rows = _open_target_table(spark, options).read()
    # An analysis scans its table several times, and a database should be asked only once.
    return checkpoint(rows) if options.database_table else rows


def _show(df: DataFrame) -> None:
    """Print the start of a result that is, or can be, stored whole. Spark says if there is more."""
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _hour(text: str) -> str:
    if not clock.is_valid_hour(text):
        raise ArgumentTypeError(f"{text!r} is not a real hour written YYYYMMDDHH")
    return text


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hourmill", description=__doc__)
    parser.add_argument(
        "--spark-log-level", choices=("ERROR", "WARN", "INFO"), default="ERROR"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    meanings = {
        "--landing": "root folder of the CSV files",
        "--landing-table": "catalog name of the table over the CSV files",
        "--queue": "folder of the queue, its lock and the log of attempts",
        "--backups": "folder of a table's backups",
        "--ledger": "folder of the record of loaded hours",
        "--data": "folder of the feed's tables",
        "--output": "folder to write to",
        "--path": "folder of a typed Parquet table, partitioned by hour",
        "--daily-path": "folder of a typed Parquet table that is stored by day",
        "--table": "name of a typed table in the catalog",
        "--database-table": "name of a typed table in the database at spark.hourmill.jdbc.url",
    }

    def add(
        command: Callable, *required: str, one_of: Sequence[str] = ()
    ) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in required:
            subparser.add_argument(option, required=True, help=meanings[option])
        if one_of:
            choice = subparser.add_mutually_exclusive_group(required=True)
            for option in one_of:
                choice.add_argument(option, help=meanings[option])
        return subparser

    named = ("--table", "--database-table", "--daily-path")
    load_hour = add(_load_hour, "--landing", "--landing-table", one_of=named)
    load_hour.add_argument("--hour", type=_hour, help="default: the current UTC hour")
    load_hour.add_argument(
        "--verify", action="store_true", help="check by how much the table grew"
    )
    backfill = add(_backfill, "--landing", "--path")
    backfill.add_argument("first", type=_hour)
    backfill.add_argument("last", type=_hour)
    enqueue = add(_enqueue, "--queue")
    enqueue.add_argument(
        "--hour", type=_hour, help="default: the UTC hour that just ended"
    )
    for loader in (
        add(_load_next, "--landing", "--queue", one_of=("--path", *named)),
        add(_drain, "--landing", "--queue", "--path", "--ledger"),
    ):
        wait = scheduled_load.RETRY_WAIT_SECONDS
        loader.add_argument(
            "--retry-wait", type=float, default=wait, help="seconds before a retry"
        )
    stream = add(_stream, "--landing", "--output")
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: stop when caught up"
    )
    add(_reconcile, "--landing", one_of=("--path", *named))
    add(_backup, "--path", "--backups")
    add(_restore, "--backups", "--output").add_argument("number", type=int)
    compact = add(_compact, "--daily-path")
    compact.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)
    add(_explore, "--output", one_of=("--path", *named))
    add(_clean, "--output", one_of=("--path", *named))
    query = add(_query, "--data")
    query.add_argument(
        "name", choices=list(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="also store the result as a new Parquet table here"
    )
    return parser
