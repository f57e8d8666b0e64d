"""JDBC access to a relational table that has no primary key."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    java_method,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from hourmill.functions.numeric import column
from hourmill.operators.conversion import (
    nonfinite_to_null,
    project_target,
    resolve_column_names,
)
from hourmill.operators.reshape import empty_table
from hourmill.sources import files
from hourmill.sources.catalog import checked_name
from hourmill.workspace import (
    checkpoint_with_metrics,
    new_scratch_path,
    runs_in_one_process,
    unique_name,
)

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.hourmill.jdbc"

_JDBC_BATCH_SIZE = 10_000
_ROW_ID = "staged_row_id"
_COPY_ID = "staged_copy_id"


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection settings for a table. ``connections`` limits read and write concurrency."""

    url: str
    table: str
    driver: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        missing = [
            name for name in ("url", "table", "driver") if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"missing database settings: {', '.join(missing)}")
        if self.connections < 1:
            raise ValueError("at least one database connection is needed")
        checked_name(self.table)

    @classmethod
    def from_session(cls, spark: SparkSession, table: str) -> "DatabaseSettings":
        """Read ``spark.hourmill.jdbc.url``, ``.driver``, ``.user`` and so on."""
        option_names = ("url", "driver", "user", "password")
        options = {
            name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
            for name in option_names
        }
        connections = spark.conf.get(
            f"{SETTINGS_PREFIX}.connections", str(cls.connections)
        )
        return cls(table=table, connections=int(connections), **options)

    @classmethod
    def embedded(cls, spark: SparkSession, table: str) -> "DatabaseSettings":
        """Build settings for a new embedded Derby database, accessible only to the driver JVM."""
        if not runs_in_one_process(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}.url to a database that all executors reach"
            )
        file_system, hadoop_path = files.locate(
            spark, new_scratch_path(spark, "database")
        )
        file_system.mkdirs(hadoop_path)
        db_dir = hadoop_path.toUri().getPath()
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/log.txt"
        )
        url = f"jdbc:derby:{db_dir}/data;create=true"
        # Derby writers contend for the same page, so more connections only reduce throughput.
        return cls(
            url, table, "org.apache.derby.iapi.jdbc.AutoloadedDriver", connections=2
        )

    def credentials(self) -> dict[str, str]:
        """Return the user and password options, omitting unset values."""
        options = {"user": self.user, "password": self.password}
        return {name: value for name, value in options.items() if value is not None}


class DatabaseTable:
    """A typed JDBC table with no primary key, supporting atomic appends and parallel reads.

    ``aliases`` supplies alternative column names that an existing table may use.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: DatabaseSettings,
        schema: StructType,
        aliases: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.schema = schema
        self.aliases = aliases or {}

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._write(empty_table(self.spark, self.schema), self.settings.table, "ignore")

    def append(self, df: DataFrame) -> int:
        """Append ``df``, projected to the table schema, and return the number of rows written.

        If an executor is lost after a task commits, the retry inserts duplicates, and a failed job
        leaves a partial write. Neither can be cleaned up without a primary key. Tasks therefore
        write rows with IDs to a staging table, and a single statement deduplicates and inserts
        them. NaN and infinite values, which databases reject, become null.
        """
        df = nonfinite_to_null(project_target(df, self.schema))
        df, metrics = checkpoint_with_metrics(
            df.withColumn(_ROW_ID, monotonically_increasing_id())
        )
        if metrics["n_rows"] == 0:
            return 0
        # Unlike Spark's built-in random functions, Math.random differs across task attempts.
        copy_id = xxhash64(java_method(lit("java.lang.Math"), lit("random")))
        df = df.withColumn(_COPY_ID, copy_id)
        with self._staging_table(df.schema) as staging_table:
            self._write(df, staging_table, "append")
            self._publish(staging_table, metrics["n_rows"])
        return metrics["n_rows"]

    def read(self, ranges_of: str | None = None) -> DataFrame:
        """Read the table over parallel connections, keeping the database's column names.

        By default, rows are evenly hash-partitioned on the integer columns, but each connection
        does a full table scan. Set ``ranges_of`` to a uniformly distributed, indexed integer
        column to use range partitioning instead.
        """
        options = {**self._options(), "fetchsize": str(_JDBC_BATCH_SIZE)}
        column_mapping = self._stored_names()
        predicates = (
            self._range_shares(column_mapping[ranges_of])
            if ranges_of
            else self._reader_shares()
        )
        df = self.spark.read.jdbc(
            self.settings.url,
            self.settings.table,
            predicates=predicates or None,
            properties=options,
        )
        return df.select(
            *(column(column_mapping[c.name]).cast(c.dataType) for c in self.schema)
        )

    def _stored_names(self) -> dict[str, str]:
        # This read also makes Spark load the JDBC classes required for a direct connection.
        reader = self.spark.read.options(**self._options())
        columns = reader.jdbc(self.settings.url, self.settings.table).columns
        return resolve_column_names(columns, self.schema.names, self.aliases)

    def _range_shares(self, name: str) -> list[str]:
        """Build equal-width range predicates, unbounded at both ends. The first includes nulls."""
        with self._connection() as connection:
            [key] = _quote_identifiers(connection, [name])
            query = f"SELECT MIN({key}), MAX({key}) FROM {self.settings.table}"
            bounds = connection.createStatement().executeQuery(query)
            bounds.next()
            low = bounds.getLong(1)
            high = bounds.getLong(2)
            n_partitions = self.settings.connections
        if not (
            split_points := sorted(
                {
                    low + (high - low + 1) * i // n_partitions
                    for i in range(1, n_partitions)
                }
            )
        ):
            return []
        inner_predicates = [
            f"{key} >= {start} AND {key} < {end}"
            for start, end in pairwise(split_points)
        ]
        return [
            f"({key} < {split_points[0]} OR {key} IS NULL)",
            *inner_predicates,
            f"{key} >= {split_points[-1]}",
        ]

    def _reader_shares(self) -> list[str]:
        """Build hash predicates that assign each row to exactly one partition.

        Range partitioning on one column would skew a bulk file or a frequent value to one reader.
        """
        column_mapping = self._stored_names()
        integer_columns = [
            column_mapping[c.name]
            for c in self.schema
            if isinstance(c.dataType, IntegralType)
        ]
        n_partitions = self.settings.connections
        if not integer_columns or n_partitions == 1:
            return []
        with self._connection() as connection:
            hash_expr = " + ".join(
                f"MOD(COALESCE({c}, 0), {n_partitions})"
                for c in _quote_identifiers(connection, integer_columns)
            )
        return [
            f"MOD(ABS({hash_expr}), {n_partitions}) = {i}" for i in range(n_partitions)
        ]

    @contextmanager
    def _staging_table(self, schema: StructType) -> Iterator[str]:
        name = unique_name(self.settings.table)
        self._write(empty_table(self.spark, schema), name, "errorifexists")
        try:
            yield name
        finally:
            # Raising here would make the caller retry and duplicate already committed rows.
            try:
                self._drop(name)
            except Py4JError:
                log.exception(
                    "the staging table %s is left over and can be dropped", name
                )

    def _drop(self, staging_table: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(f"DROP TABLE {staging_table}")

    def _publish(self, staging_table: str, n_rows: int) -> None:
        """Insert the deduplicated staging rows into the target table in one transaction."""
        with self._connection() as connection:
            source_columns = ", ".join(
                _quote_identifiers(connection, self.schema.names)
            )
            target_columns = ", ".join(
                _quote_identifiers(connection, self._stored_names().values())
            )
            insert_sql = f"INSERT INTO {self.settings.table} ({target_columns}) SELECT {source_columns} FROM {staging_table}"
            statement = connection.createStatement()
            count_result = statement.executeQuery(
                f"SELECT COUNT(*) FROM {staging_table}"
            )
            count_result.next()
            if count_result.getLong(1) != n_rows:
                row_id, copy_id = _quote_identifiers(connection, [_ROW_ID, _COPY_ID])
                insert_sql += (
                    f" JOIN (SELECT {row_id} AS kept_row, MIN({copy_id}) AS kept_copy FROM {staging_table}"
                    f" GROUP BY {row_id}) kept ON {row_id} = kept_row AND {copy_id} = kept_copy"
                )
            statement.execute(insert_sql)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        write_options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": self.settings.connections,
        }
        df.write.options(**write_options).jdbc(
            self.settings.url, table, mode, self._options()
        )

    def _options(self) -> dict[str, str]:
        return {"driver": self.settings.driver, **self.settings.credentials()}

    def _connection(self) -> closing:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.settings.credentials().items():
            properties.setProperty(name, value)
        return closing(
            jvm.java.sql.DriverManager.getConnection(self.settings.url, properties)
        )


def _quote_identifiers(connection: JavaObject, names: Iterable[str]) -> list[str]:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return [quote + name.replace(quote, 2 * quote) + quote for name in names]
