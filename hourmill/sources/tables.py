"""Readers and writers for path-based Parquet tables."""

from collections.abc import Callable, Collection, Sequence
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hourmill.clock import parse_hour
from hourmill.operators.conversion import project_target
from hourmill.operators.reshape import empty_table
from hourmill.session import with_cloned_session, get_unset_settings
from hourmill.sources import files

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
MAX_BATCH_BYTES = 256 * 1024**3

# Opening a file costs more than writing a few rows, so even a small write should use all cores.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}

# Concurrent writers let a task write a few partitions without buffering and sorting its rows first.
FEW_PARTITIONS_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class Target(Protocol):
    """A typed target table that load jobs append to."""

    schema: StructType

    def create(self) -> None:
        """Create the table if it does not exist."""

    def append(self, df: DataFrame) -> int:
        """Append ``df``, projected to the table schema, and return the number of rows written."""

    def read(self) -> DataFrame:
        """Read all rows of the table."""


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` as a stream of existing and newly arriving files."""
    reader = file_stream_reader(spark, read_table(spark, base_dir, name).schema)
    # Spark can only stream a single file through a glob pattern, hence the braces.
    return reader.parquet(f"{base_dir}/{{{name}.parquet}}")


def file_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a file stream reader that limits the batch size and accepts files of any age."""
    # By default, Spark skips files with a timestamp over a week older than the newest file's.
    options = {"maxBytesPerTrigger": MAX_BATCH_BYTES, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    measures: Sequence[Column] = (),
    rebalance: bool = True,
    **options: str | bool,
) -> dict[str, Any]:
    """Write ``df`` partitioned by ``partition_cols``; return ``n_rows`` and other observed metrics.

    Rebalancing writes a small partition as one file and splits a large one across as many tasks as
    needed. Disabling it avoids the shuffle and sort, which is better when there are few partitions.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_cols)
    settings = MANY_PARTITIONS_SETTINGS if rebalance else FEW_PARTITIONS_SETTINGS
    df = with_cloned_session(df, get_unset_settings(df.sparkSession, settings))
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("n_rows"), *measures)
    observed_df.write.partitionBy(*partition_cols).save(
        path, **{"format": "parquet", **options}
    )
    return observation.get


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Run ``write_fn`` and return the number of rows written, without a second scan."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("n_rows")).write)
    return observation.get["n_rows"]


class ParquetTable:
    """An append-only Parquet table with an explicit schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        if not path:
            raise ValueError("a table needs a path")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return project_target(
            self.spark.read.schema(self.schema).parquet(self.path), self.schema
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df``, projected to the table schema, and return the number of rows written."""
        df = project_target(df, self.schema)
        return write_and_count(df, lambda writer: writer.parquet(self.path, "append"))


class HourlyTable(ParquetTable):
    """A table partitioned by ``hour_key`` that supports overwriting individual partitions."""

    def read(self) -> DataFrame:
        """Return the current rows of all partitions."""
        # Spark reads an empty-string partition value back as null.
        return super().read().fillna("", "hour_key")

    def read_hours(self, hours: Sequence[str]) -> DataFrame:
        """Read the given hours, which must be valid, without listing or opening other hours' files."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return project_target(reader.parquet(*self._partitions(hours)), self.schema)

    def append(self, df: DataFrame) -> int:
        """Append rows to their hourly partitions, and return the number of rows written."""
        df = project_target(df, self.schema)
        return write_partitioned(df, self.path, ["hour_key"], mode="append")["n_rows"]

    def replace_hours(self, df: DataFrame, hours: Sequence[str]) -> int:
        """Overwrite the given hours with the matching rows of ``df``, and return the row count.

        Other partitions are unchanged. The operation is idempotent, even when retried after a crash.
        """
        for hour in hours:
            parse_hour(hour)
        df = project_target(df, self.schema).filter(col("hour_key").isin(list(hours)))
        metrics = write_partitioned(
            df,
            self.path,
            ["hour_key"],
            measures=[collect_set("hour_key").alias("hours")],
            rebalance=len(hours) > 1,
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
        for partition_path in self._partitions(set(hours) - set(metrics["hours"])):
            empty_df = empty_table(self.spark, self.schema).drop("hour_key")
            empty_df.write.parquet(partition_path, "overwrite")
        return metrics["n_rows"]

    def _partitions(self, hours: Collection[str]) -> list[str]:
        """Return the paths of the existing partitions for the given hours."""
        if not hours:
            return []
        return files.glob_paths(
            self.spark, f"{self.path}/hour_key={{{','.join(hours)}}}"
        )
