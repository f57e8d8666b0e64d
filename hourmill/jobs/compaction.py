"""Compact the small files produced by hourly appends into a few large files per day.

Each day's files belong to a numbered generation. Compaction writes a new generation, validates it,
and only then commits it as current, so an interrupted run has no effect on readers. Old
generations are retained until an operator deletes them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    lit,
    map_from_arrays,
    substring,
)
from pyspark.sql.types import StructType

from hourmill.operators.conversion import project_target
from hourmill.operators.joins import join_lookup
from hourmill.operators.reconcile import require_equal_counts
from hourmill.sources import files
from hourmill.sources.tables import ParquetTable, write_partitioned
from hourmill.workspace import checkpoint, checkpoint_with_metrics

MAX_FILE_ROWS = 1_000_000

_FOLDERS_SCHEMA = "day_key string, generation int, part string"
_DAY_KEY_LENGTH = len("YYYYMMDD")


class DailyTable:
    """A table with an ``hour_key`` column, partitioned by day. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self._folders = StructType.fromDDL(_FOLDERS_SCHEMA)
        self._rows = f"{path.rstrip('/')}/rows"
        self._listed = ParquetTable(
            spark, f"{path}/generations", "day_key string, generation int"
        )

    def create(self) -> None:
        """Create the table if it does not exist."""
        files.make_folder(self.spark, self._rows)

    def append(self, df: DataFrame) -> int:
        """Append rows, with separate files for each hour, and return the number of rows written."""
        with_day_key = project_target(df, self.schema).withColumn("day_key", _day_key())
        output_df = with_day_key.withColumns(
            {"generation": self._generation(), "part": col("hour_key")}
        )
        return write_partitioned(
            output_df, self._rows, self._folders.names, mode="append"
        )["n_rows"]

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return project_target(self._scan(self._generation()), self.schema)

    def read_hour(self, hour: str) -> DataFrame:
        """Read the rows for one hour, scanning only that day's partition."""
        day_df = self._scan(self._generation()).filter(
            col("day_key") == hour[:_DAY_KEY_LENGTH]
        )
        return project_target(day_df.filter(col("hour_key") == hour), self.schema)

    def data_files(self) -> DataFrame:
        """Return ``day_key``, ``file`` and ``n_rows`` for each current data file."""
        by_file = self._scan(self._generation()).groupBy(
            _day_key(), col("_metadata.file_path")
        )
        return checkpoint(by_file.count().toDF("day_key", "file", "n_rows"))

    def compact(self, max_file_rows: int = MAX_FILE_ROWS) -> int:
        """Rewrite days with too many or oversized files and return the number of files replaced.

        Row numbers are derived from per-file row counts, so a large day is split across many tasks.
        """
        day_window = Window.partitionBy("day_key")
        n_rows = col("n_rows")
        min_files = ceil(F.sum(n_rows).over(day_window) / max_file_rows)
        needs_compaction = (count("*").over(day_window) > min_files) | (
            F.max(n_rows).over(day_window) > max_file_rows
        )
        row_offset = F.sum(n_rows).over(day_window.orderBy("file")) - n_rows
        file_stats = self.data_files().withColumns(
            {"untidy": needs_compaction, "before": row_offset}
        )
        old_files, metrics = checkpoint_with_metrics(
            file_stats.filter("untidy"), days=collect_set("day_key")
        )
        if not metrics["n_rows"]:
            return 0

        source_df = self._scan(self._generation()).filter(
            _folder_day_key().isin(metrics["days"])
        )
        source_df = source_df.select(
            "*", col("_metadata.file_path").alias("file"), "_metadata.row_index"
        )
        part = floor((col("before") + col("row_index")) / max_file_rows).cast("string")
        generation = lit(self._unused_generation())
        (
            join_lookup(source_df, old_files.select("file", "before"), ["file"])
            .withColumns({"generation": generation, "part": part})
            .select(*self.schema.names, *self._folders.names)
            .repartition("day_key", "part")
            .sortWithinPartitions(*self._folders.names, "hour_key")
            .write.parquet(self._rows, "append", self._folders.names)
        )
        require_equal_counts(source_df, self._scan(generation), "hour_key")
        self._listed.append(
            old_files.select("day_key", generation.alias("generation")).distinct()
        )
        return metrics["n_rows"]

    def _scan(self, generation: Column) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema, *self._folders]))
        return reader.parquet(self._rows).filter(col("generation") == generation)

    def _generation(self) -> Column:
        """Return each day's current generation, built from literals to allow partition pruning."""
        current = self._listed.read().groupBy("day_key").max("generation").collect()
        if not current:
            return lit(0)
        generation_by_day = map_from_arrays(
            *(lit(list(column)) for column in zip(*current))
        )
        return coalesce(generation_by_day[_folder_day_key()], lit(0))

    def _unused_generation(self) -> int:
        folders = files.glob_paths(self.spark, f"{self._rows}/day_key=*/generation=*")
        return max(int(folder.rpartition("=")[2]) for folder in folders) + 1


def compact_days(table: DailyTable, max_file_rows: int = MAX_FILE_ROWS) -> DataFrame:
    """Compact a table and return ``files_before`` and ``files_after`` for each ``day_key``."""
    before = table.data_files().groupBy("day_key").agg(count("*").alias("files_before"))
    table.compact(max_file_rows)
    after = table.data_files().groupBy("day_key").agg(count("*").alias("files_after"))
    return before.join(after, "day_key")


def _day_key() -> Column:
    return substring("hour_key", 1, _DAY_KEY_LENGTH)


def _folder_day_key() -> Column:
    # Spark reads an empty-string partition value back as null.
    return coalesce("day_key", lit(""))
