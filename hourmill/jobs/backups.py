"""Incremental backups of a table with an ``hour_key`` column.

A backup stores the changed hours and a manifest listing every hour's row count, checksum and the
backup that holds its data. A backup is complete only once its commit marker (seal) is written,
which is the final step. Backup files are immutable.
"""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from hourmill.functions.numeric import row_hash
from hourmill.operators.conversion import project_target
from hourmill.operators.joins import join_lookup
from hourmill.sources import files
from hourmill.sources.tables import (
    HourlyTable,
    ParquetTable,
    write_and_count,
    write_partitioned,
    write_table,
)
from hourmill.workspace import checkpoint

_CONTENT_COLUMNS = ["hour_key", "n_rows", "checksum"]
_MANIFEST_SCHEMA = (
    "hour_key string, n_rows bigint, checksum decimal(38,0), stored_in int"
)

# Each write task sorts its rows by hour, in a row format that uses eight bytes per field.
_MAX_TASK_BYTES = 32 * 1024**2
_FIELD_BYTES = 8

# Weights of this size keep the digest from overflowing, even at five trillion rows.
_WEIGHT_BITS = 20


class CorruptBackupError(RuntimeError):
    """Raised when a backup's data does not match its manifest."""


class BackupStore:
    """Manages the numbered backups of one table in a dedicated directory."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def complete(self) -> list[int]:
        """Return the numbers of the committed backups that can be restored."""
        return self._numbers(f"{self.path}/seals/backup=*[0-9]")

    def manifest(self, number: int) -> DataFrame:
        """Read a backup's manifest, which lists every hour in the table at backup time."""
        return ParquetTable(
            self.spark, f"{self.path}/manifests/{number}", _MANIFEST_SCHEMA
        ).read()

    def take(self, table: DataFrame) -> int:
        """Back up hours added or changed since the last backup; return the new backup number."""
        table = project_target(table, self.schema)
        # Never reuse an interrupted backup's number, so its partial output can't mix with another.
        number = max(self._numbers(f"{self.path}/rows/stored_in=*"), default=0) + 1
        if previous_backups := self.complete():
            manifest_df = self._store_changes(
                table, self.manifest(previous_backups[-1]), number
            )
        else:
            backup_df = write_table(table, self._rows(number))
            manifest_df = self._contents(backup_df).withColumn("stored_in", lit(number))
        n_hours = write_and_count(
            manifest_df,
            lambda writer: writer.parquet(f"{self.path}/manifests/{number}"),
        )
        files.write_text(self.spark, self._seal(number), str(n_hours))
        return number

    def restore(self, number: int, path: str) -> DataFrame:
        """Restore a backup to a new path, partitioned by hour, adding a ``stored_in`` column.

        Rows are verified as they are written to a sibling staging directory. The output is
        published only if every hour's row count and checksum match the manifest.
        """
        if number not in self.complete():
            raise ValueError(f"there is no complete backup {number}")
        manifest_df = self.manifest(number)
        n_expected_hours = int(files.read_text(self.spark, self._seal(number)))
        required_backups, n_hours, n_rows, expected_digest = manifest_df.agg(
            collect_set("stored_in"),
            count("hour_key"),
            F.sum("n_rows"),
            _manifest_digest(),
        ).first()
        schema = StructType(list(self.schema)).add("stored_in", "integer")
        backup_df = ParquetTable(self.spark, f"{self.path}/rows", schema).read()
        backup_df = backup_df.filter(col("stored_in").isin(required_backups))
        with files.draft_folder(self.spark, path) as staging_dir:
            repartitioned_df = _repartition_by_hour_size(
                backup_df, manifest_df, n_hours, n_rows
            )
            metric_exprs = [self._digest_of_rows()]
            metrics = write_partitioned(
                repartitioned_df,
                staging_dir,
                ["hour_key"],
                metric_exprs,
                rebalance=False,
            )
            if n_hours != n_expected_hours or metrics.get("digest") != expected_digest:
                restored_df = HourlyTable(self.spark, staging_dir, schema).read()
                self._require_intact(number, restored_df, n_expected_hours)
        return HourlyTable(self.spark, path, schema).read()

    def _store_changes(
        self, table: DataFrame, last: DataFrame, number: int
    ) -> DataFrame:
        """Write the hours that differ from the ``last`` manifest and return the new manifest."""
        hours_df = checkpoint(
            self._contents(table).join(last, _CONTENT_COLUMNS, "left")
        )
        unchanged_df = hours_df.filter("stored_in is not null")
        changed_df = hours_df.filter("stored_in is null")
        min_hour, max_hour, expected_digest = changed_df.agg(
            F.min("hour_key"), F.max("hour_key"), _manifest_digest()
        ).first()
        # Unlike the join, a range filter enables partition pruning and row group skipping.
        pruned_df = table.filter(
            col("hour_key").between(min_hour, max_hour) | isnull("hour_key")
        )
        incremental_df = join_lookup(
            pruned_df, unchanged_df.select("hour_key"), ["hour_key"], "left_anti"
        )
        observation = Observation()
        backup_df = write_table(
            incremental_df.observe(observation, self._digest_of_rows()),
            self._rows(number),
        )
        if observation.get.get("digest") != expected_digest:
            # The table changed after the comparison; the manifest must reflect what was written.
            changed_df = self._contents(backup_df)
        return unchanged_df.unionByName(changed_df.withColumn("stored_in", lit(number)))

    def _require_intact(self, number: int, df: DataFrame, n_hours: int) -> None:
        """Validate each hour's row count and checksum against a backup's manifest."""
        n_matching = (
            self.manifest(number)
            .join(self._contents(df), _CONTENT_COLUMNS, "left_semi")
            .count()
        )
        if n_matching != n_hours:
            raise CorruptBackupError(
                f"backup {number} has {n_matching} of its {n_hours} hours intact"
            )

    def _contents(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("hour_key")
            .agg(count("*"), F.sum(self._checksum()))
            .toDF(*_CONTENT_COLUMNS)
        )

    def _digest_of_rows(self) -> Column:
        return _digest(lit(1), self._checksum())

    def _checksum(self) -> Column:
        return row_hash(self.schema.names).cast("decimal(38,0)")

    def _rows(self, number: int) -> str:
        return f"{self.path}/rows/stored_in={number}"

    def _seal(self, number: int) -> str:
        return f"{self.path}/seals/backup={number}"

    def _numbers(self, pattern: str) -> list[int]:
        paths = files.glob_paths(self.spark, pattern)
        return sorted(int(path.rpartition("=")[2]) for path in paths)


def _digest(n_rows: Column, checksum: Column) -> Column:
    """Aggregate counts and checksums into a digest that is equal for rows and their hourly totals.

    Each hour is weighted by the hash of its key, so errors in different hours don't cancel out.
    """
    weight = shiftrightunsigned(xxhash64("hour_key"), 64 - _WEIGHT_BITS) + 1
    # Coalesce because an observed sum evaluates a nullable decimal three times, rehashing the row.
    weighted_checksum = coalesce(weight * checksum, lit(0))
    return (F.sum(weight * n_rows) + F.sum(weighted_checksum)).alias("digest")


def _manifest_digest() -> Column:
    return _digest(col("n_rows"), col("checksum"))


def _repartition_by_hour_size(
    backup_df: DataFrame, manifest_df: DataFrame, n_hours: int, n_rows: int | None
) -> DataFrame:
    """Select the rows in a manifest, using one partition per small hour and several per large one.

    Spark's built-in rebalancing uses compressed sizes and never splits one map task's output for
    an hour. The manifest provides exact row counts per hour.
    """
    join_keys = ["hour_key", "stored_in"]
    max_rows = _MAX_TASK_BYTES / _FIELD_BYTES / len(backup_df.columns)
    n_cores = backup_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil((n_rows or 1) / max_rows), min(n_hours, n_cores))
    n_splits = greatest(ceil(col("n_rows") / max_rows), lit(1))
    splits_df = manifest_df.select(*join_keys, n_splits.alias("_n_pieces"))
    # Salt by scan position, which is stable across task retries and distinguishes duplicate rows.
    indexed_df = backup_df.withColumn("_place", monotonically_increasing_id())
    partition_id = pmod(
        F.hash("hour_key") + pmod(xxhash64("_place"), col("_n_pieces")), n_partitions
    )
    repartitioned_df = join_lookup(indexed_df, splits_df, join_keys).repartitionById(
        n_partitions, partition_id.cast("int")
    )
    return repartitioned_df.drop("_place", "_n_pieces")
