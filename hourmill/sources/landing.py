"""Readers for the landing area: CSV files in ``yyyy=YYYY/mm=MM/dd=DD/hh=HH/`` partitions.

Lines end with LF or CRLF. Line 1 and blank lines are always skipped. The remaining lines are parsed
by position: the source row number, then the fields. All readers return *landing rows*:
``file_id``, ``row_no``, the fields as strings, ``yyyy``, ``mm``, ``dd`` and ``hh``.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    split,
    split_part,
    str_to_map,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourmill.clock import HOUR_PARTS, hour_folder, hour_parts, is_valid_hour
from hourmill.functions import hours as hour_columns
from hourmill.functions.casting import parse_row_number
from hourmill.functions.csv_text import is_blank, split_csv_line
from hourmill.operators.reshape import empty_table
from hourmill.operators.selection import select_hours
from hourmill.sources import files
from hourmill.sources.catalog import checked_name, create_database_of
from hourmill.sources.tables import file_stream_reader

# Files restored from an archive are named <prefix><file_id>_<part number>.csv.
ARCHIVED_PREFIX = "archived_"

# Files up to this size are read with wholetext; larger ones line by line in parallel splits.
WHOLE_FILE_BYTES = 8 * 1024**2

_LINES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("line", *HOUR_PARTS)]
)
_BODY_LINES_SCHEMA = StructType([StructField("file_id", LongType()), *_LINES_SCHEMA])
_HOUR_PARTITION_GLOB = "/".join(f"{name}={'[0-9]' * len(name)}" for name in HOUR_PARTS)
_CSV_GLOB = "*.[cC][sS][vV]"
_PARTITIONS_PER_STATEMENT = 500


class LandingArea:
    """Reads ``.csv`` files from valid hourly partitions, ignoring everything else under the root.

    ``file_id`` is a hash of the file path or, for a restored file, the ID in its name.
    """

    def __init__(self, spark: SparkSession, root: str, fields: Sequence[str]) -> None:
        if not root:
            raise ValueError("a landing area needs a root folder")
        self.spark = spark
        # The catalog would resolve a relative root against the table's database location.
        self.root = files.qualify_path(spark, root)
        self.fields = tuple(fields)
        self._options = {
            "lineSep": "\n",
            "basePath": self.root,
            "pathGlobFilter": _CSV_GLOB,
        }

    def require_root(self) -> None:
        """Raise if the root is missing, so that a mistyped path is not treated as empty data."""
        if not files.exists(self.spark, self.root):
            raise FileNotFoundError(f"the landing root {self.root} does not exist")

    def hours(self) -> list[str]:
        """List the valid hours that have a partition directory, oldest first."""
        partition_paths = files.glob_paths(
            self.spark, f"{self.root}/{_HOUR_PARTITION_GLOB}"
        )
        partition_specs = (
            path.split("/")[-len(HOUR_PARTS) :] for path in partition_paths
        )
        hour_keys = (
            "".join(segment.partition("=")[2] for segment in spec)
            for spec in partition_specs
        )
        return sorted(key for key in hour_keys if is_valid_hour(key))

    def read(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Read landing rows for ``hours`` (all by default), listing only those partitions."""
        return self.read_marked(hours).drop("malformed")

    def read_marked(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, with a ``malformed`` flag for wrong field counts or bad row numbers."""
        partition_paths = self._folders(hours)
        if not any(
            files.has_glob_match(self.spark, f"{path}/[!._]{_CSV_GLOB}")
            for path in partition_paths
        ):
            # With no files, Spark would treat the partition columns as data columns.
            return self.parse(empty_table(self.spark, _BODY_LINES_SCHEMA))

        def scan(reader: DataFrameReader) -> DataFrame:
            return reader.load(partition_paths, "text", _LINES_SCHEMA, **self._options)

        return self.parse(_read_body_lines(self.spark, scan))

    def stream(self) -> DataFrame:
        """Stream landing rows from existing and new files, regardless of lateness or size."""
        reader = file_stream_reader(self.spark, _LINES_SCHEMA).options(**self._options)
        lines_df = reader.format("text").load(f"{self.root}/{_HOUR_PARTITION_GLOB}")
        has_valid_hour = hour_columns.is_real_hour(hour_columns.hour_key_from_parts())
        return self.parse(
            _read_body_lines_from_splits(lines_df.filter(has_valid_hour))
        ).drop("malformed")

    def parse(self, body_lines_df: DataFrame) -> DataFrame:
        """Parse the lines after the header into landing rows with a ``malformed`` flag."""
        line = col("line")
        line_text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
            line
        )
        lines_df = body_lines_df.withColumn("line_text", line_text).filter(
            ~is_blank(col("line_text"))
        )
        is_malformed = (col("n_values") != 1 + len(self.fields)) | col("bad_row_no")
        return parse_by_position(lines_df, self.fields).select(
            "file_id",
            "row_no",
            *self.fields,
            *HOUR_PARTS,
            is_malformed.alias("malformed"),
        )

    def _folders(self, hours: Sequence[str] | None) -> list[str]:
        self.require_root()
        if hours is None:
            return [f"{self.root}/{hour_folder(hour)}" for hour in self.hours()]
        requested_paths = (
            f"{self.root}/{hour_folder(hour)}" for hour in sorted(set(hours))
        )
        return [path for path in requested_paths if files.exists(self.spark, path)]


class LandingTable:
    """An external catalog table of CSV lines over a landing area's registered partitions."""

    def __init__(self, area: LandingArea, name: str) -> None:
        self.spark = area.spark
        self.area = area
        self.name = checked_name(name)

    def create(self) -> None:
        """Create the database and table if missing, storing the CSV schema as a table property."""
        self.area.require_root()
        create_database_of(self.spark, self.name)
        csv_schema = ", ".join(
            ["row_no bigint", *(f"{name} string" for name in self.area.fields)]
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_LINES_SCHEMA.toDDL()}) USING text "
            f"OPTIONS (lineSep = '\\n') PARTITIONED BY ({', '.join(HOUR_PARTS)}) LOCATION :root "
            "TBLPROPERTIES ('csv.schema' = :layout)",
            {"root": self.area.root, "layout": csv_schema},
        )

    def register(self, hours: Sequence[str]) -> None:
        """Register hourly partitions, skipping any that are already registered."""
        for batch in batched(hours, _PARTITIONS_PER_STATEMENT):
            partitions = " ".join(_partition_clause(hour) for hour in batch)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")

    def register_all(self) -> None:
        """Register all valid hourly partitions. ``MSCK REPAIR`` would also add invalid hours."""
        self.register(self.area.hours())

    def read(self, hours: Sequence[str] | None = None) -> DataFrame:
        """Refresh the table and read landing rows for the registered ``hours`` (all by default)."""
        self.spark.catalog.refreshTable(self.name)

        def scan(reader: DataFrameReader) -> DataFrame:
            # Catalog tables ignore pathGlobFilter, but this metadata filter also prunes files.
            lines_df = reader.table(self.name).filter(
                lower("_metadata.file_name").endswith(".csv")
            )
            return lines_df if hours is None else select_hours(lines_df, hours)

        return self.area.parse(_read_body_lines(self.spark, scan)).drop("malformed")

    def partition_counts(self) -> DataFrame:
        """Return the partition values, ``folder`` and ``n_rows`` for each registered partition."""
        partition_path = col("partition")
        partition_values = str_to_map(partition_path, lit("/"), lit("="))
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.name}").select(
            *(partition_values[name].alias(name) for name in HOUR_PARTS),
            partition_path.alias("folder"),
        )
        counts_df = self.read().groupBy(*HOUR_PARTS).agg(count("*").alias("n_rows"))
        return partitions_df.join(counts_df, list(HOUR_PARTS), "left").fillna(
            0, "n_rows"
        )


Landing = DataFrame | LandingArea


def read_rows_for_hours(landing: Landing, hours: Sequence[str]) -> DataFrame:
    """Read the given hours from a landing DataFrame or a landing area's current files."""
    return (
        landing.read(hours)
        if isinstance(landing, LandingArea)
        else select_hours(landing, hours)
    )


def parse_by_position(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``line_text`` into ``row_no`` and string fields. Missing and empty values are null.

    ``n_values`` counts all values, and ``bad_row_no`` flags a non-empty first value that is not a
    valid row number.
    """
    raw_row_no, *field_values = (
        nullif(get("values", i), lit("")) for i in range(1 + len(fields))
    )
    parsed_columns = {
        "row_no": parse_row_number(raw_row_no),
        **dict(zip(fields, field_values)),
        "bad_row_no": raw_row_no.isNotNull() & parse_row_number(raw_row_no).isNull(),
        "n_values": size("values"),
    }
    tokenized_df = lines_df.withColumn("values", split_csv_line(col("line_text")))
    return tokenized_df.withColumns(parsed_columns).drop("values")


def _read_body_lines(
    spark: SparkSession, scan: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read each file, skipping line 1. Spark's CSV reader would skip the first non-blank line."""
    is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
    whole_files_df = scan(spark.read.option("wholetext", True))
    line_array = split("line", "\n")
    indexed_df = whole_files_df.filter(is_small).select(
        *_lineage_columns(), posexplode(line_array).alias("index", "line")
    )
    lines_df = indexed_df.filter(col("index") > 0).drop("index")
    # File sizes come from the listing, so this check does not open any files.
    if not whole_files_df.filter(~is_small).rdd.getNumPartitions():
        return lines_df
    large_files_df = scan(spark.read.option("wholetext", False)).filter(~is_small)
    return lines_df.union(_read_body_lines_from_splits(large_files_df))


def _read_body_lines_from_splits(scan: DataFrame) -> DataFrame:
    """Drop line 1 of each file without a shuffle, even if the file is split across tasks.

    The scan has no line numbers, but each split is read in order, so line 1 is the first row of the
    split at offset 0. Detecting it requires a Python UDF, which receives only one hash per line.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.append(split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    split_offset = col("_metadata.file_block_start")
    is_first_line = differs_from_previous(
        xxhash64("_metadata.file_path", split_offset)
    ) & (split_offset == 0)
    # Unlike a filter, explode keeps downstream predicates from being pushed below the UDF.
    return scan.select(
        *_lineage_columns(), explode(when(~is_first_line, array("line"))).alias("line")
    )


def _lineage_columns() -> list[Column | str]:
    file_name = col("_metadata.file_name")
    parsed_id = split_part(file_name, lit("_"), lit(2)).try_cast("bigint")
    restored_id = when(file_name.startswith(ARCHIVED_PREFIX), parsed_id)
    file_id = coalesce(restored_id, xxhash64("_metadata.file_path"))
    return [file_id.alias("file_id"), *HOUR_PARTS]


def _partition_clause(hour: str) -> str:
    partition_spec = ", ".join(
        f"{name} = '{value}'" for name, value in hour_parts(hour).items()
    )
    return f"PARTITION ({partition_spec})"
