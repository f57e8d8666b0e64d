"""Landing CSV files archived as a table of raw lines.

An archive has ``file_id``, ``line_no`` (1-based), ``file_path`` (relative to the landing root) and
``line_text``. Line 1 is the header; all other non-blank lines are *data lines*.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc_nulls_last,
    floor,
    lit,
    substring_index,
    when,
    xxhash64,
)

from hourmill.clock import hour_folder
from hourmill.functions.csv_text import is_blank
from hourmill.functions.hours import is_in_hour_folder, hour_key_from_path
from hourmill.sources import files
from hourmill.sources.landing import ARCHIVED_PREFIX, LandingArea, parse_by_position

# Longer files are split into part files and restored in parallel.
LINES_PER_PART = 500_000


def is_data_line() -> Column:
    """Return a predicate that excludes header and blank lines."""
    return (col("line_no") != 1) & ~is_blank(col("line_text"))


def restore_files(lines_df: DataFrame, area: LandingArea) -> None:
    """Restore archived files for valid hours to a landing area, preserving the original lines.

    Files are named by ID, and a part without line 1 starts with an empty placeholder header.
    Spark's writers cannot set file names, so tasks write hidden temporary files and rename them on
    completion. Task retries are idempotent.
    """
    root_uri = quote(area.root, safe="/:@")
    line_text = col("line_text")

    def split_batches_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["name"]).run_ends.to_pylist()]
            ):
                yield batch["name"][start].as_py(), batch[start:end]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(
            root_uri.replace("s3a://", "s3://", 1)
        )
        for relative_path, chunks in groupby(
            split_batches_by_file(batches), itemgetter(0)
        ):
            output_dir = f"{base_path}/{relative_path.rpartition('/')[0]}"
            file_system.create_dir(output_dir)
            with file_system.open_output_stream(
                temp_path := f"{output_dir}/.{uuid.uuid4().hex}"
            ) as file:
                for _, chunk in chunks:
                    if not file.tell() and chunk["line_no"][0].as_py() != 1:
                        file.write(b"\n")
                    file.write(b"".join(chunk["line"].to_pylist()))
            file_system.move(temp_path, f"{base_path}/{relative_path}")
        return iter(())

    partition_path = substring_index("file_path", "/", 4)
    part_number = floor((col("line_no") - 1) / LINES_PER_PART)
    part_id = concat_ws("_", "file_id", part_number)
    output_path = concat(
        partition_path, lit(f"/{ARCHIVED_PREFIX}"), part_id, lit(".csv")
    )
    # A trailing carriage return in the data is preserved on read only if followed by CRLF.
    line_bytes = concat(
        line_text, when(line_text.endswith("\r"), "\r\n").otherwise("\n")
    ).cast("binary")
    files.make_folder(area.spark, area.root)
    (
        lines_df.filter(is_in_hour_folder(col("file_path")))
        .select(output_path.alias("name"), "line_no", line_bytes.alias("line"))
        .repartition("name")
        .sortWithinPartitions(xxhash64("name"), "name", "line_no")
        .mapInArrow(write_partition, "name string")
        .collect()
    )


def find_latest_hour(lines_df: DataFrame) -> str | None:
    """Return the latest valid hour that has a data line, or None if there is none.

    The candidate hour is derived from file paths. The text of the full archive is scanned only if
    that hour contains nothing but blank lines.
    """

    def get_max_hour(candidates_df: DataFrame) -> str | None:
        paths_df = candidates_df.select("file_path").distinct()
        hours_df = paths_df.select(
            hour_key_from_path(col("file_path")).alias("hour_key")
        )
        latest_row = hours_df.orderBy(desc_nulls_last("hour_key")).first()
        return latest_row and latest_row.hour_key

    data_lines_df = lines_df.filter(is_data_line())
    hour = get_max_hour(lines_df.filter(col("line_no") != 1))
    if hour is not None and filter_lines_by_hour(data_lines_df, hour).isEmpty():
        return get_max_hour(data_lines_df)
    return hour


def filter_lines_by_hour(lines_df: DataFrame, hour: str) -> DataFrame:
    """Return the lines of the files in the given hourly partition."""
    return lines_df.filter(col("file_path").startswith(f"{hour_folder(hour)}/"))


def parse_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse data lines with the same positional parser used for landing files."""
    return parse_by_position(lines_df.filter(is_data_line()), fields)


def diagnose_lines(
    lines_df: DataFrame, fields: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Parse data lines and add a validation failure ``reason``, which is null for valid lines."""
    n_values = col("n_values")
    n_expected = 1 + len(fields)
    reason = (
        when(n_values < n_expected, "too_few_values")
        .when(n_values > n_expected, "too_many_values")
        .when(col(fields[0]) == header[0], "repeated_header")
        .when(col("bad_row_no"), "bad_row_no")
    )
    return parse_lines(lines_df, fields).withColumn("reason", reason)
