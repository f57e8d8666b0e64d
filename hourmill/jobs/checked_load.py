"""Validated loads that quarantine invalid input unchanged, at line, row or file level.

Each job routes its rows in a single write to two tables in a new output directory,
``destination=accepted`` and ``destination=quarantine``. The input is therefore parsed once, and
both tables are published atomically.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from hourmill import loans
from hourmill.operators.conversion import (
    cast_preserving_raw_text,
    count_uncastable,
    raw_text,
)
from hourmill.operators.joins import join_lookup
from hourmill.operators.quality import with_rejection_reasons
from hourmill.operators.reconcile import require_equal_counts
from hourmill.sources.line_archive import diagnose_lines
from hourmill.sources.tables import HourlyTable, ParquetTable, write_partitioned
from hourmill.workspace import checkpoint


def quarantine_malformed_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse and load well-formed archived data lines, and quarantine the malformed ones.

    Returns the original quarantined lines with their location, ``n_values`` and ``reason``.
    """
    is_rejected = col("reason").isNotNull()
    validated_df = diagnose_lines(lines_df, loans.FIELDS, loans.HEADER_NAMES)
    output_df = validated_df.withColumn(
        "line_text", when(is_rejected, col("line_text"))
    )
    _, quarantine_df = _route_rows(output_df, is_rejected, output_dir)
    return quarantine_df.select("file_id", "line_no", "line_text", "n_values", "reason")


def load_valid_rows(landing_df: DataFrame, output_dir: str) -> DataFrame:
    """Load landing rows that pass all checks, typed and partitioned by hour; quarantine the rest.

    Quarantined rows keep their original ``text`` and include ``reasons``. The job fails unless the
    two tables' combined row count matches the source for every hour. Returns lineage columns, an
    ``accepted`` flag and any rejection reasons for each row in both tables.
    """
    source_df = loans.to_text_rows(landing_df)
    is_rejected = col("reasons") != ""
    validated_df = with_rejection_reasons(
        source_df, loans.SCHEMA, loans.ROW_CHECKS
    ).select(*loans.SCHEMA_WITH_LINEAGE.names, "reasons", _original_text(is_rejected))
    accepted_df, quarantine_df = _route_rows(
        validated_df, is_rejected, output_dir, by_hour=True
    )
    combined_df = accepted_df.union(quarantine_df)
    require_equal_counts(source_df, combined_df, "hour_key")
    return combined_df.select(
        *loans.LINEAGE_COLUMNS, (~is_rejected).alias("accepted"), "reasons"
    )


def load_valid_files(landing_df: DataFrame, output_dir: str) -> DataFrame:
    """Cast and load files with no cast failures, and quarantine all rows of the other files.

    Quarantined rows keep their original ``text``. Returns each file's ``status``, ``n_rows``,
    ``n_uncastable`` and ``rows_loaded`` (counted from the accepted table).
    """
    source_df = loans.to_text_rows(landing_df)
    n_uncastable = F.sum(count_uncastable(loans.FIELDS))
    file_stats_df = checkpoint(
        cast_preserving_raw_text(source_df, loans.SCHEMA)
        .groupBy("file_id")
        .agg(count("*").alias("n_rows"), n_uncastable.alias("n_uncastable"))
    )
    is_rejected = col("n_uncastable") > 0
    flagged_df = join_lookup(
        source_df, file_stats_df.filter(is_rejected), ["file_id"], "left"
    )
    typed_df = cast_preserving_raw_text(flagged_df, loans.SCHEMA).select(
        *loans.SCHEMA_WITH_LINEAGE.names, _original_text(is_rejected)
    )
    accepted_df, _ = _route_rows(typed_df, col("text").isNotNull(), output_dir)

    loaded_counts_df = accepted_df.groupBy("file_id").agg(
        count("*").alias("rows_loaded")
    )
    status = when(is_rejected, "refused").otherwise("loaded")
    # Force a sort-merge join. Based on the target's compressed size, Spark would otherwise
    # broadcast the counts regardless of the number of files.
    return (
        file_stats_df.join(loaded_counts_df.hint("merge"), "file_id", "left")
        .fillna(0, "rows_loaded")
        .select(
            "file_id", status.alias("status"), "n_rows", "n_uncastable", "rows_loaded"
        )
    )


def _original_text(is_rejected: Column) -> Column:
    raw_values = struct(*(raw_text(name).alias(name) for name in loans.FIELDS))
    return when(is_rejected, raw_values).alias("text")


def _route_rows(
    df: DataFrame, is_rejected: Column, output_dir: str, by_hour: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write each row to the accepted or quarantine table, and return both in that order."""
    routed_df = df.withColumn(
        "destination", when(is_rejected, "quarantine").otherwise("accepted")
    )
    partition_columns = ["destination", "hour_key"] if by_hour else ["destination"]
    write_partitioned(routed_df, output_dir, partition_columns, rebalance=by_hour)

    def read_destination(destination: str) -> DataFrame:
        table_cls = HourlyTable if by_hour else ParquetTable
        return table_cls(
            df.sparkSession, f"{output_dir}/destination={destination}", df.schema
        ).read()

    return read_destination("accepted"), read_destination("quarantine")
