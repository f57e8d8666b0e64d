"""Detect duplicate rows and duplicate files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit

from hourmill.functions.numeric import row_hash
from hourmill.operators.joins import join_lookup
from hourmill.workspace import checkpoint, checkpoint_with_metrics


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows, recording the number of occurrences in ``n_copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("n_copies"))


def find_duplicate_files(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Find files that contain the same multiset of rows as a file with a lower ``file_id``.

    Returns ``file_id``, ``original_file_id`` and ``n_rows``. Candidates are grouped by an
    order-independent sum of row hashes. Each is then compared row by row with only the first file
    in its group, which gives an exact result without an all-pairs comparison. If a hash collision
    puts different files in one group, they are regrouped and compared again.
    """
    fingerprints = df.groupBy("file_id").agg(
        count("*").alias("n_rows"),
        F.sum(row_hash(content_cols).cast("decimal(20,0)")).alias("fingerprint"),
    )
    duplicate_dfs = []
    while True:
        compared_df = _compare_with_originals(
            df, _find_duplicate_candidates(checkpoint(fingerprints)), content_cols
        )
        match_results, metrics = checkpoint_with_metrics(
            compared_df, n_different=count_if(~col("same"))
        )
        duplicate_dfs.append(
            match_results.filter("same").select("file_id", "original_file_id", "n_rows")
        )
        if metrics["n_different"] < 2:
            return reduce(DataFrame.union, duplicate_dfs)
        fingerprints = match_results.filter(~col("same")).select(
            "file_id", "n_rows", "fingerprint"
        )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return files that share a row count and fingerprint, with their group's lowest ``file_id``."""
    keys = ["n_rows", "fingerprint"]
    groups = (
        fingerprints.groupBy(*keys)
        .agg(F.min("file_id").alias("original_file_id"), count("*").alias("n_files"))
        .filter(col("n_files") > 1)
        .drop("n_files")
    )
    return join_lookup(fingerprints, groups, keys)


def _compare_with_originals(
    df: DataFrame, candidates: DataFrame, content_cols: Sequence[str]
) -> DataFrame:
    """Return the non-original candidates, with ``same`` set if all their rows match the original."""
    file_cols = candidates.columns
    candidate_rows = join_lookup(
        df.select("file_id", *content_cols), candidates, ["file_id"]
    )
    row_counts = checkpoint(
        candidate_rows.groupBy(*file_cols, *content_cols).agg(
            count("*").alias("_times")
        )
    )
    is_original = col("file_id") == col("original_file_id")
    join_keys = ["original_file_id", *content_cols, "_times"]
    originals = row_counts.filter(is_original).select(
        *join_keys, lit(True).alias("_found")
    )
    return (
        join_lookup(row_counts.filter(~is_original), originals, join_keys, "left")
        .groupBy(*file_cols)
        .agg(every(col("_found").isNotNull()).alias("same"))
    )
