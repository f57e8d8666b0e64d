"""Source-to-target reconciliation.

Count comparisons union both sides and aggregate once. This takes one shuffle instead of a join's
two, and partial aggregation combines duplicate rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from hourmill.functions.numeric import column, finite_or_null
from hourmill.operators.conversion import get_floating_point_columns, nonfinite_to_null
from hourmill.operators.joins import join_lookup, salted_join
from hourmill.operators.reshape import aggregate_per_field

_COUNT_COLUMNS = ("source_rows", "target_rows")


class CountMismatchError(RuntimeError):
    """Raised when source and target row counts differ."""


def count_source_and_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``source_rows`` and ``target_rows`` for every key present on either side."""
    return _count_sides(_union_sides(source, target, keys), keys)


def require_equal_counts(source: DataFrame, target: DataFrame, key: str) -> None:
    """Raise ``CountMismatchError`` if source and target row counts differ for any key."""
    mismatches = count_source_and_target(source, target, [key]).filter(
        "source_rows != target_rows"
    )
    if (first := mismatches.orderBy(key).first()) is not None:
        raise CountMismatchError(
            f"{key} {first[key]} has {first.source_rows} rows in the source "
            f"but {first.target_rows} in the target"
        )


def reconcile_counts(
    source: DataFrame, target: DataFrame, key: str | None = None, grain: str = "key"
) -> DataFrame:
    """Compare row counts overall (grain ``total``) and per value of an optional string key."""
    per_key = count_source_and_target(source, target, [key] if key else [])
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    counts = per_key.agg(lit("total").alias("grain"), *sums)
    if key:
        key_counts = per_key.select(lit(grain).alias("grain"), key, *_COUNT_COLUMNS)
        counts = key_counts.unionByName(counts.withColumn(key, lit("ALL")))
    diff = col("source_rows") - col("target_rows")
    return counts.withColumns({"diff": diff, "matches": diff == 0})


def control_totals(
    source: DataFrame, target: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compare control totals in one scan per side, for a target with no key or hour column.

    The ``measure`` is ``rows`` for the field ALL, ``present`` for each field's finite values, and
    ``sum`` for flags and integers. Floating-point sums are skipped because rounding would differ.
    """
    float_cols = get_floating_point_columns(source)
    totals = {("ALL", "rows"): count("*")}
    for name in fields:
        totals[name, "present"] = count(finite_or_null(name))
        if name not in float_cols:
            totals[name, "sum"] = coalesce(F.sum(column(name).cast("bigint")), lit(0))
    entries = array(*(struct(*map(lit, key), total) for key, total in totals.items()))
    source_totals, target_totals = (
        df.agg(entries.alias("all")).select(
            inline("all").alias("field_name", "measure", name)
        )
        for df, name in ((source, "source_total"), (target, "target_total"))
    )
    diff = col("source_total") - col("target_total")
    joined = source_totals.join(target_totals, ["field_name", "measure"])
    return joined.withColumns({"diff": diff, "matches": diff == 0})


def reconcile_rows(
    source: DataFrame, target: DataFrame, batch_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose row counts differ, within batches present on both sides.

    ``verdict`` is missing, unexpected, duplicated or short. Rows with a null key cannot be matched
    and are ignored.
    """
    unioned = _union_shared_batches(source, target, batch_col, keys).dropna(
        subset=list(keys)
    )
    n_source, n_target = (col(name) for name in _COUNT_COLUMNS)
    verdict = (
        when(n_target == 0, "missing")
        .when(n_source == 0, "unexpected")
        .when(n_target > n_source, "duplicated")
        .otherwise("short")
    )
    return (
        _count_sides(unioned, [batch_col, *keys])
        .filter(n_source != n_target)
        .withColumn("verdict", verdict)
    )


def reconcile_without_keys(
    source: DataFrame, target: DataFrame, batch_col: str, fields: Sequence[str]
) -> DataFrame:
    """Match identical rows one-to-one per shared batch, and count matched and unmatched rows."""
    source = nonfinite_to_null(source)
    target = nonfinite_to_null(target)
    counts = _count_sides(
        _union_shared_batches(source, target, batch_col, fields), [batch_col, *fields]
    )
    n_matched = least(*_COUNT_COLUMNS)
    return counts.groupBy(batch_col).agg(
        F.sum(n_matched).alias("n_matched"),
        F.sum(col("source_rows") - n_matched).alias("n_source_only"),
        F.sum(col("target_rows") - n_matched).alias("n_target_only"),
    )


def reconcile_values(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    tolerance: float = 1e-6,
) -> DataFrame:
    """Count source-only (``n_lost``), target-only (``n_invented``) and changed values per field.

    A target row is compared if exactly one source row has its key. Floating-point values match if
    they differ by at most ``tolerance`` times the larger magnitude.
    """
    float_cols = get_floating_point_columns(target)
    source_cols = [col(name).alias(f"sent_{name}") for name in fields]
    clean_source = (
        nonfinite_to_null(source).dropna(subset=list(keys)).select(*keys, *source_cols)
    )
    clean_target = (
        nonfinite_to_null(target).dropna(subset=list(keys)).select(*keys, *fields)
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        expected = col(f"sent_{name}")
        actual = col(name)
        changed = expected != actual
        if name in float_cols:
            expected = expected.cast("double")
            actual = actual.cast("double")
            changed = F.abs(expected - actual) > tolerance * greatest(
                F.abs(expected), F.abs(actual)
            )
        return {
            "n_compared": count("*"),
            "n_lost": count_if(expected.isNotNull() & actual.isNull()),
            "n_invented": count_if(expected.isNull() & actual.isNotNull()),
            "n_changed": count_if(changed),
        }

    joined = salted_join(
        clean_target,
        _filter_unique_key_rows(clean_source, keys),
        keys,
        partitioned=True,
    )
    return aggregate_per_field(joined, fields, build_aggregates)


def find_missing_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows, including duplicates, with no null-safe key match in the target."""
    return salted_join(source, target.select(*keys).distinct(), keys, "left_anti")


def _filter_unique_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs exactly once, partitioned and sorted for a join on that key."""
    key_window = Window.partitionBy(*keys)
    # Two rows are enough to detect a duplicate key, and Spark drops the rest before the shuffle.
    numbered = df.withColumn("_copy", row_number().over(key_window.orderBy(*keys)))
    counted = numbered.filter("_copy <= 2").withColumn(
        "_n_copies", count("*").over(key_window)
    )
    return counted.filter("_n_copies = 1").drop("_copy", "_n_copies")


def _union_sides(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return source.select(*columns, lit(True).alias("in_source")).union(
        target.select(*columns, lit(False))
    )


def _count_sides(unioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    in_source = col("in_source")
    return unioned.groupBy(*keys).agg(
        count_if(in_source).alias("source_rows"),
        count_if(~in_source).alias("target_rows"),
    )


def _union_shared_batches(
    source: DataFrame, target: DataFrame, batch_col: str, columns: Sequence[str]
) -> DataFrame:
    """Union both sides, dropping batches present on only one side before any row is shuffled."""
    shared_batches = (
        count_source_and_target(source, target, [batch_col])
        .filter(least(*_COUNT_COLUMNS) > 0)
        .select(batch_col)
    )
    return join_lookup(
        _union_sides(source, target, [batch_col, *columns]),
        shared_batches,
        [batch_col],
        "left_semi",
    )
