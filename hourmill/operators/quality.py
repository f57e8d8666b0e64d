"""Data quality checks for type conformance, value ranges and plausibility."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hourmill.functions.casting import is_missing_marker
from hourmill.functions.numeric import finite_or_null
from hourmill.operators.conversion import (
    cast_preserving_raw_text,
    is_uncastable,
    raw_text,
)
from hourmill.operators.reshape import aggregate_per_field


class Limits(NamedTuple):
    """An inclusive range of allowed values. None leaves that side unbounded."""

    low: float | None = None
    high: float | None = None

    def below(self, value: Column) -> Column:
        """Return whether a value is below the lower bound."""
        return lit(False) if self.low is None else value < self.low

    def above(self, value: Column) -> Column:
        """Return whether a value is above the upper bound."""
        return lit(False) if self.high is None else value > self.high


class RowCheck(NamedTuple):
    """A range check that fails a row with ``reason`` if the field is outside the limits."""

    field_name: str
    limits: Limits
    reason: str

    def fails(self) -> Column:
        """Return whether a row fails the check. Missing values do not count as failures."""
        value = finite_or_null(self.field_name)
        return self.limits.below(value) | self.limits.above(value)


def range_violations(df: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Count each field's finite values below and above its allowed range."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = finite_or_null(name)
        return {
            "n_present": count(value),
            "n_below": count_if(limits[name].below(value)),
            "n_above": count_if(limits[name].above(value)),
        }

    return aggregate_per_field(df, limits, build_aggregates)


def implausible_counts(
    df: DataFrame, days_per_event: Mapping[str, int], horizon_days: int
) -> DataFrame:
    """Count, per field, the rows where event count times ``days_per_event`` exceeds the horizon."""

    def build_aggregates(name: str) -> dict[str, Column]:
        total_days = col(name).cast("bigint") * days_per_event[name]
        return {
            "days_each": lit(days_per_event[name]),
            "n_present": count(name),
            "n_implausible": count_if(total_days > horizon_days),
            "max_count": F.max(name),
            "max_days": F.max(total_days),
        }

    return aggregate_per_field(df, days_per_event, build_aggregates)


def schema_conformance(df: DataFrame, schema: StructType) -> DataFrame:
    """Count each field's missing, valid and uncastable values against the expected schema."""
    actual_types = dict(df.dtypes)

    def build_aggregates(name: str) -> dict[str, Column]:
        n_valid = count(name)
        n_uncastable = count_if(is_uncastable(name))
        return {
            "expected_type": lit(schema[name].dataType.simpleString()),
            "actual_type": lit(actual_types[name]),
            "n_missing": count("*") - n_valid - n_uncastable,
            "n_valid": n_valid,
            "n_uncastable": n_uncastable,
        }

    text_df = df.select(*(col(name).cast("string") for name in schema.names))
    counts = aggregate_per_field(
        cast_preserving_raw_text(text_df, schema), schema.names, build_aggregates
    )
    return counts.withColumn("conforms", col("n_uncastable") == 0)


def missing_token_audit(df: DataFrame, schema: StructType, file_col: str) -> DataFrame:
    """Return each raw token that casts to null, with its row and file counts per field.

    ``caught`` indicates whether the token is a recognized missing-value marker.
    """
    null_tokens = [
        when(isnull(name), raw_text(name)).alias(name) for name in schema.names
    ]
    return (
        cast_preserving_raw_text(df, schema)
        .select(file_col, *null_tokens)
        .unpivot(file_col, schema.names, "field_name", "token")
        .filter(col("token").isNotNull())
        # Pre-aggregate by file to avoid skew from a common token such as NA.
        .groupBy("field_name", "token", file_col)
        .count()
        .groupBy("field_name", "token")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_files"))
        .withColumn("caught", is_missing_marker(col("token")))
    )


def with_rejection_reasons(
    df: DataFrame, schema: StructType, checks: Sequence[RowCheck]
) -> DataFrame:
    """Apply ``cast_preserving_raw_text`` and add rejection ``reasons``, empty for valid rows."""
    failures = {"uncastable": [is_uncastable(name) for name in schema.names]}
    for check in checks:
        failures.setdefault(check.reason, []).append(check.fails())
    reasons = [
        when(reduce(or_, conditions), reason) for reason, conditions in failures.items()
    ]
    return cast_preserving_raw_text(df, schema).withColumn(
        "reasons", concat_ws(",", *reasons)
    )


def build_alerts(
    df: DataFrame, checks: Sequence[RowCheck], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one alert per typed row and failed check, with the offending ``field_value``."""
    results = [
        struct(
            lit(check.field_name).alias("field_name"),
            col(check.field_name).alias("field_value"),
            when(check.fails(), check.reason).alias("alert"),
        )
        for check in checks
    ]
    return df.select(*keep_cols, inline(array(*results))).filter(
        col("alert").isNotNull()
    )
