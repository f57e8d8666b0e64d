"""Helpers for numeric column expressions."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are treated literally."""
    return col(f"`{name.replace('`', '``')}`")


def finite_or_null(name: str) -> Column:
    """Cast a column to double, mapping booleans to 0/1 and NaN and infinities to null."""
    value = column(name).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < math.inf, value)


def double_literal(value: float | None) -> Column:
    """Create a literal of type double, even when the value is null."""
    return lit(value).cast("double")


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        add, (when(condition, 1).otherwise(0) for condition in conditions), lit(0)
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_to_int(value: Column) -> Column:
    """Round half away from zero to a 32-bit integer, clamping out-of-range values."""
    return F.round(clamp(value, _INT_MIN, _INT_MAX)).cast("int")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns that is sensitive to the position of nulls."""
    hash_inputs = [
        expr for name in columns for expr in (column(name).isNull(), column(name))
    ]
    return xxhash64(lit(seed), *hash_inputs)


def deterministic_uniform(key: Column, seed: int = 0) -> Column:
    """A number strictly between 0 and 1 that depends only on the key and the stream number."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / float(2**52)


def deterministic_normal(key: Column) -> Column:
    """Return a standard normal sample (Box-Muller) determined only by the key, unlike ``randn``."""
    radius = sqrt(-2 * log(deterministic_uniform(key, 0)))
    return radius * cos(2 * math.pi * deterministic_uniform(key, 1))
