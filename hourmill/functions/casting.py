"""Parse raw source strings into typed values.

Spark's built-in casts are both too lenient (``NaN``, ``1d``, tabs, non-ASCII digits) and too strict
(``1e+05`` and ``2.5`` as integers), and each failed cast incurs exception overhead. Each cast here
is therefore guarded by a regex, and strings that don't match become null.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
)

MISSING_MARKER = "NA"

# Boolean encodings used in the source data.
_TRUE_VALUES = ("1", "Y", "y")
_FALSE_VALUES = ("0", "N", "n")

_MANTISSA = r"(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)?"


def _build_number_pattern(unsigned_pattern: str) -> str:
    return rf"\A *+[+-]?(?:{unsigned_pattern}) *+\z"


_NUMBER_PATTERN = _build_number_pattern(_MANTISSA + _EXPONENT)
_PLAIN_INTEGER_PATTERN = r"\A\d{1,9}+\z"
# A decimal cast expands the exponent into digits, so limit exponents to four digits.
_BOUNDED_EXPONENT_PATTERN = _build_number_pattern(
    _MANTISSA + r"(?:[eE][+-]?0*\d{1,4})?"
)
_ZERO_OR_UNDERFLOW_PATTERN = _build_number_pattern(
    rf"(?:0++\.?0*+|\.0++){_EXPONENT}|{_MANTISSA}[eE]-0*+\d{{5,}}+"
)


def is_missing_marker(
    text: Column, marker: str = MISSING_MARKER, exact: bool = False
) -> Column:
    """Return whether a string contains the missing-value marker or, with ``exact``, equals it."""
    return text == marker if exact else text.contains(marker)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as the given type, returning null for invalid values.

    Surrounding spaces are ignored. Booleans accept 1/Y and 0/N, case-insensitively. Numbers accept
    ASCII decimal digits with an optional sign, fraction and exponent; integers round half away
    from zero. Overflow returns null.
    """
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return _parse_boolean(text)
        case IntegerType() | LongType():
            return _parse_integer(text, data_type)
        case FloatType() | DoubleType():
            return _parse_float(text, data_type)
    raise ValueError(f"cannot read text as {data_type.simpleString()}")


def parse_row_number(text: Column) -> Column:
    """Parse an optionally signed ASCII integer of up to 64 bits, without trimming or rounding."""
    return when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("bigint"))


def _parse_boolean(text: Column) -> Column:
    trimmed = trim(text)
    return when(trimmed.isin(*_FALSE_VALUES), False).when(
        trimmed.isin(*_TRUE_VALUES), True
    )


def _parse_integer(text: Column, data_type: DataType) -> Column:
    # Branches are ordered from cheapest and most common to rarest.
    return (
        when(text == "0", 0)
        .when(text.rlike(_PLAIN_INTEGER_PATTERN), text.cast(data_type))
        .when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), 0)
        .when(
            text.rlike(_BOUNDED_EXPONENT_PATTERN),
            text.try_cast("decimal(20,0)").try_cast(data_type),
        )
    )


def _parse_float(text: Column, data_type: DataType) -> Column:
    # x % infinity is x, or NaN after an overflow. This detects overflow with a single parse.
    value = text.cast(data_type) % lit(math.inf).cast(data_type)
    return when(text.rlike(_NUMBER_PATTERN), nanvl(value, lit(None).cast(data_type)))
