"""Conversions between timestamps, hour keys and hourly partition paths.

Timestamps are UTC values of type ``timestamp_ntz``, so the session time zone has no effect.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    timestamp_add,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

from hourmill.clock import HOUR_PARTS

ONE_HOUR = timedelta(hours=1)

_HOUR_KEY_PATTERN = r"\A(?!0000)\d{10}\z"
_HOUR_FOLDER_PATTERN = r"\Ayyyy=(?!0000)\d{4}/mm=\d\d/dd=\d\d/hh=\d\d/"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

# Uppercase placeholders mark the positions of the year, month, day and hour in each format.
_KEY_LAYOUT = "YYYYMMDDHH"
_FOLDER_LAYOUT = "yyyy=YYYY/mm=MM/dd=DD/hh=HH"
_TIME_LAYOUT = "YYYY-MM-DD HH"


def hour_key(timestamp: Column) -> Column:
    """Format a timestamp as a ``YYYYMMDDHH`` hour key."""
    # date_format uses the session time zone and would shift hours that fall in a DST gap.
    return regexp_replace(
        substring(timestamp.cast("string"), 1, len(_TIME_LAYOUT)), "[- ]", ""
    )


def hour_start(key: Column) -> Column:
    """Return an hour's start timestamp, or null if the key is invalid."""
    return when(
        key.rlike(_HOUR_KEY_PATTERN), _timestamp_from_parts(hour_parts_from_key(key))
    )


def is_real_hour(key: Column) -> Column:
    """Return whether a key is ten ASCII digits that form a valid date and hour."""
    return hour_start(key).isNotNull()


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DDTHH:MM:SSZ`` timestamp, returning null for any other string."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def utc_time(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def hour_key_from_parts() -> Column:
    """Build an hour key from the ``yyyy``, ``mm``, ``dd`` and ``hh`` columns."""
    return concat(*HOUR_PARTS)


def is_in_hour_folder(path: Column) -> Column:
    """Return whether a relative path starts with a valid, lowercase, zero-padded hour partition."""
    return when(
        path.rlike(_HOUR_FOLDER_PATTERN),
        _timestamp_from_parts(hour_parts_from_path(path)),
    ).isNotNull()


def hour_parts_from_path(path: Column) -> dict[str, Column]:
    """Extract ``yyyy``, ``mm``, ``dd`` and ``hh`` from a relative path in an hourly partition."""
    return _extract_hour_parts(path, _FOLDER_LAYOUT)


def hour_key_from_path(path: Column) -> Column:
    """Return the hour key of a relative path, or null if it has no valid partition prefix."""
    return when(is_in_hour_folder(path), concat(*hour_parts_from_path(path).values()))


def hour_parts_from_key(key: Column) -> dict[str, Column]:
    """Split an hour key into zero-padded ``yyyy``, ``mm``, ``dd`` and ``hh``."""
    return _extract_hour_parts(key, _KEY_LAYOUT)


def hour_folder_from_key(key: Column) -> Column:
    """Return an hour's partition path relative to the landing root, with no trailing slash."""
    segments = [
        concat(lit(f"{name}="), part) for name, part in hour_parts_from_key(key).items()
    ]
    return concat_ws("/", *segments)


def _extract_hour_parts(text: Column, layout: str) -> dict[str, Column]:
    return {
        name: text.substr(layout.index(name.upper()) + 1, len(name))
        for name in HOUR_PARTS
    }


def _timestamp_from_parts(parts: dict[str, Column]) -> Column:
    int_parts = [part.try_cast("int") for part in parts.values()]
    return try_make_timestamp_ntz(*int_parts, lit(0), lit(0))
