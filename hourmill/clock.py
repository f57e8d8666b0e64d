"""Hour keys (``YYYYMMDDHH``, UTC) as job arguments. Column versions are in ``functions.hours``."""

import re
from datetime import UTC, datetime, timedelta

# Maps each partition column to its slice of the hour key.
HOUR_PARTS = {
    "yyyy": slice(0, 4),
    "mm": slice(4, 6),
    "dd": slice(6, 8),
    "hh": slice(8, 10),
}

_HOUR = timedelta(hours=1)


def parse_hour(key: str) -> datetime:
    """Return an hour's start time. Raise ``ValueError`` unless the key is valid and zero-padded."""
    if not re.fullmatch("[0-9]{10}", key):
        raise ValueError(f"hour {key!r} is not written YYYYMMDDHH")
    try:
        return datetime(*(int(key[span]) for span in HOUR_PARTS.values()), tzinfo=UTC)
    except ValueError as error:
        raise ValueError(f"hour {key!r} is not in the calendar") from error


def is_valid_hour(key: str) -> bool:
    """Return whether ``parse_hour`` accepts the key."""
    try:
        parse_hour(key)
    except ValueError:
        return False
    return True


def format_hour(timestamp: datetime) -> str:
    """Format a UTC timestamp as an hour key."""
    return f"{timestamp.year:04}{timestamp:%m%d%H}"


def current_hour() -> str:
    """Return the key of the current UTC hour."""
    return format_hour(datetime.now(UTC))


def previous_hour() -> str:
    """Return the key of the last completed UTC hour."""
    return format_hour(datetime.now(UTC) - _HOUR)


def hour_range(first: str, last: str) -> list[str]:
    """Return hour keys from ``first`` to ``last`` inclusive. Raise ``ValueError`` if reversed."""
    start, end = parse_hour(first), parse_hour(last)
    if start > end:
        raise ValueError(f"the first hour {first} comes after the last hour {last}")
    return [
        format_hour(start + offset * _HOUR)
        for offset in range((end - start) // _HOUR + 1)
    ]


def hour_parts(key: str) -> dict[str, str]:
    """Validate an hour key and split it into zero-padded ``yyyy``, ``mm``, ``dd`` and ``hh``."""
    parse_hour(key)
    return {name: key[span] for name, span in HOUR_PARTS.items()}


def hour_folder(key: str) -> str:
    """Return an hour's partition path relative to the landing root, with no trailing slash."""
    return "/".join(f"{name}={value}" for name, value in hour_parts(key).items())
