"""Column expressions for parsing source CSV lines from files and archives.

Fields are comma-delimited and optionally double-quoted, with backslash as the escape character.
Spark's CSV parser fails the job on lines with too many fields; these handle lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

# Matches a field and its leading comma. Commas inside a leading quoted section are not delimiters.
_FIELD_PATTERN = r'(?s),((?:"(?:[^"\\]++|\\.)*+")?[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)" *\z'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, preserving empty fields."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    # Fast path: most lines have no quotes, and a plain comma split is three times as fast.
    plain_fields = split(line, ",")
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(value: Column) -> Column:
    unescaped = regexp_replace(
        regexp_extract(value, _QUOTED_FIELD_PATTERN, 1), r'\\(["\\])', "$1"
    )
    return when(
        value.startswith('"') & value.rlike(_QUOTED_FIELD_PATTERN), unescaped
    ).otherwise(value)
