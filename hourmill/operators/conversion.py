"""Convert raw landing text to the target schema. None of these transformations shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, raise_error, when
from pyspark.sql.types import StructType

from hourmill.functions.casting import MISSING_MARKER, is_missing_marker, parse_as
from hourmill.functions.numeric import column, count_true, finite_or_null


def drop_columns(df: DataFrame, names: str | Iterable[str]) -> DataFrame:
    """Drop the columns named in a list or a comma-separated string.

    Matching ignores case and surrounding whitespace. Unknown names are skipped.
    """
    requested = names.split(",") if isinstance(names, str) else names
    to_drop = {name.strip().lower() for name in requested}
    return df.drop(*(name for name in df.columns if name.lower() in to_drop))


def na_to_null(
    df: DataFrame,
    fields: Iterable[str],
    marker: str = MISSING_MARKER,
    exact: bool = False,
) -> DataFrame:
    """Set text to null if it contains the marker or, with ``exact``, equals it."""
    return df.withColumns(
        {
            name: when(~is_missing_marker(col(name), marker, exact), col(name))
            for name in fields
        }
    )


def project_target(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the target columns, in schema order."""
    return df.select(*map(column, schema.names))


def resolve_column_names(
    columns: Iterable[str], fields: Iterable[str], aliases: Mapping[str, str]
) -> dict[str, str]:
    """Map each field to a column by name or alias, ignoring case. Raise if any is missing."""
    columns_by_lower = {name.lower(): name for name in columns}
    resolved = {
        field: columns_by_lower.get(field.lower())
        or columns_by_lower.get(aliases.get(field, field).lower())
        for field in fields
    }
    if missing := [
        aliases.get(field, field) for field, name in resolved.items() if not name
    ]:
        raise ValueError(f"the table lacks the column(s) {', '.join(missing)}")
    return resolved


def cast_to_target(
    df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Cast the schema's fields from strings, leaving other columns unchanged.

    Unparseable values become null. With ``strict`` they fail the job instead, with an error that
    names the field; missing-value markers still become null.
    """
    columns = {}
    for field in schema:
        text = col(field.name)
        value = parse_as(text, field.dataType)
        if strict:
            error_prefix = lit(
                f"field {field.name} is not a valid {field.dataType.simpleString()}: "
            )
            cast_error = when(
                ~is_missing_marker(text), raise_error(concat(error_prefix, text))
            )
            value = coalesce(value, cast_error)
        columns[field.name] = value
    return df.withColumns(columns)


def cast_preserving_raw_text(
    df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Apply ``cast_to_target``, preserving each field's original text for ``raw_text``."""
    raw_columns = {_raw_text_column_name(name): col(name) for name in schema.names}
    return cast_to_target(df.withColumns(raw_columns), schema, strict)


def raw_text(name: str) -> Column:
    """Return a field's original text. Requires ``cast_preserving_raw_text``."""
    return col(_raw_text_column_name(name))


def is_uncastable(name: str) -> Column:
    """Flag failed casts from ``cast_preserving_raw_text``, ignoring nulls and missing-value markers."""
    return when(isnull(name), ~is_missing_marker(raw_text(name)))


def count_uncastable(fields: Iterable[str]) -> Column:
    """Count the failed casts in each row. Requires ``cast_preserving_raw_text``."""
    return count_true(is_uncastable(name) for name in fields)


def get_floating_point_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def nonfinite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, preserving column types."""
    return df.withColumns(
        {
            name: when(finite_or_null(name).isNotNull(), col(name))
            for name in get_floating_point_columns(df)
        }
    )


def _raw_text_column_name(name: str) -> str:
    return f"{name}_text"
