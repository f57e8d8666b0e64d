"""Header validation and header-based parsing for files in a line archive.

Positional parsing assumes that every file has the expected layout. Header comparisons ignore
surrounding spaces and ASCII case.
"""

import string
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    count_if,
    get,
    lit,
    ltrim,
    posexplode,
    size,
    transform,
    translate,
    trim,
    when,
)

from hourmill.functions.csv_text import is_blank, split_csv_line
from hourmill.operators.joins import join_lookup
from hourmill.operators.reshape import alias_columns
from hourmill.sources.line_archive import is_data_line

_NUMERIC_FIELD_PATTERN = r'(^|,)[ "+.-]*[0-9]'


def check_headers(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Classify each file's header in ``verdict`` as ok, reordered, no_header or different."""
    expected_names = [name.lower() for name in header]
    actual_names = coalesce("names", array())
    n_missing = size(array_except(lit(expected_names), actual_names))
    verdict = (
        when(actual_names == lit(expected_names), "ok")
        .when(
            (n_missing == 0) & (size(actual_names) == len(expected_names)), "reordered"
        )
        .when(n_missing == len(expected_names), "no_header")
        .otherwise("different")
    )
    metrics = {
        "verdict": verdict,
        "n_missing": n_missing,
        "n_unknown": size(
            F.filter(actual_names, lambda name: ~name.isin(expected_names))
        ),
    }
    return (
        lines_df.groupBy("file_id")
        .agg(count_if(is_data_line()).alias("n_data_lines"))
        .join(_parse_header_names(lines_df), "file_id", "left")
        .select("file_id", *alias_columns(metrics), "n_data_lines")
    )


def parse_by_header(
    lines_df: DataFrame, fields: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Parse data lines into string columns, using each file's header to locate the fields.

    Fields match by target or source name, in any order. ``layout`` records how a file was parsed:

    - ``agreed`` or ``reordered``: line 1 contains every field name;
    - ``partial``: it contains more than half of them, and the missing fields are null;
    - ``unmatched``: it is a header with fewer matches, so the file is parsed by position;
    - ``no_header``: it has no field names and contains a number, so it is data, parsed by position.

    ``repeated_header`` flags a later line that contains more than half of the field names.
    """
    field_aliases = [
        (target.lower(), source.lower())
        for target, source in zip(fields, header, strict=True)
    ]
    values = col("values")
    layout = coalesce("layout", lit("agreed"))
    field_columns = {
        name: get(values, coalesce(get("positions", index), lit(index + 1)))
        for index, name in enumerate(fields)
    }
    matched_names = array_intersect(
        _normalize_names(values), lit(sorted({*chain(*field_aliases)}))
    )
    nonblank_df = lines_df.filter(~is_blank(col("line_text")))
    return (
        join_lookup(
            nonblank_df,
            _find_nonstandard_layouts(lines_df, field_aliases),
            ["file_id"],
            "left",
        )
        .filter((col("line_no") != 1) | (layout == "no_header"))
        .withColumn("values", split_csv_line(col("line_text")))
        .withColumns(
            {"layout": layout, "repeated_header": 2 * size(matched_names) > len(fields)}
        )
        .select(
            *lines_df.columns,
            *alias_columns(field_columns),
            "layout",
            "repeated_header"
        )
    )


def _find_nonstandard_layouts(
    lines_df: DataFrame, field_aliases: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each nonstandard ``layout``, with ``positions`` if parsed by name (-1 if missing)."""
    header_text = ltrim("line_text", lit("\ufeff"))
    position_aggs = [
        coalesce(F.min(when(col("name").isin(*names), col("index"))), lit(-1))
        for names in field_aliases
    ]
    positions = col("positions")
    n_matched = size(array_remove("positions", -1))
    parse_by_name = 2 * n_matched > len(field_aliases)
    layout = (
        when(n_matched == len(field_aliases), "reordered")
        .when(parse_by_name, "partial")
        .when((n_matched == 0) & col("has_number"), "no_header")
        .otherwise("unmatched")
    )
    return (
        lines_df.filter(col("line_no") == 1)
        .select(
            "*",
            posexplode(_normalize_names(split_csv_line(header_text))).alias(
                "index", "name"
            ),
        )
        .groupBy(
            "file_id", header_text.rlike(_NUMERIC_FIELD_PATTERN).alias("has_number")
        )
        .agg(array(*position_aggs).alias("positions"))
        .filter(positions != lit(list(range(1, len(field_aliases) + 1))))
        .select(
            "file_id",
            layout.alias("layout"),
            when(parse_by_name, positions).alias("positions"),
        )
    )


def _parse_header_names(lines_df: DataFrame) -> DataFrame:
    field_names = F.filter(
        split_csv_line(col("line_text")), lambda _, position: position > 0
    )
    return lines_df.filter("line_no = 1").select(
        "file_id", _normalize_names(field_names).alias("names")
    )


def _normalize_names(names: Column) -> Column:
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    return transform(names, lambda name: translate(trim(name), upper, lower))
