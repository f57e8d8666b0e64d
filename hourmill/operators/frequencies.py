"""Value counts and frequent-item detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc

from hourmill.functions.numeric import column
from hourmill.operators.ranking import number_rows
from hourmill.operators.reshape import unpivot_non_null
from hourmill.operators.selection import filter_at_most
from hourmill.operators.sketches import frequent_items


def frequency_table(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each ``field_name`` and non-null ``field_value``."""
    return (
        df.unpivot([], list(map(column, fields)), "field_name", "field_value")
        .dropna(subset="field_value")
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("n_rows"))
    )


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows per non-null value and add ``frequency_rank``, breaking ties by smallest value."""
    order_by: list[Column | str] = [desc("n_rows"), "field_value"]
    return number_rows(
        frequency_table(df, fields), "frequency_rank", ["field_name"], order_by
    )


def capped_counts(df: DataFrame, fields: Sequence[str], cap: float) -> DataFrame:
    """Count rows for each value up to ``cap``, assigning ``bar_no`` in ascending value order."""
    return bars_up_to(frequency_table(df, fields), cap)


def bars_up_to(frequencies: DataFrame, cap: float) -> DataFrame:
    """Compute ``capped_counts`` from an existing ``frequency_table``."""
    filtered_df = filter_at_most(frequencies, "field_value", cap)
    return number_rows(filtered_df, "bar_no", ["field_name"], ["field_value"])


def frequent_values(
    df: DataFrame, fields: Sequence[str], share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the values that make up at least ``share`` of a field's finite values, in one scan.

    Values with a share below ``share - tolerance`` are never reported, and the error in ``n_rows``
    is less than half the tolerance. Each task shuffles one fixed-size sketch per field, regardless
    of cardinality.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("need 0 < tolerance < share <= 1")
    # Adding zero normalises -0.0 to 0.0; the sketch would otherwise count them separately.
    values = unpivot_non_null(df, fields).withColumn("field_value", col("value") + 0.0)
    max_error = tolerance / 2
    frequent_df = frequent_items(
        values, "field_value", share - max_error, max_error, ["field_name"]
    )
    return frequent_df.withColumnRenamed("n_total", "n_present")
