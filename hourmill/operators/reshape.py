"""Reshaping between wide format (one column per field) and long format (one row per field)."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from hourmill.functions.numeric import column, finite_or_null


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def aggregate_per_field(
    df: DataFrame,
    fields: Iterable[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all fields in one scan and return one row per group and ``field_name``.

    ``build_aggregates`` returns the named aggregates for one field. Without grouping columns,
    every field gets a row even if the input is empty.
    """
    structs = [
        struct(lit(name).alias("field_name"), *alias_columns(build_aggregates(name)))
        for name in fields
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("rows")).select(*by, inline("rows"))
    )


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot fields into ``field_name`` and ``value``, which is a finite double or null."""
    numeric_df = df.select(
        *keep_cols, *(finite_or_null(name).alias(name) for name in fields)
    )
    return numeric_df.unpivot(
        list(keep_cols), list(map(column, fields)), "field_name", "value"
    )


def unpivot_non_null(
    df: DataFrame, fields: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_fields`` and drop rows with a null ``value``."""
    return unpivot_fields(df, fields, keep_cols).where(col("value").isNotNull())


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows and a DDL schema string.

    Using Arrow embeds the data in the query plan; a plain list would start Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
