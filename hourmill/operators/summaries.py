"""Summary statistics with one row per field.

Unless noted otherwise, booleans are treated as 0/1, and null, NaN and infinite values as missing.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    skewness,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from hourmill.functions.numeric import column, finite_or_null
from hourmill.operators import sketches
from hourmill.operators.conversion import get_floating_point_columns
from hourmill.operators.quantiles import QUARTILES, quantiles
from hourmill.operators.reshape import (
    alias_columns,
    aggregate_per_field,
    unpivot_non_null,
    create_local_dataframe,
)

_DESCRIBE_COLUMNS = (
    "n_present",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15


def moments(value: Column) -> dict[str, Column]:
    """Return aggregate expressions for count, mean, sample standard deviation, min and max."""
    return {
        "n_present": count(value),
        "mean_value": avg(value),
        "std_value": stddev_samp(value),
        "min_value": F.min(value),
        "max_value": F.max(value),
    }


def describe(
    df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles in about two scans."""
    stats_df = quantiles(df, fields, QUARTILES, by, weight, with_moments=True)
    if not by:
        all_fields_df = create_local_dataframe(
            df.sparkSession, zip(fields), "field_name string"
        )
        stats_df = all_fields_df.join(broadcast(stats_df), "field_name", "left").fillna(
            0, "n_present"
        )
    return stats_df.select(*by, "field_name", *_DESCRIBE_COLUMNS)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, row and missing counts, mean, min and max."""
    dtypes = dict(df.dtypes)

    def build_aggs(name: str) -> dict[str, Column]:
        stats = moments(finite_or_null(name))
        return {
            "column_position": lit(df.columns.index(name) + 1),
            "data_type": lit(dtypes[name]),
            "n_rows": count("*"),
            "n_missing": count("*") - stats["n_present"],
            **{stat: stats[stat] for stat in ("mean_value", "min_value", "max_value")},
        }

    return aggregate_per_field(df, df.columns, build_aggs).withColumnRenamed(
        "field_name", "column_name"
    )


def describe_approx(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ``describe`` statistics in one scan, with approximate quartiles and ``n_distinct``."""
    value = col("value")
    partial_aggs_df = (
        sketches.with_merge_group(unpivot_non_null(df, fields))
        .groupBy("field_name", sketches.MERGE_GROUP_COLUMN)
        .agg(
            *alias_columns(moments(value)),
            kll_sketch_agg_double(value, sketches.PRECISE_SKETCH_SIZE).alias("summary"),
            hll_sketch_agg(xxhash64(value), _DISTINCT_SKETCH_BITS).alias("distinct"),
        )
    )
    # A merge group's sum of squared deviations from the field mean is its within-group sum of
    # squares plus a correction for the difference between the two means.
    n = col("n_present")
    mean = col("mean_value")
    field_window = Window.partitionBy("field_name")
    field_mean = F.sum(n * mean).over(field_window) / F.sum(n).over(field_window)
    sum_squares = (n - 1) * coalesce(col("std_value") ** 2, lit(0)) + n * (
        mean - field_mean
    ) ** 2
    merged_df = (
        partial_aggs_df.withColumn("squares", sum_squares)
        .groupBy("field_name")
        .agg(
            (F.sum(n * mean) / F.sum(n)).alias("mean_value"),
            sqrt(try_divide(F.sum("squares"), F.sum(n) - 1)).alias("std_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_double("summary").alias("summary"),
            hll_sketch_estimate(hll_union_agg("distinct")).alias("n_distinct"),
        )
    )
    return (
        create_local_dataframe(df.sparkSession, zip(fields), "field_name string")
        .join(sketches.estimate_quantiles(merged_df, QUARTILES), "field_name", "left")
        .fillna(0, ["n_present", "n_distinct"])
        .select("field_name", *_DESCRIBE_COLUMNS, "n_distinct")
    )


def skew_profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the mean, exact median and population skewness (null for a constant field)."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = finite_or_null(name)
        skew = when(F.min(value) < F.max(value), skewness(value))
        return {"n_present": count(value), "mean_value": avg(value), "skew": skew}

    medians_df = quantiles(df, fields, {"median_value": 0.5}).drop("n_present")
    return (
        aggregate_per_field(df, fields, build_aggs)
        .join(medians_df, "field_name", "left")
        .select("field_name", "n_present", "mean_value", "median_value", "skew")
    )


def null_profile(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and fraction of null or NaN values. Infinities are not considered missing."""
    float_columns = get_floating_point_columns(df)

    def build_aggs(name: str) -> dict[str, Column]:
        value = column(name)
        is_missing = (
            isnull(value) | isnan(value) if name in float_columns else isnull(value)
        )
        return {"n_rows": count("*"), "n_missing": count_if(is_missing)}

    counts_df = aggregate_per_field(df, fields, build_aggs, by)
    return counts_df.withColumn("missing_share", try_divide("n_missing", "n_rows"))


def dtype_profile(df: DataFrame) -> DataFrame:
    """Return each column's type, its kind (numerical or categorical) and the count of that kind."""
    kinds = [
        (
            "numerical"
            if isinstance(field.dataType, NumericType | BooleanType)
            else "categorical"
        )
        for field in df.schema
    ]
    kind_counts = Counter(kinds)
    rows = [
        (name, position, data_type, kind, kind_counts[kind])
        for position, ((name, data_type), kind) in enumerate(
            zip(df.dtypes, kinds), start=1
        )
    ]
    schema = "field_name string, field_position int, data_type string, kind string, n_of_kind int"
    return create_local_dataframe(df.sparkSession, rows, schema)


def correlation_matrix(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of fields over rows where both are present.

    The correlation is null if either field is constant on those rows. The table is scanned once,
    and each task shuffles one row per pair of fields.
    """
    pairs = list(combinations(range(len(fields)), 2))
    x_index, y_index = (lit(list(indices))[col("pair")] for indices in zip(*pairs))
    values = col("values")
    x = col("x")
    y = col("y")
    # Compare min and max because rounding can give a constant field a tiny nonzero variance.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    correlations_df = (
        df.select(array(*(finite_or_null(name) for name in fields)).alias("values"))
        .select(values, explode(lit(list(range(len(pairs))))).alias("pair"))
        .select("pair", values[x_index].alias("x"), values[y_index].alias("y"))
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("pair")
        .agg(count("*").alias("n_pairs"), when(both_vary, pearson).alias("correlation"))
    )
    pair_rows = [
        (pair_id, fields[a], fields[b]) for pair_id, (a, b) in enumerate(pairs)
    ]
    all_pairs_df = create_local_dataframe(
        df.sparkSession, pair_rows, "pair int, field_a string, field_b string"
    )
    return (
        all_pairs_df.join(correlations_df, "pair", "left")
        .fillna(0, "n_pairs")
        .drop("pair")
    )
