"""Bounded-size sketches that can be persisted and merged in any order.

Each scan task produces one sketch per field, and a large scan has a million tasks. Sketches are
therefore merged in two stages: in parallel into a fixed number of groups, then into one sketch.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    substring,
    when,
)

from hourmill.functions.numeric import finite_or_null
from hourmill.operators.reshape import aggregate_per_field

# KLL quantile sketch sizes, with their rank error at 99% confidence.
COMPACT_SKETCH_SIZE = 800  # 0.35% rank error, about 20 KB
PRECISE_SKETCH_SIZE = 10_000  # 0.03% rank error, about 240 KB

MERGE_GROUP_COLUMN = "_part"
_N_MERGE_GROUPS = 512

# The count error of a frequent-items sketch with m counters is less than this factor times n/m.
_COUNTER_ERROR_FACTOR = 3.5


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add ``MERGE_GROUP_COLUMN``, the grouping key for the first merge stage."""
    return df.withColumn(MERGE_GROUP_COLUMN, spark_partition_id() % _N_MERGE_GROUPS)


def build_quantile_sketches(
    df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    size: int = PRECISE_SKETCH_SIZE,
) -> DataFrame:
    """Build a KLL sketch (``summary``) of the finite values for each group and field."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {"summary": kll_sketch_agg_double(finite_or_null(name), size)}

    return merge_sketches(
        aggregate_per_field(
            with_merge_group(df), fields, build_aggs, [*by, MERGE_GROUP_COLUMN]
        ),
        by,
    )


def merge_sketches(sketches_df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Merge each field's sketches to the coarser grain given by ``by``."""
    merged_sketch = kll_merge_agg_double("summary")
    return sketches_df.groupBy(*by, "field_name").agg(merged_sketch.alias("summary"))


def estimate_quantiles(
    sketches_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Replace each sketch with its exact count (``n_present``) and estimated quantiles."""
    n_present = kll_sketch_get_n_double("summary")
    estimates = {
        name: when(n_present > 0, kll_sketch_get_quantile_double("summary", lit(p)))
        for name, p in probabilities.items()
    }
    return sketches_df.withColumns({"n_present": n_present, **estimates}).drop(
        "summary"
    )


def daily_quantiles(
    hourly_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles per ``day_key`` and overall from sketches keyed by ``hour_key``."""
    day_key = substring("hour_key", 1, len("YYYYMMDD"))
    daily_df = merge_sketches(
        hourly_df, [lit("day").alias("grain"), day_key.alias("day_key")]
    )
    total_df = merge_sketches(
        hourly_df, [lit("total").alias("grain"), lit("ALL").alias("day_key")]
    )
    return estimate_quantiles(daily_df.union(total_df), probabilities)


def frequent_items(
    df: DataFrame, column: str, min_share: float, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return values whose estimated ``n_rows`` is at least ``min_share`` of the group's ``n_total``.

    The estimation error is less than ``error * n_total``. Each group yields at most
    ``1 / min_share`` rows.
    """
    n_counters = lit(math.ceil(_COUNTER_ERROR_FACTOR / error))
    partial_sketch = call_function("approx_top_k_accumulate", col(column), n_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(1 / min_share))
    )
    return (
        with_merge_group(df)
        .groupBy(*by, MERGE_GROUP_COLUMN)
        .agg(partial_sketch.alias("sketch"), count("*").alias("n_total"))
        # Group by a literal so empty input yields no groups; Spark cannot combine zero sketches.
        .groupBy(*by, lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(*by, inline(top_items).alias(column, "n_rows"), "n_total")
        .filter(col("n_rows") >= min_share * col("n_total"))
    )
