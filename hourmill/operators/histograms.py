"""Equal-width histograms with bins derived from the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    when,
)
from pyspark.sql.types import IntegralType

from hourmill.operators.joins import join_lookup, join_on
from hourmill.operators.quantiles import quantiles
from hourmill.operators.reshape import unpivot_non_null
from hourmill.workspace import checkpoint


def histogram(
    df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    bins: int | None = None,
    shared_bins: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Count the finite values per group and field in equal-width bins from minimum to maximum.

    Returns ``bin_no``, ``bin_low``, ``bin_high`` and ``n_rows``, including empty bins. The last bin
    includes the maximum, and a constant field gets one bin of width 1. If ``bins`` is omitted, the
    bin count is estimated from the size and spread of the data. Each group has its own bins unless
    ``shared_bins`` is set. ``weight`` names an optional column of frequency weights.
    """
    if bins is not None and bins < 1:
        raise ValueError("a histogram needs at least one bin")
    keys = [*by, "field_name"]
    spec_group_cols = () if shared_bins else by
    spec_keys = [*spec_group_cols, "field_name"]
    is_integral = col("field_name").isin(
        [name for name in fields if isinstance(df.schema[name].dataType, IntegralType)]
    )
    low, span, n_bins, bin_no = (
        col(name) for name in ("low", "span", "n_bins", "bin_no")
    )

    bin_count = _automatic_bin_count(is_integral) if bins is None else lit(bins)
    bin_specs = (
        quantiles(
            df,
            fields,
            {"low": 0, "p25": 0.25, "p75": 0.75, "high": 1},
            spec_group_cols,
            weight,
        )
        .withColumn("span", col("high") - low)
        .select(
            *spec_keys,
            low,
            span,
            when(span > 0, bin_count).otherwise(1).alias("n_bins"),
        )
    )
    values = unpivot_non_null(df, fields, [*by, weight] if weight else by)
    counts = checkpoint(
        join_lookup(values, bin_specs, spec_keys)
        .groupBy(
            *keys, low, span, n_bins, _bin_of(col("value"), is_integral).alias("bin_no")
        )
        .agg((F.sum(weight) if weight else count("*")).alias("n_rows"))
    )
    all_bins = (
        counts.select(*keys, low, span, n_bins)
        .distinct()
        .withColumn("bin_no", explode(sequence(lit(0), n_bins - 1)))
    )

    def bin_edge(index: Column) -> Column:
        return when(span > 0, low + index * span / n_bins).otherwise(low + index - 0.5)

    dense_counts = join_on(
        all_bins, counts.select(*keys, bin_no, "n_rows"), [*keys, "bin_no"], "left"
    )
    return dense_counts.select(
        *keys,
        bin_no,
        bin_edge(bin_no).alias("bin_low"),
        bin_edge(bin_no + 1).alias("bin_high"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
    )


def _automatic_bin_count(is_integral: Column) -> Column:
    """Estimate the bin count from the narrower of the Freedman-Diaconis and Sturges widths.

    Follows NumPy's ``auto`` rule. The count is capped at twice the square root of the number of
    values, and bins for integer fields are at least 1 wide.
    """
    n, span = col("n_present"), col("span")
    freedman_diaconis = 2 * (col("p75") - col("p25")) / F.pow(n, 1 / 3)
    sturges = span / (log2(n) + 1)
    width = least(greatest(freedman_diaconis, span / (2 * sqrt(n))), sturges)
    return ceil(span / greatest(width, when(is_integral, 1.0))).cast("int")


def _bin_of(value: Column, is_integral: Column) -> Column:
    offset = value - col("low")
    span = col("span")
    n_bins = col("n_bins")
    exact_index = call_function(
        "div", offset.cast("bigint") * n_bins, span.cast("bigint")
    )
    index = (
        when(span == 0, 0)
        .when(is_integral, exact_index)
        .otherwise(floor(offset * n_bins / span))
    )
    return least(index, n_bins - 1).cast("int")
