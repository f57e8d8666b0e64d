"""Measure data drift against a baseline."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
)

from hourmill.operators.quantiles import binned_values, compute_equal_frequency_cuts

# Pseudocount added to every bin to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def population_stability_index(
    df: DataFrame,
    baseline: DataFrame,
    fields: Sequence[str],
    by: Sequence[str],
    bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) per group and field, as ``drift``.

    Bin edges are the baseline's exact quantiles, with an extra bin for missing values. As a rule
    of thumb, below 0.1 is stable and above 0.25 is a large shift.
    """
    cuts = compute_equal_frequency_cuts(baseline, fields, bins)
    bin_indices = range(bins + 1)

    def compute_bin_proportions(
        input_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        bin_index = coalesce("bin", lit(bins))
        total = count("*") + _SMOOTHING * len(bin_indices)
        proportions = [
            (count_if(bin_index == i) + _SMOOTHING) / total for i in bin_indices
        ]
        return (
            binned_values(input_df, cuts, group_cols)
            .groupBy(*group_cols, "field_name")
            .agg(count("*").alias("n_rows"), array(*proportions).alias("shares"))
        )

    # One row per field, so it is small enough to broadcast.
    expected_df = compute_bin_proportions(baseline, ()).select(
        "field_name", col("shares").alias("expected")
    )
    # With an empty baseline, smoothing alone gives a uniform distribution.
    uniform = array_repeat(lit(1 / len(bin_indices)), len(bin_indices))
    actual = col("shares")
    expected = coalesce("expected", uniform)
    psi = reduce(
        add,
        ((actual[i] - expected[i]) * log(actual[i] / expected[i]) for i in bin_indices),
    )
    return (
        compute_bin_proportions(df, by)
        .join(broadcast(expected_df), "field_name", "left")
        .select(*by, "field_name", "n_rows", psi.alias("drift"))
    )
