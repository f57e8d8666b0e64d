"""Iterative outlier removal using the IQR rule."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hourmill.operators.outliers import IQR_MULTIPLIER, Fences
from hourmill.operators.ranking import running_total
from hourmill.operators.reshape import unpivot_non_null, create_local_dataframe
from hourmill.workspace import new_scratch_path

_STEP_SCHEMA = (
    "field_name string, round_no int, n_start bigint, n_removed bigint, "
    "fence_low double, fence_high double"
)


def trim_until_stable(
    df: DataFrame, fields: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Apply the IQR rule to each field until no outliers remain, and report each iteration.

    The table is scanned once to build a sorted index of distinct values and their ranks. A field's
    remaining values always form a contiguous rank range. Each iteration looks up the quartiles in
    the index and counts the outliers; both queries use Parquet statistics to skip unrelated data.
    """
    index_df = _rank_values(df, fields)
    field_counts = index_df.groupBy("field_name").agg(F.max("stop")).collect()
    active_ranges = {name: range(count) for name, count in field_counts}
    report_rows, iteration = [], 0
    while active_ranges:
        iteration += 1
        fences = _compute_fences_for_ranks(index_df, active_ranges, iqr_multiplier)
        trimmed_ranges = _trim_rank_ranges(index_df, active_ranges, fences)
        for name, ranks in active_ranges.items():
            report_rows.append(
                (
                    name,
                    iteration,
                    len(ranks),
                    len(ranks) - len(trimmed_ranges[name]),
                    *fences[name],
                )
            )
        active_ranges = {
            name: retained
            for name, retained in trimmed_ranges.items()
            if retained and retained != active_ranges[name]
        }
    return create_local_dataframe(df.sparkSession, report_rows, _STEP_SCHEMA)


def _rank_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Materialize each distinct ``value`` and its rank range ``[start, stop)`` as Parquet."""
    counts_df = unpivot_non_null(df, fields).groupBy("field_name", "value").count()
    ranked_df = running_total(
        counts_df, "stop", col("count"), ["field_name"], ["value"]
    )
    ranked_df = ranked_df.withColumn("start", col("stop") - col("count"))
    path = new_scratch_path(df.sparkSession, "ranked_values")
    ranked_df.write.parquet(path)
    return df.sparkSession.read.schema(ranked_df.schema).parquet(path)


def _compute_fences_for_ranks(
    index_df: DataFrame, rank_ranges: Mapping[str, range], iqr_multiplier: float
) -> dict[str, Fences]:
    """Compute each field's IQR fences from the quartiles of the values in its rank range."""
    quartile_positions = {
        name: [ranks.start + p * (len(ranks) - 1) for p in (0.25, 0.75)]
        for name, ranks in rank_ranges.items()
    }
    # Collect at most two rows per quartile: the values on either side of its position.
    boundary_rows = index_df.filter(
        _matches_field_condition(
            (
                name,
                (col("start") <= math.ceil(position))
                & (col("stop") > math.floor(position)),
            )
            for name, positions in quartile_positions.items()
            for position in positions
        )
    ).collect()

    def get_value_at_rank(name: str, rank: int) -> float:
        return next(
            r.value
            for r in boundary_rows
            if r.field_name == name and r.start <= rank < r.stop
        )

    def interpolate_quartile(name: str, position: float) -> float:
        lower = get_value_at_rank(name, math.floor(position))
        upper = get_value_at_rank(name, math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    return {
        name: Fences.around(
            interpolate_quartile(name, q1_pos),
            interpolate_quartile(name, q3_pos),
            iqr_multiplier,
        )
        for name, (q1_pos, q3_pos) in quartile_positions.items()
    }


def _trim_rank_ranges(
    index_df: DataFrame, rank_ranges: Mapping[str, range], fences: Mapping[str, Fences]
) -> dict[str, range]:
    """Narrow each field's rank range to exclude values outside its fences."""
    value, start = col("value"), col("start")
    too_low = _matches_field_condition(
        (field, (start >= rank_ranges[field].start) & (value < fences[field].low))
        for field in rank_ranges
    )
    too_high = _matches_field_condition(
        (field, (start < rank_ranges[field].stop) & (value > fences[field].high))
        for field in rank_ranges
    )
    count_aggs = [
        F.sum(when(condition, col("count")).otherwise(0))
        for condition in (too_low, too_high)
    ]
    outlier_counts_df = (
        index_df.filter(too_low | too_high).groupBy("field_name").agg(*count_aggs)
    )
    trimmed_ranges = dict(rank_ranges)
    for name, n_low, n_high in outlier_counts_df.collect():
        trimmed_ranges[name] = range(
            rank_ranges[name].start + n_low, rank_ranges[name].stop - n_high
        )
    return trimmed_ranges


def _matches_field_condition(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Build a predicate that is true when a row meets any condition for its ``field_name``."""
    return reduce(
        or_, ((col("field_name") == name) & condition for name, condition in conditions)
    )
