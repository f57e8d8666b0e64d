"""Exact quantiles without sorting the data or collecting a group in a single task.

Spark's ``percentile`` holds all distinct values of a group in one buffer. This module uses
histogram-based selection instead:

1. One scan counts the values in narrow logarithmic buckets. Cumulative counts identify the bucket
   that contains each target rank.
2. If a bucket's minimum equals its maximum, that value is the result, as is typical for count
   data. Otherwise the bucket is split into cells, and another scan counts only the values in it.

Only counts are shuffled, so skew costs nothing extra, even if one value fills a third of the table.
32-bit columns need at most two scans; tightly clustered doubles take a few more.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    floor,
    get,
    lit,
    log2,
    posexplode,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from hourmill.functions.numeric import count_true
from hourmill.operators import joins, sketches
from hourmill.operators.reshape import (
    unpivot_fields,
    alias_columns,
    create_local_dataframe,
)
from hourmill.workspace import checkpoint_with_metrics

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MOMENTS = ("mean_value", "std_value", "min_value", "max_value")

# These bound the window partition size for any input: 32-bit floats fill at most 570,000
# buckets, and a bucket of 32-bit integers has fewer distinct values than cells.
_BUCKETS_PER_DOUBLING = 1024
_CELLS_PER_BUCKET = 2**21
# Added to log2 to keep it positive for the smallest double.
_LOG2_OFFSET = 1075


def quantiles(
    df: DataFrame,
    fields: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    weight: str | None = None,
    with_moments: bool = False,
) -> DataFrame:
    """Compute exact quantiles, interpolated linearly at position p(n-1) of the n finite values.

    Returns one row per group and ``field_name`` that has values, with ``n_present`` and one column
    for each entry of ``probabilities``. ``weight`` names an optional frequency weight column.
    ``with_moments`` adds ``MOMENTS`` from the same scans and includes fields without values.
    """

    def bounding_ranks(n: Column) -> list[Column]:
        return [fn(p * (n - 1)) for p in probabilities.values() for fn in (floor, ceil)]

    def interpolate(index: int, p: float) -> Column:
        position = p * (col("n_present") - 1)
        lower = col("values")[2 * index]
        upper = col("values")[2 * index + 1]
        return lower + (upper - lower) * (position - floor(position))

    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError("probabilities must lie between 0 and 1")
    columns = {
        name: interpolate(i, p) for i, (name, p) in enumerate(probabilities.items())
    }
    rank_values = values_at_ranks(df, fields, bounding_ranks, by, weight, with_moments)
    return rank_values.withColumns(columns).drop("values")


def field_quartiles(
    df: DataFrame, fields: Sequence[str], exact: bool = True
) -> dict[str, Row]:
    """Collect ``p25``, ``p50`` and ``p75`` for each field that has values, for use as literals."""
    if exact:
        result = quantiles(df, fields)
    else:
        result = sketches.estimate_quantiles(
            sketches.build_quantile_sketches(df, fields), QUARTILES
        )
    return {row.field_name: row for row in result.collect() if row.n_present}


def compute_equal_frequency_cuts(
    df: DataFrame, fields: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return each field's values at ranks ceil(kn/bins) for k = 1 to bins - 1; empty if n is 0."""

    def cut_ranks(n: Column) -> list[Column]:
        return [call_function("div", k * n - 1, lit(bins)) for k in range(1, bins)]

    cuts = dict(
        values_at_ranks(df, fields, cut_ranks).select("field_name", "values").collect()
    )
    return {name: cuts.get(name, []) for name in fields}


def binned_values(
    df: DataFrame, cuts: Mapping[str, Sequence[float]], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_fields`` and add ``bin``, the number of cuts strictly below the value."""
    # One row per field.
    cuts_df = create_local_dataframe(
        df.sparkSession, cuts.items(), "field_name string, cuts array<double>"
    )
    value = col("value")
    max_cuts = max(map(len, cuts.values()))
    n_below = count_true(value > get("cuts", index) for index in range(max_cuts))
    return (
        unpivot_fields(df, list(cuts), keep_cols)
        .join(F.broadcast(cuts_df), "field_name")
        .withColumn("bin", when(value.isNotNull(), n_below))
        .drop("cuts")
    )


def values_at_ranks(
    df: DataFrame,
    fields: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
    by: Sequence[str] = (),
    weight: str | None = None,
    with_moments: bool = False,
) -> DataFrame:
    """Select values by their zero-based rank among the finite values of each group and field.

    ``ranks_fn`` maps the value count to the target ranks. The result has the grouping columns,
    ``field_name``, ``n_present`` and the array ``values``, in the order of the target ranks.
    """
    keys = [*by, "field_name"]
    stat_cols = ["n_present", *(MOMENTS if with_moments else ())]
    ranks = ranks_fn(col("n_present"))
    unresolved = ~col("low").eqNullSafe(col("high"))
    values = _bucketize_values(df, fields, by, weight)
    if with_moments:
        buckets = _buckets_with_moments(values, keys, weighted=weight is not None)
    else:
        buckets = _aggregate_buckets(values.dropna(subset="value"), keys)

    # Each search row locates the target for `slot` by its `rank` among the values in [low, high].
    candidates = buckets.select("*", posexplode(array(*ranks)).alias("slot", "rank"))
    searches = _select_range_containing_rank(candidates, [*keys, *stat_cols])
    while True:
        searches, metrics = checkpoint_with_metrics(
            searches,
            fields=collect_set(when(unresolved, col("field_name"))),
            few=joins.fits_broadcast(searches),
        )
        if not metrics["fields"]:
            break
        values = _bucketize_values(df, sorted(metrics["fields"]), by, weight)
        narrowed = _narrow_searches(
            values, keys, stat_cols, searches.filter(unresolved), metrics["few"]
        )
        searches = searches.filter(~unresolved).unionByName(narrowed)

    results = [
        F.max(when(col("slot") == slot, col("low"))) for slot in range(len(ranks))
    ]
    return searches.groupBy(*keys, *stat_cols).agg(array(*results).alias("values"))


def _bucketize_values(
    df: DataFrame, fields: Sequence[str], by: Sequence[str], weight: str | None
) -> DataFrame:
    """Assign each value an order-preserving logarithmic ``bucket`` and a frequency weight ``n``."""
    value = col("value")
    magnitude = (log2(F.abs(value)) + _LOG2_OFFSET) * _BUCKETS_PER_DOUBLING
    bucket = coalesce(floor(signum(value) * magnitude), lit(0))
    n = when(value.isNull(), 0).otherwise(col(weight) if weight else 1)
    values = unpivot_fields(df, fields, [*by, weight] if weight else by)
    return values.select(*by, "field_name", value, bucket.alias("bucket"), n.alias("n"))


def _aggregate_buckets(
    values: DataFrame, keys: list[str], **extra_aggs: Column
) -> DataFrame:
    buckets = values.groupBy(*keys, "bucket").agg(
        F.sum("n").alias("n"), *_min_max_aggregates(), *alias_columns(extra_aggs)
    )
    return buckets.withColumns(
        {
            "n_present": F.sum("n").over(Window.partitionBy(*keys)),
            "before": _count_before(keys),
        }
    )


def _buckets_with_moments(
    values: DataFrame, keys: list[str], weighted: bool
) -> DataFrame:
    """Build buckets with per-field ``MOMENTS`` from within- and between-bucket sums of squares."""
    n = col("n")
    value = col("value")
    field_window = Window.partitionBy(*keys)
    ss_within = F.sum(n) * var_pop(value)
    if weighted:
        # Shift values by the bucket edge to keep the squares small and avoid precision loss.
        exponent = F.abs("bucket") / _BUCKETS_PER_DOUBLING - _LOG2_OFFSET
        shifted = value - signum("bucket") * F.pow(2, exponent)
        ss_raw = F.sum(n * shifted * shifted) - try_divide(
            F.sum(n * shifted) ** 2, F.sum(n)
        )
        ss_within = when(
            (F.min(value) < F.max(value)) & (ss_raw > 0), ss_raw
        ).otherwise(0)
    buckets = _aggregate_buckets(values, keys, total=F.sum(n * value), within=ss_within)
    stats = {
        "mean_value": try_divide(
            F.sum("total").over(field_window), F.sum(n).over(field_window)
        ),
        "min_value": F.min("low").over(field_window),
        "max_value": F.max("high").over(field_window),
    }
    ss_total = col("within") + n * (try_divide("total", n) - col("mean_value")) ** 2
    variance = try_divide(F.sum(ss_total).over(field_window), col("n_present") - 1)
    return buckets.withColumns(stats).withColumn("std_value", sqrt(variance))


def _narrow_searches(
    values: DataFrame,
    keys: list[str],
    stat_cols: list[str],
    searches: DataFrame,
    broadcast: bool,
) -> DataFrame:
    if broadcast:
        searches = F.broadcast(searches)
    else:
        # Pre-aggregate equal values before the shuffle, so a frequent value cannot overload a task.
        values = values.groupBy(*keys, "bucket", "value").agg(F.sum("n").alias("n"))
    value = col("value")
    low = col("low")
    high = col("high")
    cell = floor((value - low) / (high - low) * _CELLS_PER_BUCKET)
    cells = (
        joins.join_on(values, searches, [*keys, "bucket"], "inner")
        .filter(value.between(low, high))
        .groupBy(*keys, *stat_cols, "slot", "rank", "bucket", cell.alias("cell"))
        .agg(F.sum("n").alias("n"), *_min_max_aggregates())
    )
    candidates = cells.withColumn("before", _count_before([*keys, "slot"]))
    return _select_range_containing_rank(candidates, [*keys, *stat_cols])


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("low"), F.max("value").alias("high")]


def _count_before(keys: list[str]) -> Column:
    window = Window.partitionBy(*keys).orderBy("low")
    return F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col("n")


def _select_range_containing_rank(ranges: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Keep the range containing each search's rank, or its single empty range if it has no data."""
    return (
        ranges.withColumn("rank", col("rank") - col("before"))
        .filter(col("rank").between(0, col("n") - 1) | (col("n_present") == 0))
        .select(*keep_cols, "slot", "rank", "bucket", "low", "high")
    )
