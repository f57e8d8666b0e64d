"""Distribution of a binary label, overall and by group.

The default rate is the number of rows labelled 1 divided by all rows, so unlabelled rows lower it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    isnull,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from hourmill.functions.numeric import finite_or_null
from hourmill.operators.quantiles import binned_values, compute_equal_frequency_cuts
from hourmill.operators.ranking import running_total
from hourmill.workspace import checkpoint_with_metrics

_PRIOR_ROWS = 10


def default_rate_aggregates(label: str) -> list[Column]:
    """Return the aggregate expressions ``n_rows``, ``n_defaults`` and ``default_rate``."""
    n_rows = count("*")
    n_defaults = count_if(col(label).cast("int") == 1)
    return [
        n_rows.alias("n_rows"),
        n_defaults.alias("n_defaults"),
        try_divide(n_defaults, n_rows).alias("default_rate"),
    ]


def with_label_value(df: DataFrame, label: str) -> DataFrame:
    """Drop unlabelled rows and add the label as 0 or 1 in ``label_value``."""
    return df.filter(col(label).isNotNull()).withColumn(
        "label_value", col(label).cast("int")
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Compute each class's row count and share of the labelled rows."""
    value = col(label).cast("int")
    class_counts = array(count_if(value == 0), count_if(value == 1))
    return (
        df.agg(class_counts.alias("sizes"), count(value).alias("n_labelled"))
        .select(posexplode("sizes").alias("label_value", "n_rows"), "n_labelled")
        .filter(col("n_rows") > 0)
        .withColumn("class_share", col("n_rows") / col("n_labelled"))
        .drop("n_labelled")
    )


def positive_rate(df: DataFrame, label: str) -> DataFrame:
    """Compute the overall default rate as a single row."""
    n_rows, n_defaults, rate = default_rate_aggregates(label)
    return df.agg(
        n_rows, n_defaults, count_if(isnull(label)).alias("n_unlabelled"), rate
    )


def rate_by_band(df: DataFrame, field: str, label: str, width: int = 10) -> DataFrame:
    """Compute the default rate per equal-width band of a field, keyed by ``band_start``."""
    band = floor(finite_or_null(field) / width) * width
    return (
        df.filter(band.isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(*default_rate_aggregates(label))
    )


def rate_by_decile(df: DataFrame, fields: Sequence[str], label: str) -> DataFrame:
    """Compute the default rate per field and decile (1 to 10), with missing values as decile 0."""
    min_max = [F.min("value").alias("min_value"), F.max("value").alias("max_value")]
    deciles = _assign_deciles(df, fields, label).groupBy("field_name", "decile")
    return deciles.agg(*min_max, *default_rate_aggregates(label))


def information_value(df: DataFrame, fields: Sequence[str], label: str) -> DataFrame:
    """Compute each field's information value (IV) over its deciles and a missing-value bin.

    Credit scorecards use IV for feature selection: below 0.02 is not predictive and above 0.3 is
    strong. Unlike correlation, it is robust to outliers and sentinel values. Each class is smoothed
    with ten pseudo-counts, distributed like all labelled rows, to limit spurious signal from a
    rare class. The value is null unless both classes are present.
    """
    field_window = Window.partitionBy("field_name")
    good = col("good")
    bad = col("bad")

    def smoothed_share(n: Column) -> Column:
        pseudo_count = _PRIOR_ROWS * (good + bad) / F.sum(good + bad).over(field_window)
        total = F.sum(n).over(field_window)
        return when(total > 0, (n + pseudo_count) / (total + _PRIOR_ROWS))

    return (
        with_label_value(_assign_deciles(df, fields, label), label)
        .groupBy("field_name", "decile")
        .agg(
            F.sum(1 - col("label_value")).alias("good"),
            F.sum("label_value").alias("bad"),
        )
        .withColumns({"good": smoothed_share(good), "bad": smoothed_share(bad)})
        .groupBy("field_name")
        .agg(
            count("*").alias("n_bins"),
            F.sum((bad - good) * log(bad / good)).alias("information_value"),
        )
    )


def calibration(df: DataFrame, probability: str, label: str) -> DataFrame:
    """Compare predicted and observed rates per predicted probability decile of labelled rows."""
    n_rows, n_defaults, _ = default_rate_aggregates(label)
    observed = col("n_defaults") / col("n_rows")
    return (
        _assign_deciles(df.dropna(subset=label), [probability], label)
        .groupBy("decile")
        .agg(
            n_rows,
            n_defaults,
            F.min("value").alias(f"min_{probability}"),
            F.max("value").alias(f"max_{probability}"),
            avg("value").alias("predicted_rate"),
        )
        .withColumns(
            {"observed_rate": observed, "gap": col("predicted_rate") - observed}
        )
    )


def missing_patterns(df: DataFrame, fields: Sequence[str], label: str) -> DataFrame:
    """Compute the row count and default rate for each observed combination of missing fields."""
    missing_flags = [finite_or_null(name).isNull().alias(name) for name in fields]
    missing_fields = concat_ws(",", *(when(col(name), name) for name in fields))
    counts = df.groupBy(*missing_flags).agg(*default_rate_aggregates(label))
    patterns, metrics = checkpoint_with_metrics(counts, total=F.sum("n_rows"))
    return patterns.select(
        when(missing_fields == "", "none")
        .otherwise(missing_fields)
        .alias("missing_fields"),
        "n_rows",
        (col("n_rows") / (metrics["total"] or 1)).alias("row_share"),
        "default_rate",
    )


def ranking_quality(df: DataFrame, score: str, label: str) -> DataFrame:
    """Compute the exact ROC AUC over the labelled rows, counting tied pairs as 0.5.

    ``auc`` is null unless both classes are present.
    """
    positives = col("positives")
    negatives = col("negatives")
    value = col("label_value")
    per_score = (
        with_label_value(df, label)
        .groupBy(score)
        .agg(F.sum(value).alias("positives"), F.sum(1 - value).alias("negatives"))
    )
    ranked = running_total(per_score, "negatives_so_far", negatives, [], [score])
    u_statistic = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    return ranked.agg(
        coalesce(F.sum(positives + negatives), lit(0)).alias("n_labelled"),
        try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )


def _assign_deciles(df: DataFrame, fields: Sequence[str], label: str) -> DataFrame:
    """Return one row per input row and ``field_name``, with the label, ``value`` and ``decile``.

    A value greater than s of the n values is in decile 1 + floor(10s/n). That is one more than the
    number of decile cuts below it, so nine exact cuts avoid having to rank all rows.
    """
    values = binned_values(df, compute_equal_frequency_cuts(df, fields, 10), [label])
    return values.withColumn("decile", coalesce(col("bin") + 1, lit(0)))
