"""Missing-value imputation. Fill values are fitted once and applied as literals, without a shuffle."""

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    min_by,
    split,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from hourmill.functions.numeric import (
    clamp,
    column,
    double_literal,
    count_true,
    round_to_int,
    deterministic_normal,
    finite_or_null,
    row_hash,
)
from hourmill.operators.quantiles import QUARTILES, quantiles
from hourmill.operators.reshape import (
    unpivot_fields,
    aggregate_per_field,
    unpivot_non_null,
    create_local_dataframe,
)
from hourmill.operators.summaries import describe
from hourmill.workspace import checkpoint

FILLS_SCHEMA = "field_name string, statistic string, replaces double, fill_value double"


class FillRule(NamedTuple):
    """A rule that replaces a field's missing values, or one sentinel value, with a statistic."""

    field_name: str
    statistic: Literal["median", "mode"]
    replaces: float | None = None


class Fill(NamedTuple):
    """A rule with its fitted fill value, which is None if the field had no values."""

    field_name: str
    statistic: str
    replaces: float | None
    fill_value: float | None

    def applies(self) -> Column:
        """Return a predicate matching the rows to impute. Never evaluates to null."""
        if self.fill_value is None:
            return lit(False)
        return finite_or_null(self.field_name).eqNullSafe(double_literal(self.replaces))


def fit_fills(
    df: DataFrame,
    rules: Sequence[FillRule],
    quartiles: Mapping[str, Row] | None = None,
    weight: str | None = None,
) -> list[Fill]:
    """Compute each rule's exact statistic over the field's finite values, including sentinels.

    Medians are reused from ``quartiles`` if provided, and are rounded half away from zero for
    integer fields. Ties for the mode are broken by smallest value.
    """
    median_fields, mode_fields = (
        sorted({rule.field_name for rule in rules if rule.statistic == statistic})
        for statistic in ("median", "mode")
    )
    if quartiles is None and median_fields:
        medians = quantiles(df, median_fields, {"p50": 0.5}, weight=weight)
        quartiles = {row.field_name: row for row in medians.collect()}
    fill_values = {
        "median": {
            name: _round_if_integral(df, name, row.p50)
            for name, row in (quartiles or {}).items()
        },
        "mode": _compute_modes(df, mode_fields, weight) if mode_fields else {},
    }
    return [
        Fill(*rule, fill_values[rule.statistic].get(rule.field_name)) for rule in rules
    ]


def apply_fills(df: DataFrame, fills: Sequence[Fill]) -> DataFrame:
    """Apply fills to a batch or streaming DataFrame, counting them per row in ``n_imputed``."""
    n_imputed = count_true(fill.applies() for fill in fills)
    return df.withColumns(
        {**_build_fill_expressions(df, fills), "n_imputed": n_imputed}
    )


def fills_to_dataframe(spark: SparkSession, fills: Iterable[Fill]) -> DataFrame:
    """Convert fills to a DataFrame with ``FILLS_SCHEMA`` for storage."""
    return create_local_dataframe(spark, fills, FILLS_SCHEMA)


def impute_median(df: DataFrame, field: str) -> DataFrame:
    """Fill a field's missing values with its median, flagging the rows in ``imputed``."""
    return _impute(df, FillRule(field, "median"))


def impute_mode(df: DataFrame, field: str) -> DataFrame:
    """Fill a field's missing values with its mode, flagging the rows in ``imputed``."""
    return _impute(df, FillRule(field, "mode"))


def replace_with_median(df: DataFrame, field: str, sentinel: float = 0) -> DataFrame:
    """Replace a sentinel value with the field's median, flagging the rows in ``imputed``."""
    return _impute(df, FillRule(field, "median", sentinel))


def impute_normal(
    df: DataFrame,
    field: str,
    output_col: str,
    seed: int = 0,
    minimum: float | None = None,
) -> DataFrame:
    """Copy the field to ``output_col``, sampling missing values from a fitted normal distribution.

    Each sample depends only on the seed and the row's content, so it is stable across partitioning
    and task retries. Samples are flagged in ``imputed`` and may be negative without a ``minimum``.
    """
    value = finite_or_null(field)
    mean, stddev = df.agg(avg(value), coalesce(stddev_samp(value), lit(0.0))).first()
    sample = double_literal(mean) + stddev * deterministic_normal(
        row_hash(df.columns, seed)
    )
    if minimum is not None:
        sample = clamp(sample, minimum, math.inf)
    data_type = df.schema[field].dataType
    sample = (
        round_to_int(sample)
        if isinstance(data_type, IntegralType)
        else sample.cast(data_type)
    )
    is_imputed = value.isNull() & lit(mean is not None)
    filled = when(is_imputed, sample).otherwise(column(field))
    return df.withColumns(
        {output_col: filled, "imputed": _imputed_flag(df, is_imputed)}
    )


def imputation_impact(df: DataFrame, rules: Sequence[FillRule]) -> DataFrame:
    """Compare each field's mean, standard deviation and exact quartiles before and after imputation.

    Returns one row per imputed field and ``stage``. All statistics are derived from a frequency
    table built in a single scan.
    """
    fields = sorted({rule.field_name for rule in rules})
    counts = checkpoint(
        unpivot_fields(df, fields).groupBy("field_name", "value").count()
    )
    is_field = {name: col("counted_field") == name for name in fields}
    frequencies = counts.toDF("counted_field", "counted_value", "frequency")
    for name in fields:
        value = when(is_field[name], col("counted_value")).cast(
            df.schema[name].dataType
        )
        frequencies = frequencies.withColumn(name, value)
    fills = fit_fills(frequencies, rules, weight="frequency")
    stage_cols, imputed_flags = {}, {}
    for name, filled in _build_fill_expressions(frequencies, fills).items():
        stage_cols |= {
            f"before:{name}": column(name),
            f"after:{name}": when(is_field[name], filled),
        }
        n_applied = count_true(
            fill.applies() for fill in fills if fill.field_name == name
        )
        imputed_flags |= {
            f"before:{name}": lit(False),
            f"after:{name}": is_field[name] & (n_applied > 0),
        }

    def count_imputed(stage_col: str) -> dict[str, Column]:
        return {
            "n_imputed": zeroifnull(
                F.sum(when(imputed_flags[stage_col], col("frequency")))
            )
        }

    summary_df = describe(
        frequencies.withColumns(stage_cols), list(stage_cols), weight="frequency"
    )
    stage, field = (split("field_name", ":", 2)[part] for part in (0, 1))
    statistics = ["n_imputed", "n_present", "mean_value", "std_value", *QUARTILES]
    return (
        aggregate_per_field(frequencies, stage_cols, count_imputed)
        .join(summary_df, "field_name")
        .select(field.alias("field_name"), stage.alias("stage"), *statistics)
    )


def _impute(df: DataFrame, rule: FillRule) -> DataFrame:
    [fill] = fit_fills(df, [rule])
    return df.withColumns(
        {
            **_build_fill_expressions(df, [fill]),
            "imputed": _imputed_flag(df, fill.applies()),
        }
    )


def _imputed_flag(df: DataFrame, is_imputed: Column) -> Column:
    """Build the ``imputed`` flag, preserving it for rows imputed by an earlier step."""
    return is_imputed | col("imputed") if "imputed" in df.columns else is_imputed


def _build_fill_expressions(df: DataFrame, fills: Sequence[Fill]) -> dict[str, Column]:
    columns: dict[str, Column] = {}
    for fill in fills:
        name = fill.field_name
        value = double_literal(fill.fill_value).cast(df.schema[name].dataType)
        columns[name] = when(fill.applies(), value).otherwise(
            columns.get(name, column(name))
        )
    return columns


def _round_if_integral(df: DataFrame, field: str, median: float) -> float:
    if isinstance(df.schema[field].dataType, IntegralType):
        return float(Decimal(median).to_integral_value(ROUND_HALF_UP))
    return median


def _compute_modes(
    df: DataFrame, fields: Sequence[str], weight: str | None
) -> dict[str, float]:
    # Avoid Spark's mode(), which would hold a field's whole frequency table in one task.
    grouped = unpivot_non_null(df, fields, [weight] if weight else []).groupBy(
        "field_name", "value"
    )
    frequencies = grouped.agg((F.sum(weight) if weight else count("*")).alias("count"))
    mode = min_by("value", struct(-col("count"), "value"))
    return dict(frequencies.groupBy("field_name").agg(mode).collect())
