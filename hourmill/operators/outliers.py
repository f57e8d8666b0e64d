"""Outlier detection using the interquartile range (IQR) rule, also known as Tukey's fences."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, when

from hourmill.functions.numeric import double_literal, finite_or_null
from hourmill.operators.quantiles import QUARTILES, field_quartiles
from hourmill.operators.reshape import aggregate_per_field

# Distance from a quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


class Fences(NamedTuple):
    """Inclusive lower and upper bounds for non-outlier values."""

    low: float = -math.inf
    high: float = math.inf

    @classmethod
    def around(
        cls, p25: float, p75: float, multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        """Build fences from the first and third quartiles."""
        return cls(p25 - multiplier * (p75 - p25), p75 + multiplier * (p75 - p25))

    @classmethod
    def of(cls, quartiles: Row | None, multiplier: float = IQR_MULTIPLIER) -> "Fences":
        """The fences for a field's ``p25`` and ``p75``. A field without values has no outliers."""
        return (
            cls.around(quartiles.p25, quartiles.p75, multiplier) if quartiles else cls()
        )


def box_stats(
    df: DataFrame,
    fields: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    exact: bool = True,
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per field.

    Whiskers are the extreme values within the fences. If ``exact`` is false, the quartiles are
    estimated with a sketch and the other statistics are computed exactly from those estimates.
    """
    quartiles_by_field = field_quartiles(df, fields, exact)

    def build_aggregates(name: str) -> dict[str, Column]:
        quartiles = quartiles_by_field.get(name)
        value = finite_or_null(name)
        fences = Fences.of(quartiles, multiplier)
        literals = {
            key: double_literal(quartiles[key] if quartiles else None)
            for key in QUARTILES
        }
        inlier = when(value.between(*fences), value)
        return {
            "n_present": count(value),
            **literals,
            "iqr": literals["p75"] - literals["p25"],
            "whisker_low": F.min(inlier),
            "whisker_high": F.max(inlier),
            "n_below": count_if(value < fences.low),
            "n_above": count_if(value > fences.high),
        }

    return aggregate_per_field(df, fields, build_aggregates)


def compute_fences(
    df: DataFrame, field: str, multiplier: float = IQR_MULTIPLIER
) -> Fences:
    """Compute a field's fences from its exact quartiles."""
    return Fences.of(field_quartiles(df, [field]).get(field), multiplier)


def is_outlier(field: str, fences: Fences) -> Column:
    """Return whether a field has a finite value outside the fences. Never null."""
    return coalesce(~finite_or_null(field).between(*fences), lit(False))


def remove_outliers(
    df: DataFrame, field: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Drop rows where the field is an outlier, keeping rows where it is missing."""
    return df.filter(~is_outlier(field, compute_fences(df, field, multiplier)))
