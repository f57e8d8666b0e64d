"""Test that sketch estimates stay within their documented error bounds of the exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, sqrt, when

from hourmill import loans
from hourmill.operators import frequencies, summaries
from hourmill.operators.quantiles import QUARTILES
from hourmill.plans import profiling
from tests.support import read_applicants_as_doubles, assert_same_rows


def assert_ranks_within(row, probabilities, values, rank_error):
    estimates = [row[name] for name in probabilities]
    assert row.n_present == len(values)
    if not len(values):
        assert estimates == [None] * len(estimates)
        return
    assert values.min() <= estimates[0] and estimates[-1] <= values.max()
    assert estimates == sorted(estimates)
    for estimate, p in zip(estimates, probabilities.values()):
        assert (values < estimate).sum() <= (p + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (p - rank_error) * len(values) - 1


def assert_profile_matches(row, values):
    assert_ranks_within(row, QUARTILES, values, 0.001)
    exact_stats = [values.mean(), values.std(), values.min(), values.max()]
    assert_same_rows(
        [(row.mean_value, row.std_value, row.min_value, row.max_value)],
        [[None if math.isnan(stat) else float(stat) for stat in exact_stats]],
    )
    assert abs(row.n_distinct - values.nunique()) <= max(2, 0.05 * values.nunique())


def assert_finds_spikes(rows, values):
    counts, n = values.value_counts(), len(values)
    assert set(counts.index[counts >= 0.005 * n]) <= {row.field_value for row in rows}
    for row in rows:
        assert row.n_present == n and counts[row.field_value] >= 0.004 * n
        assert abs(row.n_rows - counts[row.field_value]) <= 0.001 * n


def test_describe_approx(spark, data_dir):
    applicants_pdf = read_applicants_as_doubles(data_dir)
    rows = profiling.describe_approx(spark, data_dir).collect()
    assert sorted(row.field_name for row in rows) == sorted(loans.FIELDS)
    for row in rows:
        assert_profile_matches(row, applicants_pdf[row.field_name].dropna())


def test_box_stats_approx(spark, data_dir):
    applicants_pdf = read_applicants_as_doubles(data_dir)
    rows = profiling.box_stats_approx(spark, data_dir).collect()
    assert [row.field_name for row in rows] == list(loans.SKEWED_FIELDS)
    for row in rows:
        values = applicants_pdf[row.field_name].dropna()
        assert_ranks_within(row, QUARTILES, values, 0.001)
        if len(values):
            lower_fence = row.p25 - 1.5 * row.iqr
            upper_fence = row.p75 + 1.5 * row.iqr
            inliers = values[values.between(lower_fence, upper_fence)]
            outlier_counts = (
                (values < lower_fence).sum(),
                (values > upper_fence).sum(),
            )
            assert row[5:] == (
                row.p75 - row.p25,
                inliers.min(),
                inliers.max(),
                *outlier_counts,
            )
        else:
            assert row[5:] == (None, None, None, 0, 0)


def test_frequent_values_approx(spark, data_dir):
    rows = profiling.frequent_values_approx(spark, data_dir).collect()
    for name in loans.SKEWED_FIELDS:
        values = read_applicants_as_doubles(data_dir)[name].dropna()
        assert_finds_spikes([row for row in rows if row.field_name == name], values)


def test_daily_quantiles_from_summaries(spark, data_dir):
    applicants_pdf = read_applicants_as_doubles(data_dir)
    days = pd.read_parquet(f"{data_dir}/loan_applicants.parquet")["hour_key"].str[:8]
    groups = {("day", day): applicants_pdf[days == day] for day in days.unique()}
    if len(applicants_pdf):
        groups["total", "ALL"] = applicants_pdf

    rows = profiling.daily_quantiles_from_summaries(spark, data_dir).collect()

    keys = [(*group, name) for group in groups for name in loans.SKEWED_FIELDS]
    assert sorted(row[:3] for row in rows) == sorted(keys)
    for row in rows:
        values = groups[row.grain, row.day_key][row.field_name].dropna()
        assert_ranks_within(row, {**QUARTILES, "p95": 0.95}, values, 0.02)


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a DataFrame that far exceeds sketch capacity and whose distribution varies by partition."""
    id_col = col("id")
    skewed_col = (
        when(id_col % 200 == 0, 0.5)
        .when(id_col % 251 == 0, 0.25)
        .otherwise(sqrt(id_col))
    )
    return spark.range(1_000_000, numPartitions=13).select(
        (1e9 + id_col).alias("rising"),
        skewed_col.alias("spiky"),
        when(id_col == 5, 3.0).alias("single"),
        lit(np.nan).alias("empty"),
    )


def test_merges_sketches_across_partitions(many_tasks):
    input_pdf = many_tasks.toArrow().to_pandas()
    for row in summaries.describe_approx(many_tasks, many_tasks.columns).collect():
        assert_profile_matches(row, input_pdf[row.field_name].dropna())
    heavy_hitters = frequencies.frequent_values(many_tasks, ["spiky"]).collect()
    assert [row.field_value for row in heavy_hitters] == [0.5]
    assert_finds_spikes(heavy_hitters, input_pdf["spiky"])
