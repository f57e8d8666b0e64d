"""Tests for data profiling against pandas and NumPy, whose results analysts expect."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hourmill import loans
from hourmill.jobs.exploration import explore_applicants
from hourmill.operators import histograms, imputation, summaries
from hourmill.operators.reshape import create_local_dataframe
from hourmill.plans import inputs, profiling
from tests.support import (
    read_applicants_as_doubles,
    assert_same_rows,
    collect_sorted_rows,
)


def test_describe_matches_pandas(spark, sample_dir):
    actual = profiling.describe(spark, sample_dir).toPandas().set_index("field_name")
    expected = read_applicants_as_doubles(sample_dir).describe().T
    np.testing.assert_allclose(actual.loc[expected.index], expected, rtol=1e-10)


@pytest.mark.parametrize("bins", [None, 7])
def test_histograms_match_numpy(spark, bins):
    rng = np.random.default_rng(2)
    columns = {
        "bell": rng.normal(50, 15, 3001),
        "long_tail": rng.lognormal(0, 3, 3001),
        "few_integers": rng.integers(0, 4, 3001),
    }
    actual_df = histograms.histogram(
        spark.createDataFrame(pa.table(columns)), list(columns), bins=bins
    )
    expected = []
    for name, values in columns.items():
        counts, edges = (
            array.tolist() for array in np.histogram(values, bins or "auto")
        )
        expected += [(name, i, edges[i], edges[i + 1], n) for i, n in enumerate(counts)]
    assert_same_rows(actual_df.collect(), expected)


def test_histogram_supports_per_group_and_shared_bins(spark):
    df = create_local_dataframe(
        spark, [("a", 0), ("a", 4), ("b", 4)], "name string, x int"
    )
    per_group_bins_df = histograms.histogram(df, ["x"], ["name"], bins=2).where(
        "name = 'b'"
    )
    shared_bins_df = histograms.histogram(
        df, ["x"], ["name"], 2, shared_bins=True
    ).where("name = 'b'")
    assert collect_sorted_rows(per_group_bins_df) == [("b", "x", 0, 3.5, 4.5, 1)]
    assert collect_sorted_rows(shared_bins_df) == [
        ("b", "x", 0, 0, 2, 0),
        ("b", "x", 1, 2, 4, 1),
    ]


def test_constant_column_has_null_skewness_and_correlation(spark):
    df = spark.range(1001, numPartitions=7).selectExpr("id", "0.1D AS constant")
    assert summaries.skew_profile(df, ["constant"]).first().skew is None
    assert (
        summaries.correlation_matrix(df, ["id", "constant"]).first().correlation is None
    )


@pytest.mark.parametrize(
    ("kind", "values", "fill"),
    [("int", [2, 3], 3), ("int", [-2, -3], -3), ("float", [2, 3], 2.5)],
)
def test_integer_median_rounds_half_away_from_zero(spark, kind, values, fill):
    df = create_local_dataframe(spark, zip([*values, None]), f"x {kind}")
    assert collect_sorted_rows(imputation.impute_median(df, "x").where("imputed")) == [
        (fill, True)
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_local_dataframe(
        spark, zip([5, 5, -1, -1, 0, None, None, None]), "x int"
    )
    assert (
        collect_sorted_rows(imputation.impute_mode(df, "x").where("imputed"))
        == [(-1, True)] * 3
    )


@pytest.mark.parametrize("impute", [imputation.impute_median, imputation.impute_mode])
def test_all_null_column_is_not_imputed(spark, impute):
    assert collect_sorted_rows(
        impute(create_local_dataframe(spark, [(None,)], "x int"), "x")
    ) == [(None, False)]


def test_exploration_writes_report_and_supporting_tables(spark, awkward_dir, tmp_path):
    report_df = explore_applicants(
        inputs.read_applicants(spark, awkward_dir), str(tmp_path)
    )

    assert len(pd.read_parquet(tmp_path / "report")) == report_df.count()
    assert len(pd.read_parquet(tmp_path / "column_types")) == len(loans.FIELDS)
    queries_by_output = {
        "preview": profiling.preview,
        "histograms": profiling.histogram,
        "age_histograms_by_class": profiling.histogram_by_class,
        "bar_charts": profiling.capped_counts,
    }
    for name, query in queries_by_output.items():
        expected_df = query(spark, awkward_dir)
        stored_df = spark.read.parquet(f"{tmp_path}/{name}").select(expected_df.columns)
        assert_same_rows(stored_df.collect(), expected_df.collect())
