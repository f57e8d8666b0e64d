"""Tests that exact quantiles match NumPy across a range of distributions."""

import numpy as np
import pyarrow as pa
import pytest

from hourmill.operators import joins
from hourmill.operators.quantiles import compute_equal_frequency_cuts, quantiles
from hourmill.operators.reshape import create_local_dataframe
from hourmill.operators.trimming import trim_until_stable
from tests.support import assert_same_rows

PROBABILITIES = {"low": 0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "high": 1}


def sample_distributions(n=5000):
    rng = np.random.default_rng(5)
    return {
        "both_signs": rng.normal(0, 1000, n),
        "one_hot_value": np.where(rng.random(n) < 0.4, 1.0001, rng.normal(1, 0.001, n)),
        "neighbouring_doubles": 1 + rng.integers(0, 50, n) * np.finfo(float).eps,
        "nested_clusters": 1.7e15 + np.floor(10 ** rng.uniform(0, 11, n)),
        "extreme_magnitudes": rng.choice(
            [-1e150, -5e-324, -0.0, 0.0, 5e-324, 1e150], n
        ),
        "largest_integers": (2**31 - 1 - rng.integers(0, 10**6, n)).astype("int32"),
        "constant": np.full(n, 0.1, dtype="float32"),
    }


def test_quantiles_match_numpy_across_distributions(spark):
    columns = sample_distributions()
    df = spark.createDataFrame(pa.table(columns)).repartition(7)
    actual = {
        row[0]: row[2:] for row in quantiles(df, list(columns), PROBABILITIES).collect()
    }
    for name, values in columns.items():
        expected = np.quantile(values.astype(float), list(PROBABILITIES.values()))
        np.testing.assert_array_max_ulp(actual[name], expected, maxulp=1)


def test_equal_frequency_cuts_are_observed_values(spark):
    columns = sample_distributions(1237)
    cuts = compute_equal_frequency_cuts(
        spark.createDataFrame(pa.table(columns)), list(columns), 10
    )
    ranks = [-(-k * 1237 // 10) - 1 for k in range(1, 10)]
    assert cuts == {
        name: np.sort(values)[ranks].tolist() for name, values in columns.items()
    }


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_grouped_quantiles_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    values = sample_distributions()["one_hot_value"]
    groups = {"large": values[:4000], None: values[4000:-1], "single": values[-1:]}
    rows = [
        (group, float(value))
        for group, group_values in groups.items()
        for value in group_values
    ]
    invalid_rows = [("large", np.nan), ("large", np.inf), ("without values", None)]
    df = create_local_dataframe(spark, rows + invalid_rows, "name string, x double")

    actual_df = quantiles(df, ["x"], PROBABILITIES, by=["name"])

    assert_same_rows(
        actual_df.collect(),
        [
            (
                group,
                "x",
                len(group_values),
                *np.quantile(group_values, list(PROBABILITIES.values())).tolist(),
            )
            for group, group_values in groups.items()
        ],
    )


def test_quantiles_reject_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(spark.range(3), ["id"], {"p": 1.5})


def test_trimming_matches_iterative_iqr_filtering(spark):
    columns = {
        **sample_distributions(),
        "heavy_tails": np.random.default_rng(1).standard_cauchy(5000) ** 3,
    }
    del columns["neighbouring_doubles"]
    expected = []
    for name, values in columns.items():
        values = values.astype(float)
        step = 0
        n_removed = None
        while n_removed != 0:
            p25, p75 = np.quantile(values, [0.25, 0.75]).tolist()
            lower_bound = p25 - 1.5 * (p75 - p25)
            upper_bound = p75 + 1.5 * (p75 - p25)
            inliers = values[(values >= lower_bound) & (values <= upper_bound)]
            step = step + 1
            n_removed = len(values) - len(inliers)
            expected.append(
                (name, step, len(values), n_removed, lower_bound, upper_bound)
            )
            values = inliers

    steps_df = trim_until_stable(
        spark.createDataFrame(pa.table(columns)), list(columns)
    )

    assert_same_rows(steps_df.collect(), expected)
