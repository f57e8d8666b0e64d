"""Tests for models and random imputation against NumPy references and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourmill import loans
from hourmill.models import income, risk, segments
from hourmill.models.linear import LinearModel
from hourmill.operators.imputation import impute_normal
from hourmill.plans import cleaning, inputs, modelling
from tests.support import (
    read_applicants_as_doubles,
    applicant_row,
    assert_same_rows,
    landing_row,
    collect_sorted_rows,
    table,
)

HOUR = "2023010109"


def create_applicants_df(spark, *row_overrides):
    rows = [
        applicant_row(1, row_no, HOUR, **overrides)
        for row_no, overrides in enumerate(row_overrides)
    ]
    return table(spark, "loan_applicants", rows)


def log_loss(features, labels, weights):
    return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).mean()


def fit_reference_weights(features, labels):
    """Fit logistic regression weights using Newton's method with a step-halving line search."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.lstsq(hessian, features.T @ (labels - probabilities))[0]
        candidates = (weights + step / 2**halvings for halvings in range(20))
        weights = min(
            candidates, key=lambda candidate: log_loss(features, labels, candidate)
        )
    return weights


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = labels.sum()
    u_statistic = ranks[labels].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / (n_positive * (~labels).sum())


def test_risk_model_minimizes_log_loss(spark, data_dir, tmp_path):
    applicants_pdf = read_applicants_as_doubles(data_dir).dropna(subset=loans.LABEL)
    labels = applicants_pdf[loans.LABEL].to_numpy()
    features = np.log1p(applicants_pdf[list(loans.FEATURES)].fillna(0).clip(lower=0))
    features = features.assign(
        intercept=1.0, income_missing=applicants_pdf["monthly_income"].isna() * 1.0
    )

    rows = risk.explain_default_risk(
        inputs.read_applicants(spark, data_dir), f"{tmp_path}/m"
    ).collect()

    assert len(rows) == (12 if len(labels) else 0)
    if rows:
        weights = {row.term: row.weight for row in rows}
        loss = log_loss(
            features.to_numpy(), labels, [weights[name] for name in features]
        )
        reference_loss = log_loss(
            features.to_numpy(),
            labels,
            fit_reference_weights(features.to_numpy(), labels),
        )
        assert loss <= reference_loss + 1e-4
        assert_same_rows(
            {row[2:] for row in rows}, [(float(loss), len(labels), int(labels.sum()))]
        )
        assert LinearModel.load(spark, f"{tmp_path}/m").weights == weights


def test_risk_model_has_finite_weights_for_separable_classes(spark, tmp_path):
    row_overrides = [
        {"serious_dlqin2yrs": age < 40, "age": age} for age in range(20, 60)
    ]
    rows = risk.explain_default_risk(
        create_applicants_df(spark, *row_overrides), f"{tmp_path}/m"
    ).collect()
    assert np.isfinite([row.weight for row in rows]).all() and rows[0].log_loss < 0.0005


def test_risk_model_requires_both_classes(spark, tmp_path):
    single_class_df = create_applicants_df(spark, {}, {"serious_dlqin2yrs": None})
    assert risk.explain_default_risk(single_class_df, f"{tmp_path}/m").isEmpty()


def test_risk_scores_outperform_utilization_baseline_on_new_applicants(
    spark, sample_dir, tmp_path
):
    train_df = inputs.read_applicants(spark, sample_dir)
    landing_df = inputs.landing(spark, sample_dir)
    holdout_df = loans.to_typed_rows(landing_df).join(train_df, "file_id", "left_anti")

    scores_df = risk.score_new_applicants(train_df, landing_df, str(tmp_path))

    assert collect_sorted_rows(scores_df.drop("risk")) == collect_sorted_rows(
        holdout_df.select(*loans.ROW_KEY, loans.LABEL)
    )
    assert scores_df.where("risk BETWEEN 0 AND 1").count() == holdout_df.count()
    model_auc, baseline_auc = (
        area_under_curve(pdf[score_col].fillna(0), pdf[loans.LABEL].to_numpy(bool))
        for df, score_col in (
            (scores_df, "risk"),
            (holdout_df, "revolving_utilization"),
        )
        for pdf in [df.dropna(subset=loans.LABEL).toPandas()]
    )
    assert model_auc > baseline_auc + 0.02
    assert pd.read_parquet(tmp_path / "ranking_quality").auc[0] == pytest.approx(
        model_auc
    )


def test_risk_scores_ignore_landing_labels_and_are_never_null(
    spark, awkward_dir, tmp_path
):
    row_overrides = [
        {"serious_dlqin2yrs": "0"},
        {"serious_dlqin2yrs": "1"},
        dict.fromkeys(loans.FIELDS),
    ]
    rows = [
        landing_row(99, row_no, HOUR, **overrides)
        for row_no, overrides in enumerate(row_overrides)
    ]
    landing_df = table(spark, "loan_landing", rows)
    training_sets = {
        "both": inputs.read_applicants(spark, awkward_dir),
        "none": create_applicants_df(spark),
    }
    for name, train_df in training_sets.items():
        scores = collect_sorted_rows(
            risk.score_new_applicants(train_df, landing_df, f"{tmp_path}/{name}")
        )
        assert scores[0][-1] == scores[1][-1] and 0 <= scores[2][-1] <= 1


def test_income_prediction_error_matches_least_squares(spark, data_dir):
    imputed_df = modelling.impute_income_regression(spark, data_dir)
    original_df = inputs.read_applicants(spark, data_dir)
    assert_same_rows(
        imputed_df.select(original_df.columns).collect(), original_df.collect()
    )

    pdf = imputed_df.toPandas().astype({"monthly_income": float})
    predictors = list(income.PREDICTORS)
    observed_pdf = pdf.dropna(subset="monthly_income")
    assert (pdf.filled_income == pdf.monthly_income.fillna(pdf.predicted_income)).all()
    assert (pdf.imputed == pdf.monthly_income.isna()).all()
    assert (pdf.groupby(predictors, dropna=False).predicted_income.nunique() == 1).all()
    if len(observed_pdf):
        features = (
            observed_pdf[predictors].fillna(0).assign(intercept=1).to_numpy(float)
        )
        ols_predictions = (
            features @ np.linalg.lstsq(features, observed_pdf.monthly_income)[0]
        )
        model_mse = (
            (observed_pdf.monthly_income - observed_pdf.predicted_income) ** 2
        ).mean()
        assert (
            model_mse
            <= 1 + 1.001 * ((observed_pdf.monthly_income - ols_predictions) ** 2).mean()
        )
        errors = {
            row.method: row
            for row in income.compute_prediction_errors(imputed_df).collect()
        }
        assert errors["regression"].mean_squared_error == pytest.approx(model_mse)
        assert (
            errors["regression"].mean_squared_error
            < errors["median"].mean_squared_error
        )


@pytest.mark.parametrize(
    ("incomes", "fill"), [([], None), ([700], 700), ([0, 0], 0), ([1000, 3000], 2000)]
)
def test_income_prediction_with_few_or_no_observations(spark, incomes, fill):
    df = create_applicants_df(
        spark, *({"monthly_income": value} for value in [None, *incomes])
    )
    null_income_row = income.impute_income(df).where("monthly_income IS NULL").first()
    assert (null_income_row.filled_income, null_income_row.imputed) == (
        fill,
        fill is not None,
    )


def test_segments_are_a_fixed_point_of_k_means(spark, data_dir):
    applicants_pdf = read_applicants_as_doubles(data_dir)
    feature_cols = [
        "age",
        "revolving_utilization",
        "monthly_income",
        "open_credit_lines",
    ]
    valid_pdf = applicants_pdf[(applicants_pdf[feature_cols] >= 0).all(axis=1)]
    points = valid_pdf[feature_cols].assign(
        revolving_utilization=valid_pdf.revolving_utilization.clip(upper=1),
        monthly_income=np.log1p(valid_pdf.monthly_income),
    )
    points = ((points - points.mean()) / points.std()).to_numpy()

    rows = modelling.applicant_segments(spark, data_dir).collect()

    assert [row.segment for row in rows] == ([1, 2, 3, 4, 5] if len(valid_pdf) else [])
    centroids = np.array([row[1:5] for row in rows])
    for index, row in enumerate(rows):
        cluster_mask = (
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == index
        )
        assert row.n_rows == cluster_mask.sum() > 0
        assert row.default_rate == pytest.approx(
            (valid_pdf[loans.LABEL][cluster_mask] == 1).mean()
        )
        assert (
            np.linalg.norm(points[cluster_mask].mean(axis=0) - centroids[index]) <= 0.05
        )


def test_segments_do_not_depend_on_partitioning(spark, awkward_dir):
    applicants_df = inputs.read_applicants(spark, awkward_dir)
    repartitioned_df = applicants_df.repartition(5, "age")
    assert_same_rows(
        *(
            segments.segment_applicants(df).collect()
            for df in (applicants_df, repartitioned_df)
        )
    )


@pytest.mark.parametrize("ages", [[30], [30, 30, 50], [30] * 500 + [31, 32, 33, 34]])
def test_low_cardinality_input_yields_one_segment_per_distinct_point(spark, ages):
    segments_df = segments.segment_applicants(
        create_applicants_df(spark, *({"age": age} for age in ages))
    )
    assert sorted(row.n_rows for row in segments_df.collect()) == sorted(
        map(ages.count, set(ages))
    )


def test_normal_imputation_preserves_mean_and_stddev(spark, sample_dir):
    pdf = cleaning.impute_normal(spark, sample_dir).toPandas()
    mean = pdf.monthly_income.mean()
    stddev = pdf.monthly_income.std()
    assert (pdf.imputed == pdf.monthly_income.isna()).all()
    assert (pdf.filled_income == pdf.monthly_income)[~pdf.imputed].all()

    samples = pdf[pdf.imputed].drop_duplicates().filled_income
    tolerance = 4 / len(samples) ** 0.5
    assert (
        abs(samples.mean() - mean) < tolerance * stddev
        and abs(samples.std() - stddev) < tolerance * stddev
    )
    assert abs(((samples - mean).abs() <= stddev).mean() - 0.683) < tolerance / 2
    assert (samples < 0).any()


def test_normal_imputation_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    def collect_imputed_rows(df, seed):
        return collect_sorted_rows(
            impute_normal(df, "monthly_income", "x", seed).select(
                *loans.LINEAGE_COLUMNS, "x"
            )
        )

    df = inputs.read_applicants(spark, awkward_dir)
    assert (
        collect_imputed_rows(df, 1)
        == collect_imputed_rows(df.repartition(5), 1)
        != collect_imputed_rows(df, 2)
    )


@pytest.mark.parametrize(("incomes", "fill"), [([], None), ([700], 700)])
def test_normal_imputation_with_one_or_no_observations(spark, incomes, fill):
    df = create_applicants_df(
        spark, *({"monthly_income": value} for value in [None, *incomes])
    )
    null_income_row = (
        impute_normal(df, "monthly_income", "x").where("monthly_income IS NULL").first()
    )
    assert (null_income_row.x, null_income_row.imputed) == (fill, fill is not None)


def test_normal_imputation_clamps_to_type_bounds_or_minimum(spark):
    incomes = [2**31 - 1, -(2**31), *[None] * 50]
    df = create_applicants_df(spark, *({"monthly_income": value} for value in incomes))
    imputed_df = impute_normal(df, "monthly_income", "x").where("imputed")
    assert imputed_df.agg(F.min("x"), F.max("x")).first() == (-(2**31), 2**31 - 1)
    non_negative_df = impute_normal(df, "monthly_income", "x", minimum=0).where(
        "imputed"
    )
    assert non_negative_df.agg(F.min("x"), F.max("x")).first() == (0, 2**31 - 1)


def test_unconverged_model_is_not_saved(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(risk, "_MAX_ITERATIONS", 2)
    applicants_df = spark.read.parquet(f"{sample_dir}/loan_applicants.parquet")
    with pytest.raises(RuntimeError, match="unfinished after 2 steps"):
        risk.explain_default_risk(applicants_df, f"{tmp_path}/model")
    assert not (tmp_path / "model").exists()
