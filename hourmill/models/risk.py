"""Logistic regression models for an applicant's probability of default."""

import logging
import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from hourmill import loans
from hourmill.functions.numeric import clamp, finite_or_null
from hourmill.models.linear import INTERCEPT, LinearModel
from hourmill.operators.rates import ranking_quality
from hourmill.operators.reshape import create_local_dataframe
from hourmill.sources.tables import write_table

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-5
# Light regularisation keeps sparse features from dominating the scores on small datasets.
_SCORING_REG_PARAM = 1e-4
_EXPLANATION_SCHEMA = (
    "term string, weight double, log_loss double, n_rows bigint, n_defaults bigint"
)


def build_interpretable_features() -> dict[str, Column]:
    """Build log1p features and an ``income_missing`` flag. Missing and negative values become 0."""
    features = {name: log1p(_non_negative_value(name)) for name in loans.FEATURES}
    return {**features, "income_missing": isnull("monthly_income").cast("double")}


def build_scoring_features() -> dict[str, Column]:
    """Build features that improve ranking by capping outliers and flagging sentinel codes like 98."""
    utilization = _non_negative_value("revolving_utilization")
    debt = _non_negative_value("debt_ratio")
    # Without an income, the debt ratio holds an absolute amount instead of a ratio.
    has_income = _non_negative_value("monthly_income") > 0
    features = {
        "utilization": least(utilization, lit(1.5)),
        "utilization_root": sqrt(least(utilization, lit(1.5))),
        "utilization_outlier": (utilization > 10).cast("double"),
        "age": clamp(_non_negative_value("age"), 18, 100),
        "age_unknown": (_non_negative_value("age") == 0).cast("double"),
        "debt_ratio": when(has_income, least(debt, lit(2.0))).otherwise(0.0),
        "has_income": has_income.cast("double"),
    }
    for name in (
        "monthly_income",
        "open_credit_lines",
        "real_estate_loans",
        "dependents",
    ):
        features[name] = log1p(_non_negative_value(name))
    for name, days in loans.LATE_DAYS.items():
        is_sentinel = _non_negative_value(name) * days > loans.HORIZON_DAYS
        features[name] = when(is_sentinel, 0.0).otherwise(
            log1p(_non_negative_value(name))
        )
        features[f"{name}_code"] = is_sentinel.cast("double")
    return features


def explain_default_risk(applicants: DataFrame, model_path: str) -> DataFrame:
    """Fit and save an unregularised model using ``build_interpretable_features``.

    Returns each ``term`` and ``weight`` with the training set's ``log_loss``, ``n_rows`` and
    ``n_defaults``. If either class is absent, no model is saved and the result is empty.
    """
    spark = applicants.sparkSession
    n_rows, n_defaults = _count_labels(applicants)
    if not 0 < n_defaults < n_rows:
        return create_local_dataframe(spark, [], _EXPLANATION_SCHEMA)
    features = build_interpretable_features()
    model = _fit(applicants, features, penalty=0)
    model.save(spark, model_path)

    label = col(loans.LABEL)
    log_odds = model.weighted_sum(features)
    neg_margin = when(label, -log_odds).when(~label, log_odds)
    # Numerically stable softplus: computes ln(1 + e^x) without overflow.
    loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
    log_loss = applicants.agg(avg(loss)).first()[0]
    rows = [
        (*term_weight, log_loss, n_rows, n_defaults)
        for term_weight in model.weights.items()
    ]
    return create_local_dataframe(spark, rows, _EXPLANATION_SCHEMA)


def train_scorer(applicants: DataFrame) -> LinearModel:
    """Fit the scoring model using ``build_scoring_features``.

    Falls back to a smoothed base rate if either class is absent.
    """
    n_rows, n_defaults = _count_labels(applicants)
    if not 0 < n_defaults < n_rows:
        return LinearModel(
            {INTERCEPT: math.log((n_defaults + 1) / (n_rows - n_defaults + 1))}
        )
    return _fit(applicants, build_scoring_features(), _SCORING_REG_PARAM)


def risk(model: LinearModel) -> Column:
    """Return a typed row's probability of default, using a model from ``train_scorer``."""
    return 1 / (1 + exp(-model.weighted_sum(build_scoring_features())))


def score_new_applicants(
    applicants: DataFrame, landing: DataFrame, output: str
) -> DataFrame:
    """Train on the loaded table and score the landing rows from files not yet loaded.

    Writes ``model``, then ``scores`` computed with the saved model, then ``ranking_quality`` with
    the ROC AUC of the labelled rows. Returns the scores.
    """
    spark = applicants.sparkSession
    train_scorer(applicants).save(spark, f"{output}/model")
    model = LinearModel.load(spark, f"{output}/model")

    scored_df = loans.get_unloaded_rows(landing, applicants).withColumn(
        "risk", risk(model)
    )
    scores = write_table(
        scored_df.select(*loans.ROW_KEY, loans.LABEL, "risk"), f"{output}/scores"
    )
    auc_df = write_table(
        ranking_quality(scores, "risk", loans.LABEL), f"{output}/ranking_quality"
    )
    log.info("area under the ROC curve: %s", auc_df.first().auc)
    return scores


def _non_negative_value(name: str) -> Column:
    return greatest(finite_or_null(name), lit(0.0))


def _count_labels(applicants: DataFrame) -> tuple[int, int]:
    """Return the number of labelled rows and the number of defaults."""
    n_rows, n_defaults = applicants.agg(
        count(loans.LABEL), count_if(loans.LABEL)
    ).first()
    return n_rows, n_defaults


def _fit(
    applicants: DataFrame, features: Mapping[str, Column], penalty: float
) -> LinearModel:
    estimator = LogisticRegression(
        regParam=penalty, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    return LinearModel.fit(estimator, applicants, features, loans.LABEL)
