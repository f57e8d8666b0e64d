"""Impute missing income from the applicant's other fields."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit

from hourmill.functions.numeric import clamp, double_literal, round_to_int
from hourmill.models.linear import LinearModel
from hourmill.operators.imputation import FillRule, fit_fills
from hourmill.operators.reshape import aggregate_per_field

INCOME = "monthly_income"
PREDICTORS = ("age", "open_credit_lines", "real_estate_loans", "dependents")

# Just enough regularization to solve the normal equations with constant or collinear features.
_REG_PARAM = 1e-8


def build_income_features() -> dict[str, Column]:
    """Build the predictors, their null indicators and squared age (income peaks in mid-life)."""
    features = {}
    for name in PREDICTORS:
        features[name] = coalesce(col(name).cast("double"), lit(0.0))
        features[f"{name}_missing"] = isnull(name).cast("double")
    return {**features, "age_squared": (clamp(features["age"], 18, 100) - 50) ** 2}


def impute_income(applicants: DataFrame) -> DataFrame:
    """Add a least-squares ``predicted_income``, and ``filled_income``, which uses it for nulls.

    ``imputed`` flags the filled rows. If every income is null, the prediction is null too.
    """
    prediction = double_literal(None)
    if not applicants.filter(col(INCOME).isNotNull()).isEmpty():
        features = build_income_features()
        estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
        prediction = LinearModel.fit(
            estimator, applicants, features, INCOME
        ).weighted_sum(features)
    return applicants.withColumn(
        "predicted_income", round_to_int(prediction)
    ).withColumns(
        {
            "filled_income": coalesce(INCOME, "predicted_income"),
            "imputed": isnull(INCOME) & col("predicted_income").isNotNull(),
        }
    )


def compute_prediction_errors(imputed: DataFrame) -> DataFrame:
    """Compute MSE and MAE against the known incomes for each ``method``: regression and median."""
    [median] = fit_fills(imputed, [FillRule(INCOME, "median")])
    predictions = {
        "regression": col("predicted_income"),
        "median": double_literal(median.fill_value),
    }

    def build_error_metrics(method: str) -> dict[str, Column]:
        error = col(INCOME).cast("double") - predictions[method]
        return {
            "n_rows": count(error),
            "mean_squared_error": avg(error * error),
            "mean_absolute_error": avg(F.abs(error)),
        }

    return aggregate_per_field(
        imputed, predictions, build_error_metrics
    ).withColumnRenamed("field_name", "method")
