"""Default risk, income imputation and segmentation models for the applicants table."""

from pyspark.sql import DataFrame, SparkSession

from hourmill import loans
from hourmill.models import income, risk, segments
from hourmill.operators.rates import calibration
from hourmill.plans.inputs import read_applicants, landing
from hourmill.sources.tables import write_table
from hourmill.workspace import new_scratch_path


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an interpretable default risk model, and report each feature's effect."""
    return risk.explain_default_risk(
        read_applicants(spark, data_dir), new_scratch_path(spark, "risk_model")
    )


def score_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a default risk model on the loaded table and score applicants not yet loaded."""
    output_dir = new_scratch_path(spark, "score_new_applicants")
    return risk.score_new_applicants(
        read_applicants(spark, data_dir), landing(spark, data_dir), output_dir
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by risk decile for newly scored applicants."""
    return calibration(score_new_applicants(spark, data_dir), "risk", loans.LABEL)


def impute_income_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing income by regression on the other features and write the prediction errors."""
    imputed_df = income.impute_income(read_applicants(spark, data_dir))
    write_table(
        income.compute_prediction_errors(imputed_df),
        new_scratch_path(spark, "income_errors"),
    )
    return imputed_df


def applicant_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster applicants into ``k`` segments and compare their default rates."""
    return segments.segment_applicants(read_applicants(spark, data_dir), k)
