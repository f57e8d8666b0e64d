"""Data cleaning recommended by the analysis, as individual steps and end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession

from hourmill import loans
from hourmill.jobs import cleaning
from hourmill.operators import imputation, outliers, trimming
from hourmill.plans.inputs import read_applicants, restore_landing_area
from hourmill.workspace import new_scratch_path


def clean_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values, replace age 0, drop utilization outliers and write the result."""
    output_dir = new_scratch_path(spark, "clean_applicants")
    return cleaning.clean_applicants(read_applicants(spark, data_dir), output_dir)


def files_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an analysis-ready table from all landed CSV files: load, reconcile, profile, impute."""
    output_dir = new_scratch_path(spark, "files_to_clean_table")
    return cleaning.files_to_clean_table(
        restore_landing_area(spark, data_dir, f"{output_dir}/landing"), output_dir
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop applicants whose credit utilization is an outlier under the IQR rule."""
    return outliers.remove_outliers(
        read_applicants(spark, data_dir), loans.OUTLIER_FIELD
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers from the skewed fields until none remain, and report each iteration."""
    return trimming.trim_until_stable(
        read_applicants(spark, data_dir), loans.SKEWED_FIELDS
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly income with the median."""
    return imputation.impute_median(read_applicants(spark, data_dir), "monthly_income")


def impute_normal(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Impute missing monthly income with seeded normal samples that preserve its mean and stddev."""
    applicants_df = read_applicants(spark, data_dir)
    return imputation.impute_normal(
        applicants_df, "monthly_income", "filled_income", seed
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing number of dependents with the mode."""
    return imputation.impute_mode(read_applicants(spark, data_dir), "dependents")


def replace_with_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the invalid age 0 with the median age."""
    return imputation.replace_with_median(read_applicants(spark, data_dir), "age", 0)


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the recommended imputation changes each field's mean, spread and quartiles."""
    return imputation.imputation_impact(
        read_applicants(spark, data_dir), loans.FILL_RULES
    )
