"""Data profiling queries for the applicants table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourmill import loans
from hourmill.jobs import dictionary, exploration
from hourmill.operators import (
    frequencies,
    histograms,
    outliers,
    rates,
    selection,
    sketches,
    summaries,
)
from hourmill.operators.quantiles import QUARTILES
from hourmill.plans.inputs import read_applicants
from hourmill.sources.tables import read_table, write_table
from hourmill.workspace import new_scratch_path


def explore_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis and write one report with its supporting outputs."""
    output_dir = new_scratch_path(spark, "explore_applicants")
    return exploration.explore_applicants(read_applicants(spark, data_dir), output_dir)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and publish each field's names, type, unit, description and observed range."""
    output_path = f"{new_scratch_path(spark, 'data_dictionary')}/dictionary.md"
    return dictionary.publish_data_dictionary(
        read_applicants(spark, data_dir), output_path
    )


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the applicants table in a deterministic order."""
    return selection.preview(
        read_applicants(spark, data_dir), n, ["hour_key", *loans.ROW_KEY]
    )


def dtype_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's data type and kind in the landing and target tables."""
    landing_types_df, target_types_df = (
        summaries.dtype_profile(
            read_table(spark, data_dir, name).select(*loans.FIELDS)
        ).select(lit(name).alias("table_name"), "*")
        for name in ("loan_landing", "loan_applicants")
    )
    return landing_types_df.union(target_types_df)


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every field."""
    return summaries.describe(read_applicants(spark, data_dir), loans.FIELDS)


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics in one scan, with approximate quartiles and distinct counts."""
    return summaries.describe_approx(read_applicants(spark, data_dir), loans.FIELDS)


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics separately for defaulted and non-defaulted applicants."""
    labelled_df = rates.with_label_value(read_applicants(spark, data_dir), loans.LABEL)
    return summaries.describe(labelled_df, loans.FEATURES, ["label_value"])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and fraction of missing values for every field."""
    return summaries.null_profile(read_applicants(spark, data_dir), loans.FIELDS)


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of each numeric field."""
    return summaries.skew_profile(read_applicants(spark, data_dir), loans.FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant fields and predictors of default."""
    return summaries.correlation_matrix(read_applicants(spark, data_dir), loans.FIELDS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric field."""
    return outliers.box_stats(read_applicants(spark, data_dir), loans.FEATURES)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the continuous fields using approximate quartiles."""
    return outliers.box_stats(
        read_applicants(spark, data_dir), loans.SKEWED_FIELDS, exact=False
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of age and open credit lines with automatic binning."""
    return histograms.histogram(
        read_applicants(spark, data_dir), loans.HISTOGRAM_FIELDS
    )


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an age histogram for each label class, binning each class independently."""
    labelled_df = rates.with_label_value(read_applicants(spark, data_dir), loans.LABEL)
    return histograms.histogram(labelled_df, ["age"], ["label_value"]).drop(
        "field_name"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked value counts for credit lines, real-estate loans and dependents."""
    return frequencies.value_counts(
        read_applicants(spark, data_dir), loans.COUNTED_FIELDS
    )


def capped_counts(
    spark: SparkSession, data_dir: str, cap: int = loans.BAR_CHART_CAP
) -> DataFrame:
    """Compute value counts up to ``cap`` for bar charts of real-estate loans and dependents."""
    return frequencies.capped_counts(
        read_applicants(spark, data_dir), loans.BAR_CHART_FIELDS, cap
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in continuous fields, such as placeholder ratios, without exact counts."""
    return frequencies.frequent_values(
        read_applicants(spark, data_dir), loans.SKEWED_FIELDS
    )


def daily_quantiles_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact hourly sketches and estimate daily and overall quantiles from them alone."""
    applicants_df = read_applicants(spark, data_dir)
    sketches_df = sketches.build_quantile_sketches(
        applicants_df, loans.SKEWED_FIELDS, ["hour_key"], sketches.COMPACT_SKETCH_SIZE
    )
    stored_sketches_df = write_table(
        sketches_df, new_scratch_path(spark, "hourly_summaries")
    )
    return sketches.daily_quantiles(stored_sketches_df, {**QUARTILES, "p95": 0.95})


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the label's class imbalance."""
    return rates.class_balance(read_applicants(spark, data_dir), loans.LABEL)


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall default rate."""
    return rates.positive_rate(read_applicants(spark, data_dir), loans.LABEL)


def rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by ten-year age band to test whether younger applicants default more."""
    return rates.rate_by_band(read_applicants(spark, data_dir), "age", loans.LABEL)


def rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by decile for skewed fields, where equal-width bins are uninformative."""
    return rates.rate_by_decile(
        read_applicants(spark, data_dir), loans.SKEWED_FIELDS, loans.LABEL
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's information value, an outlier-robust measure of predictive power."""
    return rates.information_value(
        read_applicants(spark, data_dir), loans.FEATURES, loans.LABEL
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields are missing together and how each pattern relates to default."""
    return rates.missing_patterns(
        read_applicants(spark, data_dir), loans.FEATURES, loans.LABEL
    )


def filter_class(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """Return applicants whose label equals ``value``, where 1 means they defaulted."""
    return selection.filter_class(read_applicants(spark, data_dir), loans.LABEL, value)


def filter_at_most(
    spark: SparkSession,
    data_dir: str,
    field: str = "real_estate_loans",
    cap: int = loans.BAR_CHART_CAP,
) -> DataFrame:
    """Return applicants whose value in ``field`` is at most ``cap``."""
    return selection.filter_at_most(read_applicants(spark, data_dir), field, cap)
