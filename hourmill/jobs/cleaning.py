"""Cleaning jobs that produce analysis-ready tables. Each writes to a new output directory."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if

from hourmill import loans
from hourmill.operators.imputation import apply_fills, fills_to_dataframe, fit_fills
from hourmill.operators.outliers import Fences, is_outlier
from hourmill.operators.quantiles import field_quartiles
from hourmill.operators.reconcile import require_equal_counts
from hourmill.operators.reshape import create_local_dataframe
from hourmill.operators.summaries import describe, null_profile
from hourmill.sources.landing import LandingArea
from hourmill.sources.tables import write_table
from hourmill.workspace import run_concurrently

log = logging.getLogger(__name__)


def clean_applicants(applicants_df: DataFrame, output: str) -> DataFrame:
    """Impute missing values and zero ages, drop utilization outliers, and return ``cleaned``.

    All statistics are computed on the unmodified input and written to ``fill_values`` and
    ``outlier_limits``. ``row_counts`` records how many rows were read, dropped and written. Source
    column names are preserved if the input uses them. The input is scanned four times.
    """
    spark = applicants_df.sparkSession
    original_columns = applicants_df.columns
    applicants_df = loans.normalize_field_names(applicants_df)
    median_rules = [rule for rule in loans.FILL_RULES if rule.statistic == "median"]
    quartile_fields = sorted(
        {loans.OUTLIER_FIELD, *(rule.field_name for rule in median_rules)}
    )
    quartiles, mode_fills = run_concurrently(
        spark,
        lambda: field_quartiles(applicants_df, quartile_fields),
        lambda: fit_fills(
            applicants_df,
            [rule for rule in loans.FILL_RULES if rule not in median_rules],
        ),
    )
    fills = fit_fills(applicants_df, median_rules, quartiles) + mode_fills
    fences = Fences.of(quartiles.get(loans.OUTLIER_FIELD))

    should_drop = is_outlier(loans.OUTLIER_FIELD, fences)
    observation = Observation()
    observed_df = applicants_df.observe(
        observation, count("*").alias("read"), count_if(should_drop).alias("out")
    )
    imputed_df = apply_fills(observed_df.filter(~should_drop), fills)
    renamed_df = imputed_df.withColumnsRenamed(
        dict(zip(applicants_df.columns, original_columns))
    )
    limits_schema = "field_name string, fence_low double, fence_high double"
    limits_df = create_local_dataframe(
        spark, [(loans.OUTLIER_FIELD, *fences)], limits_schema
    )
    cleaned_df, *_ = run_concurrently(
        spark,
        lambda: write_table(renamed_df, f"{output}/cleaned"),
        lambda: write_table(fills_to_dataframe(spark, fills), f"{output}/fill_values"),
        lambda: write_table(limits_df, f"{output}/outlier_limits"),
    )
    row_counts = (
        observation.get["read"],
        observation.get["out"],
        observation.get["read"] - observation.get["out"],
    )
    write_table(
        create_local_dataframe(
            spark,
            [row_counts],
            "rows_read bigint, rows_dropped bigint, rows_written bigint",
        ),
        f"{output}/row_counts",
    )
    log.info("read %d rows, dropped %d and wrote %d", *row_counts)
    return cleaned_df


def files_to_clean_table(area: LandingArea, output: str) -> DataFrame:
    """Load all landing files, reconcile row counts, profile the data and impute missing values.

    Writes ``target``, ``summary``, ``null_counts``, ``fill_values`` and ``imputed``, and returns
    ``imputed``. Fails before profiling if source and target row counts differ for any hour.
    """
    landing_df = area.read()
    typed_df = loans.to_typed_rows(landing_df).select("hour_key", *loans.FIELDS)
    target_df = write_table(typed_df, f"{output}/target")
    require_equal_counts(loans.to_text_rows(landing_df), target_df, "hour_key")

    fills, *_ = run_concurrently(
        area.spark,
        lambda: fit_fills(target_df, loans.FILL_RULES),
        lambda: write_table(describe(target_df, loans.FIELDS), f"{output}/summary"),
        lambda: write_table(
            null_profile(target_df, loans.FIELDS), f"{output}/null_counts"
        ),
    )
    write_table(fills_to_dataframe(area.spark, fills), f"{output}/fill_values")
    return write_table(
        apply_fills(target_df, fills).drop("n_imputed"), f"{output}/imputed"
    )
