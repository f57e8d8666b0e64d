"""Data quality reports that surface a bad batch in the hour it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from hourmill import loans
from hourmill.functions.numeric import count_true
from hourmill.operators.conversion import cast_to_target
from hourmill.operators.quantiles import quantiles
from hourmill.operators.reshape import alias_columns
from hourmill.operators.summaries import null_profile
from hourmill.sources.line_archive import (
    find_latest_hour,
    filter_lines_by_hour,
    parse_lines,
)
from hourmill.workspace import checkpoint


def latest_hour_null_report(lines: DataFrame) -> DataFrame:
    """Report null counts per field for the latest non-empty hour of a line archive.

    Only that hour's lines are parsed.
    """
    hour = find_latest_hour(lines)
    latest_lines = lines.limit(0) if hour is None else filter_lines_by_hour(lines, hour)
    typed_df = cast_to_target(parse_lines(latest_lines, loans.FIELDS), loans.SCHEMA)
    hour_key = lit(hour).cast("string").alias("hour_key")
    return (
        null_profile(typed_df, loans.FIELDS)
        .filter(col("n_rows") > 0)
        .select("field_name", hour_key, "n_rows", "n_missing", "missing_share")
    )


def hourly_quality_report(typed_df: DataFrame) -> DataFrame:
    """Compute the main exploratory analysis metrics per hour in a single scan of the typed rows."""
    late_check_failures = [
        check.fails()
        for check in loans.ROW_CHECKS
        if check.field_name in loans.LATE_DAYS
    ]
    counts = {
        "n_rows": count("*"),
        "n_defaults": count_if(loans.LABEL),
        "n_no_income": count_if(isnull("monthly_income")),
        "n_no_dependents": count_if(isnull("dependents")),
        "n_age_zero": count_if(col("age") == 0),
        "n_implausible": count_if(count_true(late_check_failures) > 0),
    }
    by_income = checkpoint(
        typed_df.groupBy("hour_key", "monthly_income").agg(*alias_columns(counts))
    )
    n_rows = F.sum("n_rows")
    metrics = {
        "n_rows": n_rows,
        "default_rate": F.sum("n_defaults") / n_rows,
        "income_missing_share": F.sum("n_no_income") / n_rows,
        "dependents_missing_share": F.sum("n_no_dependents") / n_rows,
        "n_age_zero": F.sum("n_age_zero"),
        "n_implausible": F.sum("n_implausible"),
    }
    probabilities = {"median_income": 0.5}
    medians = quantiles(
        by_income, ["monthly_income"], probabilities, ["hour_key"], weight="n_rows"
    )
    return (
        by_income.groupBy("hour_key")
        .agg(*alias_columns(metrics))
        .join(medians.select("hour_key", "median_income"), "hour_key", "left")
    )
