"""Schema, validation rules and cleaning rules for the loan-applicant feed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hourmill.functions.hours import hour_key_from_parts
from hourmill.operators.conversion import cast_to_target, resolve_column_names
from hourmill.operators.imputation import FillRule
from hourmill.operators.joins import join_lookup
from hourmill.operators.quality import Limits, RowCheck

# The fields in file order: column name, target type and source header name.
_FIELD_SPECS = (
    ("serious_dlqin2yrs", BooleanType(), "SeriousDlqin2yrs"),
    ("revolving_utilization", FloatType(), "RevolvingUtilizationOfUnsecuredLines"),
    ("age", IntegerType(), "age"),
    ("late_30_59", IntegerType(), "NumberOfTime30-59DaysPastDueNotWorse"),
    ("debt_ratio", FloatType(), "DebtRatio"),
    ("monthly_income", IntegerType(), "MonthlyIncome"),
    ("open_credit_lines", IntegerType(), "NumberOfOpenCreditLinesAndLoans"),
    ("late_90", IntegerType(), "NumberOfTimes90DaysLate"),
    ("real_estate_loans", IntegerType(), "NumberRealEstateLoansOrLines"),
    ("late_60_89", IntegerType(), "NumberOfTime60-89DaysPastDueNotWorse"),
    ("dependents", IntegerType(), "NumberOfDependents"),
)

SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type, _ in _FIELD_SPECS]
)
FIELDS = tuple(SCHEMA.names)
HEADER_NAMES = tuple(header for _, _, header in _FIELD_SPECS)
SOURCE_NAME_BY_FIELD = dict(zip(FIELDS, HEADER_NAMES))

# The feed schema plus lineage columns that record where each row came from.
SCHEMA_WITH_LINEAGE = StructType(
    [
        StructField("file_id", LongType()),
        StructField("row_no", LongType()),
        StructField("hour_key", StringType()),
        *SCHEMA,
    ]
)
ROW_KEY = ("file_id", "row_no")
LINEAGE_COLUMNS = (*ROW_KEY, "hour_key")

LABEL = "serious_dlqin2yrs"
FEATURES = tuple(name for name in FIELDS if name != LABEL)

# Fields profiled in more detail by the exploratory analysis.
SKEWED_FIELDS = ("revolving_utilization", "debt_ratio", "monthly_income")
HISTOGRAM_FIELDS = ("age", "open_credit_lines")
COUNTED_FIELDS = ("open_credit_lines", "real_estate_loans", "dependents")
BAR_CHART_FIELDS = ("real_estate_loans", "dependents")
BAR_CHART_CAP = 10
DRIFT_FIELDS = ("age", "revolving_utilization", "monthly_income")

# The late-payment counts cover two years; each delinquency lasts at least this many days.
HORIZON_DAYS = 730
LATE_DAYS = {"late_30_59": 30, "late_60_89": 60, "late_90": 90}

PLAUSIBLE_RANGES = {
    **dict.fromkeys(FEATURES, Limits(low=0)),
    "revolving_utilization": Limits(0, 1),
    "age": Limits(1, 120),
}

# Checks for impossible (not just unusual) values. A failing row is rejected or raises an alert.
ROW_CHECKS = (
    RowCheck("age", Limits(low=1), "bad_age"),
    *(
        RowCheck(name, Limits(high=HORIZON_DAYS // days), "implausible_late")
        for name, days in LATE_DAYS.items()
    ),
)

# Cleaning rules recommended by the exploratory analysis.
OUTLIER_FIELD = "revolving_utilization"
FILL_RULES = (
    FillRule("monthly_income", "median"),
    FillRule("age", "median", replaces=0),
    FillRule("dependents", "mode"),
)


def to_text_rows(landing: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``LINEAGE_COLUMNS``, the raw text fields and any extra columns from landing rows."""
    return landing.select(
        *ROW_KEY, hour_key_from_parts().alias("hour_key"), *FIELDS, *extra_columns
    )


def to_typed_rows(landing: DataFrame) -> DataFrame:
    """Cast landing rows to ``SCHEMA_WITH_LINEAGE``; ``NA`` and unparseable text become null."""
    return cast_to_target(to_text_rows(landing), SCHEMA)


def get_unloaded_rows(landing: DataFrame, applicants: DataFrame) -> DataFrame:
    """Return the typed landing rows whose ``file_id`` is not yet in ``applicants``."""
    loaded_file_ids = applicants.select("file_id").distinct()
    return to_typed_rows(
        join_lookup(landing, loaded_file_ids, ["file_id"], "left_anti")
    )


def normalize_field_names(df: DataFrame) -> DataFrame:
    """Rename a typed table's columns to ``FIELDS``, accepting canonical or source header names."""
    column_by_field = resolve_column_names(df.columns, FIELDS, SOURCE_NAME_BY_FIELD)
    return df.withColumnsRenamed(
        {column: field for field, column in column_by_field.items()}
    )
