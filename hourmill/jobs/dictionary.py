"""Generate the data dictionary for the applicant table."""

from pyspark.sql import DataFrame

from hourmill import loans
from hourmill.operators.reshape import create_local_dataframe
from hourmill.operators.summaries import column_profile
from hourmill.sources import files

# Maps each field name to its unit and description.
FIELD_DESCRIPTIONS = {
    "serious_dlqin2yrs": (
        "Y/N",
        "Whether the applicant fell 90 or more days behind: a default",
    ),
    "revolving_utilization": (
        "Percentage",
        "How much of the unsecured credit limits is in use",
    ),
    "age": ("Integer", "How many years old the applicant is"),
    "late_30_59": (
        "Integer",
        "Episodes of being 30 to 59 days behind, within two years",
    ),
    "debt_ratio": (
        "Percentage",
        "What the applicant must pay each month, relative to income",
    ),
    "monthly_income": ("Dollars", "What the applicant earns in a month"),
    "open_credit_lines": ("Integer", "Loans and credit lines that are still running"),
    "late_90": ("Integer", "Episodes of being 90 or more days behind"),
    "real_estate_loans": (
        "Integer",
        "Loans and credit lines that are secured on property",
    ),
    "late_60_89": (
        "Integer",
        "Episodes of being 60 to 89 days behind, within two years",
    ),
    "dependents": ("Integer", "Other people whom the applicant supports"),
}

_DICTIONARY_SCHEMA = (
    "field_name string, field_position int, sender_name string, data_type string, unit string, "
    "description string, n_missing bigint, min_value double, max_value double"
)


def publish_data_dictionary(applicants: DataFrame, output_path: str) -> DataFrame:
    """Return each field's metadata and observed range, and write them to a new Markdown file."""
    profile = column_profile(
        loans.normalize_field_names(applicants).select(*loans.FIELDS)
    ).collect()
    entries = [
        (
            name,
            position,
            loans.SOURCE_NAME_BY_FIELD[name],
            dtype,
            *FIELD_DESCRIPTIONS[name],
            n_missing,
            min_value,
            max_value,
        )
        for name, position, dtype, _, n_missing, _, min_value, max_value in profile
    ]
    dictionary = create_local_dataframe(
        applicants.sparkSession, entries, _DICTIONARY_SCHEMA
    )
    rows = [dictionary.columns, ["---"] * len(dictionary.columns), *entries]
    markdown_table = "".join(
        f"| {' | '.join(map(_format_cell, row))} |\n" for row in rows
    )
    files.write_text(
        applicants.sparkSession, output_path, f"# Loan applicants\n\n{markdown_table}"
    )
    return dictionary


def _format_cell(value: object) -> str:
    return (
        ""
        if value is None
        else f"{value:.10g}" if isinstance(value, float) else str(value)
    )
