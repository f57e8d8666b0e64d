"""Test that string casting follows the documented rules. The edge-case inputs are synthetic."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from hourmill import loans
from hourmill.functions.casting import parse_as
from hourmill.operators import conversion
from hourmill.operators.reshape import create_local_dataframe
from tests.support import landing_row, collect_sorted_rows, table


def parse_all(spark, texts, data_type):
    df = create_local_dataframe(spark, zip(texts), "text string")
    return dict(df.select("text", parse_as(col("text"), data_type)).collect())


def test_parses_integers(spark):
    expected = {
        "7": 7,
        " 7 ": 7,
        "+4": 4,
        "007": 7,
        "5.": 5,
        "1e+05": 100000,
        "2.5": 3,
        "-2.5": -3,
        "2.4" + "9" * 60: 2,
        "0e99": 0,
        "1e-999999999999": 0,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483647.5", "3000000000", "1e2147483647", "1e99999999999"]
        ),
        **dict.fromkeys(
            [None, "", " ", "NA", "NaN", "5,400", "45%", "４２", "7\t", "7\n", "1d"]
        ),
    }
    assert parse_all(spark, expected, IntegerType()) == expected


def test_parses_floats(spark):
    expected = {
        ".5": 0.5,
        " 0.25 ": 0.25,
        "-2.4E3": -2400.0,
        "0.1": float(np.float32(0.1)),
        "3.4e38": float(np.float32(3.4e38)),
        "1e-60": 0.0,
        **dict.fromkeys(
            ["1e+60", "-1e+60", "Inf", "Infinity", "NaN", "1f", "0x1p3", "0,37", "."]
        ),
    }
    assert parse_all(spark, expected, FloatType()) == expected


def test_parses_booleans(spark):
    expected = {
        **dict.fromkeys(["1", "Y", "y", " 1 "], True),
        **dict.fromkeys(["0", "N", "n", "0 "], False),
        **dict.fromkeys(["2", "true", "yes", "1.0", "01", "NA", "", None]),
    }
    assert parse_all(spark, expected, BooleanType()) == expected


@pytest.mark.parametrize(("data_type", "bits"), [(IntegerType(), 32), (LongType(), 64)])
def test_parsing_random_strings_matches_decimal_reference(spark, data_type, bits):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return None
        number = Decimal(text.strip())
        if number and number.adjusted() > 20:
            return None
        rounded = int(number.to_integral_value(ROUND_HALF_UP))
        return rounded if -(2 ** (bits - 1)) <= rounded < 2 ** (bits - 1) else None

    rng = random.Random(3)
    texts = {
        "".join(rng.choices("00014559.e+- ", k=rng.randint(1, 12)))
        for _ in range(20_000)
    }
    assert parse_all(spark, texts, data_type) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="date"):
        parse_as(col("text"), DateType())


def test_na_to_null_supports_substring_and_exact_matching(spark):
    df = create_local_dataframe(spark, zip(["NA", "BANANA", "na", ""]), "text string")
    substring_match_df = conversion.na_to_null(df, ["text"])
    exact_match_df = conversion.na_to_null(df, ["text"], exact=True)
    assert [row.text for row in substring_match_df.collect()] == [None, None, "na", ""]
    assert [row.text for row in exact_match_df.collect()] == [None, "BANANA", "na", ""]


def test_strict_cast_accepts_missing_values(spark):
    raw_df = table(
        spark, "loan_landing", [landing_row(1, 1, "2023010109", age="NA", late_90=None)]
    )
    typed_df = conversion.cast_to_target(raw_df, loans.SCHEMA, strict=True)
    assert collect_sorted_rows(typed_df.select("age", "late_90", "debt_ratio")) == [
        (None, None, 0.5)
    ]


@pytest.mark.parametrize("field", ["serious_dlqin2yrs", "debt_ratio", "dependents"])
def test_strict_cast_error_includes_field_name(spark, field):
    raw_df = table(
        spark, "loan_landing", [landing_row(1, 1, "2023010109", **{field: "two"})]
    )
    with pytest.raises(SparkRuntimeException, match=f"field {field} is not a valid"):
        conversion.cast_to_target(raw_df, loans.SCHEMA, strict=True).collect()


def test_supports_source_column_names(spark):
    name = "NumberOfTime30-59DaysPastDueNotWorse"
    schema = StructType([StructField(name, IntegerType())])
    raw_df = create_local_dataframe(
        spark, [("3", "x"), ("NA", "y")], f"`{name}` string, Branch string"
    )
    typed_df = conversion.cast_to_target(
        conversion.drop_columns(raw_df, [" branch", "other"]), schema
    )
    assert collect_sorted_rows(typed_df) == [(3,), (None,)]
