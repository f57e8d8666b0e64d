"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from hourmill import loans
from hourmill.operators.quality import with_rejection_reasons
from hourmill.plans import inputs
from hourmill.plans.index import all_queries
from tests.support import explain_plan

# The JVM interprets longer methods instead of JIT-compiling them, which is several times slower.
MAX_JIT_METHOD_BYTES = 8000


def explain_query(spark, data_dir, query_name):
    return explain_plan(all_queries()[query_name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "cast_to_target",
        "na_to_null",
        "impute_median",
        "impute_normal",
        "remove_outliers",
        "preview",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in explain_query(spark, awkward_dir, name)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("read_hour", "EqualTo(hh,09)"),
        ("filter_class", "EqualTo(serious_dlqin2yrs,true)"),
        ("filter_at_most", "LessThanOrEqual(real_estate_loans,10)"),
        (
            "latest_hour_null_report",
            "StringStartsWith(file_path,yyyy=2023/mm=03/dd=12/hh=02/)",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward_dir, name, pushed):
    assert pushed in explain_query(spark, awkward_dir, name)


def test_count_reconciliation_prunes_data_columns(spark, awkward_dir):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", explain_query(spark, awkward_dir, "reconcile_counts")
    )
    assert set(read_schemas) == {
        "struct<yyyy:string,mm:string,dd:string,hh:string>",
        "struct<hour_key:string>",
    }


def test_cast_and_validation_codegen_stays_below_jit_limit(spark, awkward_dir):
    validated_df = with_rejection_reasons(
        inputs.read_landing_text(spark, awkward_dir), loans.SCHEMA, loans.ROW_CHECKS
    )
    for df in (validated_df, all_queries()["cast_to_target"](spark, awkward_dir)):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
        assert method_sizes and max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
