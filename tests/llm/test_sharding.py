"""Test that shard assignment is balanced and deterministic, with contiguous slots."""

import re
import zlib

import pandas as pd
import pytest

from hourmill.llm import queries
from hourmill.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, explain_plan, collect_sorted_rows

SKEWED_ROWS = [
    (n, "one text in a third" if n % 3 == 0 else generate_text(n, n % 9))
    for n in range(6000)
]


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = (
        assignments.groupby("shard")["size"]
        .sum()
        .reindex(range(n_shards), fill_value=0)
    )
    assert sizes.sum() == assignments["size"].sum()
    assert (sizes - sizes.mean()).abs().max() <= 0.002 * sizes.mean() + assignments[
        "size"
    ].max()
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_large_duplicate_group_across_shards(spark):
    assignments = assign_shards(create_documents_df(spark, SKEWED_ROWS), 12).toPandas()
    assert_balanced_and_contiguous(assignments, 12)
    assert assignments[assignments.doc_id % 3 == 0].shard.nunique() in (3, 4, 5)


def test_splits_ranges_to_fit_size_limit(spark):
    plan = plan_shards(create_documents_df(spark, SKEWED_ROWS), 1, range_bytes=1600)
    assert (
        max(b - a for a, b in zip(plan.first_slots, plan.first_slots[1:]))
        <= 1600 / 16 + 1
    )


def test_plan_is_independent_of_input_partitioning(spark):
    single_partition_plan, multi_partition_plan = (
        plan_shards(create_documents_df(spark, SKEWED_ROWS, n), 5) for n in (1, 7)
    )
    assert single_partition_plan == multi_partition_plan


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "one", "none"]
)
def test_assigns_each_row_exactly_once(spark, rows):
    assignments = assign_shards(create_documents_df(spark, rows), 4)
    expected = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_rows(assignments.select("doc_id", "size")), expected
    )
    if rows:
        assert_balanced_and_contiguous(assignments.toPandas(), 4)


def test_written_shards_contain_all_documents(spark, tmp_path):
    write_shards(
        create_documents_df(spark, SKEWED_ROWS[:300]), str(tmp_path / "shards"), 3
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        collect_sorted_rows(shards_df.select("doc_id", "text")), SKEWED_ROWS[:300]
    )


def test_query_uses_no_python_udfs(spark, sample_dir):
    result = queries.balanced_shards(spark, sample_dir)
    assert not re.search("Python|Arrow", explain_plan(result))
    assignments = result.toPandas().merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"), "outer"
    )
    assert list(assignments.text_crc32) == [
        zlib.crc32(text.encode()) for text in assignments.text
    ]
    assert_balanced_and_contiguous(assignments, 40)
