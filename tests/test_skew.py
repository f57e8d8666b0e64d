"""Code paths used only for large or skewed data give the same results as the default paths."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from hourmill.operators import duplicates, joins
from hourmill.operators.ranking import running_total
from hourmill.operators.reconcile import reconcile_values
from hourmill.operators.reshape import create_local_dataframe
from hourmill.session import temporary_settings
from hourmill.sources.tables import write_partitioned
from tests.support import explain_plan, collect_sorted_rows, task_metrics


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large data by disabling broadcast joins and lowering the hot key threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(joins, "SALTS", 8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


def create_skewed_df(spark, n_rows=30_000):
    """Create a DataFrame in which every second row has a null join key."""
    key = when(col("id") % 2 == 1, col("id"))
    return spark.range(n_rows, numPartitions=16).select(key.alias("key"), "id")


def create_lookup_df(spark):
    """Create a lookup table with a null key and keys 1 to 99."""
    return spark.range(100).select(
        nullif("id", lit(0)).alias("key"), lit("x").alias("note")
    )


@pytest.mark.parametrize(
    ("how", "n_rows"),
    [("inner", 15_050), ("left", 30_000), ("left_semi", 15_050), ("left_anti", 14_950)],
)
def test_salted_join_matches_plain_join(spark, as_if_large, how, n_rows):
    salted_df = joins.join_lookup(
        create_skewed_df(spark), create_lookup_df(spark), ["key"], how
    )
    assert "Broadcast" not in explain_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        joins.join_on(create_skewed_df(spark), create_lookup_df(spark), ["key"], how)
    )
    assert salted_df.count() == n_rows


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    joined_df = joins.salted_join(
        create_skewed_df(spark), create_lookup_df(spark), ["key"]
    )
    rows = joined_df.select("key", spark_partition_id().alias("task")).collect()
    assert len({row.task for row in rows if row.key is None}) >= 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_with_partitioned_lookup_matches_plain_join(
    spark, as_if_large, how
):
    df = create_skewed_df(spark, 3000).withColumn("key", expr("if(id % 4 = 0, 7, key)"))
    counts_df = create_lookup_df(spark).dropna().groupBy("key").count()
    salted_df = joins.salted_join(df, counts_df, ["key"], how, partitioned=True)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        joins.join_on(df, counts_df, ["key"], how)
    )


@pytest.mark.parametrize("n_copies", [0, 5000])
def test_reconcile_values_shuffles_each_side_once(spark, as_if_large, n_copies):
    def create_input_df(duplicate_key):
        key = when(col("id") < 10_000, col("id")).otherwise(duplicate_key)
        return spark.range(10_000 + n_copies, numPartitions=8).select(
            key.alias("key"), "id"
        )

    with task_metrics(spark) as tasks:
        actual = collect_sorted_rows(
            reconcile_values(create_input_df(1), create_input_df(2), ["key"], ["id"])
        )
    assert actual == [("id", 10_000 + n_copies - bool(n_copies), 0, 0, n_copies)]
    # Source duplicates are dropped before the shuffle; target duplicates are spread across tasks.
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert sum(records_read) < 20_100 + n_copies and max(records_read) < 4000


@pytest.mark.parametrize("hot_key_rows", [2, joins.HOT_KEY_ROWS])
def test_null_and_ambiguous_keys_are_not_reconciled(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    null_key_rows = [(1, None, 1.0), (None, 1, 1.0), (None, None, 1.0)]
    ambiguous_rows = [(1, 1, 1.0), (1, 1, 1.0), (1, 2, 1.0), (1, 2, None), (1, 2, 2.0)]
    source_rows = [(0, 0, 1.0), (2, 1, None), (2, 2, math.inf), (3, 1, 1.0)]
    target_rows = [
        (0, 0, 1.0),
        (0, 0, 2.0),
        (0, 0, math.nan),
        (2, 1, None),
        (2, 2, 1.0),
        (4, 1, 1.0),
    ]
    source_df, target_df = (
        create_local_dataframe(
            spark, rows + null_key_rows + ambiguous_rows, "file int, row int, x float"
        )
        for rows in (source_rows, target_rows + null_key_rows)
    )
    assert collect_sorted_rows(
        reconcile_values(source_df, target_df, ["file", "row"], ["x"])
    ) == [("x", 5, 1, 1, 1)]


def test_lookup_is_broadcast_only_within_text_size_limit(spark, monkeypatch):
    def get_join_plan():
        return explain_plan(
            joins.join_lookup(create_skewed_df(spark), create_lookup_df(spark), ["key"])
        )

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan()
        monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 99)
        assert "Broadcast" not in get_join_plan()


def test_running_total_across_partitions_matches_window_sum(spark, as_if_large):
    df = create_skewed_df(spark, 3000).withColumn("key", col("key") % 3)
    weight, order_by = col("id") % 7, [desc("id")]
    window_sum = F.sum(weight).over(Window.partitionBy("key").orderBy(*order_by))
    totals_df = running_total(df, "total", weight, ["key"], order_by)
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.withColumn("total", window_sum)
    )


def test_running_total_uses_one_task_per_range_partition(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = running_total(spark.range(8000), "total", lit(1), [], ["id"])
        assert "hashpartitioning" not in explain_plan(totals_df)
        rows = totals_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.total == row.id + 1 for row in rows)
    assert len({row.task for row in rows}) == 8


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = create_skewed_df(spark).select(
        coalesce(col("key") % 50, lit(0)).alias("hour"), "id"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        assert write_partitioned(df, f"{tmp_path}/table", ["hour"])["n_rows"] == 30_000
    assert len(list(tmp_path.glob("table/hour=0/*.parquet"))) > 2


def test_duplicate_file_detection_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "row_hash", lambda names: lit(1))
    files = {1: "aab", 2: "abb", 3: "aba", 4: "bab", 5: "ccc", 6: "bba", 7: "aa"}
    rows = [(file_id, text) for file_id, content in files.items() for text in content]
    duplicates_df = duplicates.find_duplicate_files(
        spark.createDataFrame(rows, ["file_id", "text"]), ["text"]
    )
    assert collect_sorted_rows(duplicates_df) == [(3, 1, 3), (4, 2, 3), (6, 2, 3)]
