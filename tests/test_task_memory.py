"""Full-table operations stream rows through tasks instead of buffering them in memory."""

import json
import os
import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, input_file_name, lit, when

from hourmill.jobs import backups
from hourmill.operators import joins
from hourmill.plans import loading, modelling
from hourmill.sources.tables import write_table
from tests.support import event_log_path


@contextmanager
def planned_steps(spark):
    """Yield a list that is filled on exit with a description of each step planned in the block."""

    def walk_plan(node):
        yield node["simpleString"]
        for child in node["children"]:
            yield from walk_plan(child)

    steps = []
    with event_log_path(spark).open("rb") as event_log:
        event_log.seek(0, os.SEEK_END)
        yield steps
        spark.range(1).count()
        event_log_path(spark)
        for line in event_log:
            if (
                b'"sparkPlanInfo"' in line
                and line.startswith(b'{"Event"')
                and line.endswith(b"\n")
            ):
                steps += walk_plan(json.loads(line)["sparkPlanInfo"])


def filter_plan_steps(steps, pattern):
    return [step for step in steps if re.match(pattern, step)]


def test_strict_file_load_routes_without_sort_and_counts_without_broadcast(
    spark, awkward_dir
):
    with planned_steps(spark) as steps:
        assert loading.strict_file_load(spark, awkward_dir).collect()
    assert filter_plan_steps(steps, "WriteFiles")
    assert not filter_plan_steps(
        steps, r"Sort \[.*destination|BroadcastHashJoin \[file_id"
    )


@pytest.fixture
def many_files(spark, awkward_dir, monkeypatch):
    """Set the broadcast row limit just below the number of loaded files."""
    file_ids_df = spark.read.parquet(f"{awkward_dir}/loan_applicants.parquet").select(
        "file_id"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", file_ids_df.distinct().count() - 1)


def new_file_join_strategies(spark, query, data_dir):
    with planned_steps(spark) as steps:
        query(spark, data_dir).collect()
    return {
        step.split()[0]
        for step in filter_plan_steps(steps, r"\w+Join .*file_id.*LeftAnti")
    }


def test_score_new_applicants_uses_shuffled_hash_anti_join(
    spark, awkward_dir, many_files
):
    strategies = new_file_join_strategies(
        spark, modelling.score_new_applicants, awkward_dir
    )
    assert strategies == {"ShuffledHashJoin"}


def test_risk_calibration_uses_shuffled_hash_anti_join(spark, awkward_dir, many_files):
    strategies = new_file_join_strategies(
        spark, modelling.risk_calibration, awkward_dir
    )
    assert strategies == {"ShuffledHashJoin"}


def test_large_partition_is_restored_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backups, "_MAX_TASK_BYTES", 20_000)
    df = spark.range(30_000, numPartitions=8).withColumn("hour_key", lit("2023010109"))
    df = write_table(df, f"{tmp_path}/original")
    store = backups.BackupStore(spark, f"{tmp_path}/backups", df.schema)
    assert (
        store.restore(store.take(df), f"{tmp_path}/table").distinct().count() == 30_000
    )
    assert len(list(tmp_path.glob("table/hour_key=*/*.parquet"))) > 1


def test_restore_splits_single_file_partition_of_duplicates_into_bounded_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(backups, "_MAX_TASK_BYTES", 72_000)
    hour_key = when(col("id") < 30_000, "2023010109").otherwise("2023010110")
    df = spark.range(30_100, numPartitions=1).select(
        lit(7).alias("id"), hour_key.alias("hour_key")
    )
    df = write_table(df, f"{tmp_path}/original")
    store = backups.BackupStore(spark, f"{tmp_path}/backups", df.schema)
    restored_df = store.restore(store.take(df), f"{tmp_path}/table")
    rows_per_file_df = (
        restored_df.withColumn("file", input_file_name())
        .groupBy("hour_key", "file")
        .count()
    )
    *large_partition_files, small_partition_file = sorted(
        rows_per_file_df.select("hour_key", "count").collect()
    )
    assert small_partition_file == ("2023010110", 100)
    assert (
        sum(n for _, n in large_partition_files) == 30_000
        and max(n for _, n in large_partition_files) < 4000
    )
