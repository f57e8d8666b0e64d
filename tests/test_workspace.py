"""Intermediate results are stored in the shared directory, and session settings are restored."""

from types import SimpleNamespace

import pytest

from hourmill import workspace
from hourmill.session import (
    build_session,
    clone_session,
    temporary_settings,
    get_unset_settings,
)


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path, second_path = (
        workspace.new_scratch_path(spark, "job") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_settings_restores_original_values(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with temporary_settings(
        spark, get_unset_settings(spark, {configured_key: "3", unset_key: "5"})
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    with temporary_settings(spark, {configured_key: "3"}):
        assert spark.conf.get(configured_key) == "3"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(spark, spark.range(3).count, lambda: "x") == [
        3,
        "x",
    ]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_session_reused_with_different_startup_settings_can_be_cloned(spark):
    timezone_settings = {
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone")
    }
    reused_session = build_session(
        "hourmill-tests", {"spark.eventLog.overwrite": "true", **timezone_settings}
    )
    cloned_session = clone_session(
        reused_session, {"spark.sql.shuffle.partitions": "3"}
    )
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert timezone_settings.items() <= cloned_session.conf.getAll.items()
