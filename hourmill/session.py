"""Spark session creation and scoped configuration overrides."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hourmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``.

    The library works in any session; no result depends on these settings.
    """
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply ``settings`` without affecting the original."""
    cloned_session = spark.newSession()
    merged_settings = {**spark.conf.getAll, **settings}
    for key, value in merged_settings.items() - cloned_session.conf.getAll.items():
        try:
            cloned_session.conf.set(key, value)
        except AnalysisException as error:
            # A reused session lists static configs supplied after startup, which a clone can't set.
            if key in settings or not (error.getCondition() or "").startswith(
                "CANNOT_MODIFY"
            ):
                raise
    return cloned_session


def with_cloned_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a table or stream to a cloned session. File listing still uses the original one."""
    if not settings:
        return df
    cloned_session = clone_session(df.sparkSession, settings)
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{cloned_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        cloned_session.catalog.dropGlobalTempView(view_name)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a block and restore the previous values on exit.

    The overrides are visible to other threads sharing the session. Use this only for settings that
    are safe to change mid-query, such as partition counts and sizes.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
