"""Registry for looking up predefined queries and their equivalent SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from hourmill.plans import (
    checks,
    cleaning,
    loading,
    modelling,
    profiling,
    reconciliation,
    scheduling,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    scheduling,
    reconciliation,
    checks,
    profiling,
    cleaning,
    modelling,
    streams,
)

_SQL_DIR = files("hourmill.plans") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL, or None if it has no single correct result.

    The SQL expects each table to be registered as a view with the same name.
    """
    sql_file = _SQL_DIR / f"{name}.sql"
    return (
        expand_sql(sql_file.read_text(encoding="utf-8")) if sql_file.is_file() else None
    )


def expand_sql(text: str) -> str:
    """Recursively replace each ``$name`` placeholder with the contents of ``shared/name.sql``."""
    template = Template(text.strip())
    names = template.get_identifiers()
    fragments = (
        _SQL_DIR.joinpath("shared", f"{name}.sql").read_text("utf-8") for name in names
    )
    return template.substitute(dict(zip(names, map(expand_sql, fragments))))
