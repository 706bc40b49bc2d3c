"""Registry of ready-to-run queries and their reference SQL definitions.

Each package's ``queries`` module defines functions that take ``(spark, data_dir)``. If a query can
be expressed in SQL, ``sql/<name>.sql`` in that package holds a DuckDB version written for clarity
rather than scale. The library never runs this SQL; the tests compare the Spark results against it.
"""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "serving",
    "audit",
    "analytics",
    "models",
    "synthetic",
    "streaming",
)

_USES_DIRECTIVE = "-- uses:"


def discover_queries() -> dict[str, Query]:
    """Return all ready-to-run queries, keyed by name."""
    modules = [import_module(f"paystrata.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(query: Query) -> str | None:
    """Load the query's reference SQL statement over the raw tables, or return None if it has none.

    A file may start with a ``-- uses:`` line that lists the shared CTEs it depends on.
    """
    package = query.__module__.rpartition(".")[0]
    file = package and resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not file or not file.is_file():
        return None
    statement = file.read_text(encoding="utf-8")
    first_line = statement.partition("\n")[0]
    cte_names = (
        first_line.removeprefix(_USES_DIRECTIVE).split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return prepend_shared_ctes(statement, cte_names)


def prepend_shared_ctes(statement: str, cte_names: Sequence[str]) -> str:
    """Prepend the named CTEs from ``plans/sql/shared`` to the statement."""
    if not cte_names:
        return statement
    shared_dir = resources.files("paystrata.plans") / "sql" / "shared"
    ctes = (
        (shared_dir / f"{name}.sql").read_text(encoding="utf-8").rstrip()
        for name in cte_names
    )
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
