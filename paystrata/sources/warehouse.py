"""Sets of named Parquet tables, published atomically as numbered versions.

Each version is written to its own directory and published by creating a single marker file.
Readers therefore see a consistent snapshot of all tables, and failed writes are never visible.
Old versions are never deleted. Concurrent writers are not supported.
"""

import re
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from paystrata.sources import files
from paystrata.sources.parquet import (
    SUCCESS_MARKER,
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    read_table,
)

_PUBLISHED = "_published"


class MissingTablesError(RuntimeError):
    """Raised when the requested tables have not been published."""


class Version:
    """The tables of one version, stored at ``<warehouse_dir>/v<number>/<table name>``."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, number: int):
        self.spark = spark
        self.number = number
        self.folder = f"{warehouse_dir}/v{number}"
        self._opened: dict[str, DataFrame] = {}

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a table. The version must be an unpublished draft."""
        if files.exists(self.spark, f"{self.folder}/{_PUBLISHED}"):
            raise ValueError(f"{self.folder} is published, and cannot change")
        df.write.options(**SUCCESS_MARKER_OPTIONS, **COMPRESSION_OPTIONS).parquet(
            self.path(name), mode="overwrite"
        )
        self._opened[name] = read_table(self.spark, self.path(name), df.schema)

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        if name not in self._opened:
            if name not in self.names():
                raise MissingTablesError(
                    f"{self.folder} has no {name}. Run a refresh first."
                )
            self._opened[name] = read_table(self.spark, self.path(name))
        return self._opened[name]

    def names(self) -> list[str]:
        """Return the names of all fully written tables."""
        markers = files.matching(
            self.spark, f"{files.escape_glob(self.folder)}/*/{SUCCESS_MARKER}"
        )
        return [marker.split("/")[-2] for marker in markers]

    def tables(self) -> dict[str, DataFrame]:
        """Return all fully written tables, keyed by name."""
        return {name: self.table(name) for name in self.names()}

    def sql(self, query: str) -> DataFrame:
        """Run a read-only SQL query against this version's tables.

        Table names are bound as CTEs, so callers share no state. The query runs as a subquery, so
        DDL and DML statements fail to parse.
        """
        tables = self.tables()
        ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
        subquery = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} SELECT * FROM (\n{subquery}\n)", **tables)


class Warehouse:
    """A directory of versions, with a catalog database exposing the latest version's tables."""

    def __init__(self, spark: SparkSession, folder: str, database: str = "gold"):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.database = database

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        markers = files.matching(
            self.spark, f"{files.escape_glob(self.folder)}/v*/{_PUBLISHED}"
        )
        return sorted(
            int(re.search(r"/v(\d+)/[^/]+$", marker)[1]) for marker in markers
        )

    def draft(self) -> Version:
        """Return the next version as a draft, including any output from an incomplete run."""
        return Version(
            self.spark, self._claimed_folder, max(self.versions(), default=0) + 1
        )

    def publish(self, draft: Version) -> None:
        """Publish a draft as the latest version."""
        files.write_text(self.spark, f"{draft.folder}/{_PUBLISHED}", "")
        self.register(draft)

    def open(self, number: int | None = None) -> Version:
        """Open a published version, defaulting to the latest."""
        published = [
            version for version in self.versions() if number in (None, version)
        ]
        if not published:
            requested = "published tables" if number is None else f"version {number}"
            raise MissingTablesError(
                f"{self.folder} has no {requested}. Run a refresh first."
            )
        return Version(self.spark, self.folder, published[-1])

    def register(self, version: Version) -> None:
        """Point the catalog tables at a version, non-atomically, for version-unaware tools."""
        if not version.folder.startswith(f"{self._claimed_folder}/"):
            raise ValueError(f"{version.folder} is no version of {self.folder}")
        registered_names = self.names()
        for name in version.names():
            table = f"`{self.database}`.`{name}`"
            path = version.path(name)
            if name in registered_names:
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(path)}"
                )
            else:
                self.spark.catalog.createTable(
                    table, path, "parquet", version.table(name).schema
                )

    def names(self) -> list[str]:
        """Return the names of the tables registered in the catalog."""
        rows = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def tables(self) -> dict[str, DataFrame]:
        """Read all registered tables through the catalog, keyed by name."""
        return {
            name: self.spark.table(f"`{self.database}`.`{name}`")
            for name in self.names()
        }

    def sql(self, query: str) -> DataFrame:
        """Run a read-only SQL query against the latest version."""
        return self.open().sql(query)

    @cached_property
    def _claimed_folder(self) -> str:
        """Bind the database to this directory, so that two warehouses cannot share its name."""
        location = _quote_sql_string(self.folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )
        location = self.spark.catalog.getDatabase(self.database).locationUri
        if self.folder not in (location, unquote(location)):
            raise ValueError(
                f"Database {self.database} belongs to {location}, not {self.folder}"
            )
        return self.folder


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
