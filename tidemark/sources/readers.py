"""Readers that resolve the source tables named in a registry or rule list.

The names are user input, so they are looked up rather than interpolated raw into SQL or a path.
"""

import re
from collections.abc import Iterable
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.names import quoted

_PLAIN_NAME = re.compile(r"[\w-]+")


class Sources(Protocol):
    """Interface for looking up source tables."""

    spark: SparkSession

    def find(self, schema_name: str, table_name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist. Other errors propagate."""


class CatalogSources:
    """Source tables in the session's catalog, found as ``schema.table``."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def find(self, schema_name: str, table_name: str) -> DataFrame | None:
        name = f"{quoted(schema_name)}.{quoted(table_name)}"
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else None


class ParquetFolder:
    """Source tables stored as ``<folder>/<table>.parquet``; schema names are only labels.

    ``monitored`` is an allowlist of the tables that a registry or rule list can access.
    """

    def __init__(
        self, spark: SparkSession, folder: str, monitored: Iterable[str] | None = None
    ) -> None:
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._monitored = None if monitored is None else frozenset(monitored)

    def path(self, table_name: str) -> str:
        """Return the path of the table's file or folder."""
        return f"{self._folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table, raising if it does not exist."""
        return self.spark.read.parquet(self.path(table_name))

    def find(self, schema_name: str, table_name: str) -> DataFrame | None:
        is_monitored = self._monitored is None or table_name in self._monitored
        if not is_monitored or not _PLAIN_NAME.fullmatch(table_name):
            return None
        try:
            return self.read(table_name)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def attach(self, table_name: str, database: str) -> str:
        """Register the table as a read-only view without copying data, and return the view name."""
        name = f"{database}.{table_name}"
        quoted_path = quoted(self.path(table_name))
        self.spark.sql(
            f"CREATE VIEW IDENTIFIER(?) AS SELECT * FROM parquet.{quoted_path}",
            args=[name],
        )
        return name
