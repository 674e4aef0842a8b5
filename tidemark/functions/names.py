"""Helpers for table and column names."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_KEY = ["schema_name", "table_name"]
DAY_KEY = [*TABLE_KEY, "count_date"]


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, commas or quotes."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a top-level column by its literal name; dots do not access struct fields."""
    return F.col(quoted(name))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Prefix ``name`` with underscores until it is not in ``existing_names``, ignoring case."""
    existing_names = set(map(str.lower, existing_names))
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def qualified_name(
    schema: Column | str = "schema_name", table: Column | str = "table_name"
) -> Column:
    """``schema.table``; null if either part is."""
    return F.concat(schema, F.lit("."), table)


def name_parts(full_name: Column | str) -> Column:
    """A struct of ``schema_name`` and ``table_name``; null unless the name is ``schema.table``."""
    parts = F.split(full_name, r"\.")
    is_valid = (F.size(parts) == 2) & ~F.array_contains(parts, "")
    schema = F.get(parts, 0).alias("schema_name")
    table = F.get(parts, 1).alias("table_name")
    return F.when(is_valid, F.struct(schema, table))


def parse_table_name(full_name: str) -> tuple[str, str]:
    """Split a configured ``schema.table``, refusing any other shape."""
    schema_name, _, table_name = full_name.partition(".")
    if not schema_name or not table_name or "." in table_name:
        raise ValueError(f"Expected a name of the form schema.table, got {full_name!r}")
    return schema_name, table_name


def storage_name(schema_name: str, table_name: str) -> str:
    """Return a catalog-safe name that is unique to this schema and table."""
    parts = (schema_name, table_name)
    sanitized = tuple("_".join(re.findall("[a-z0-9]+", part.lower())) for part in parts)
    if sanitized != parts:
        sanitized += (hashlib.sha256(repr(parts).encode()).hexdigest()[:12],)
    return "__".join(sanitized)
