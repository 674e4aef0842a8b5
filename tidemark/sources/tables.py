"""Parquet catalog tables and their write operations.

Plain Parquet has no transactions, so each table supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.names import quoted
from tidemark.sources.files import Folder
from tidemark.sources.workspace import cached

logger = logging.getLogger(__name__)

# Partition column values, as strings.
Partition = tuple[str | None, ...]

_PENDING_REWRITE_PROPERTY = "tidemark.pending_rewrite"
_BUCKETS_PROPERTY = "tidemark.buckets"

# Broadcast upsert keys up to this limit to avoid shuffling the target table.
_MOST_KEYS_TO_BROADCAST = 200_000

_WRITE_PARALLELISM = 16

_PART_FILE = re.compile(r"part-\d+-([0-9a-f-]{36})")

# IDs of the writes made by this process, keyed by external table and folder.
_own_write_ids: dict[tuple[str, str], set[str]] = {}


class TableStatistics(NamedTuple):
    """Catalog statistics for a table. A field is None if it has not been computed."""

    row_count: int | None
    size_bytes: int | None


def to_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string for creating a table."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in df.dtypes)


def with_bucket(df: DataFrame, key_cols: Sequence[str], num_buckets: int) -> DataFrame:
    """Add a ``bucket`` partition column by hashing the key, so a key never changes partition."""
    return df.withColumn(
        "bucket", F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).cast("int")
    )


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Overwrite an unpartitioned table with ``df`` and return the new table.

    The old data is deleted only after the new data is fully written, so a failed write leaves it
    intact. Without ``path`` the table is managed and the catalog deletes its old files. With
    ``path`` it is external, and that folder contains only the new data as plain Parquet.

    Only files written by this process are ever deleted from the folder. If it contains any others,
    even from an earlier process, ``FileExistsError`` is raised and nothing changes.
    """
    spark = df.sparkSession
    _ensure_database(spark, name)
    staging_table = _staging_name(name)
    if path is None:
        df.write.saveAsTable(staging_table, format="parquet")
    else:
        folder = Folder(spark, path)
        _replace_own_files(df, folder, name)
        spark.catalog.createTable(staging_table, folder.uri, "parquet", df.schema)
    _drop_table(spark, name)
    spark.sql(
        "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)", args=[staging_table, name]
    )
    return spark.table(name)


def _replace_own_files(df: DataFrame, folder: Folder, table: str) -> None:
    previous_write_ids = _own_write_ids.get((table, folder.uri), set())
    if any(_parse_write_id(file) not in previous_write_ids for file in folder.names()):
        raise FileExistsError(
            f"{folder.uri} holds files that this run did not write for {table}"
        )
    df.write.parquet(folder.uri, mode="append")
    part_files = (file for file in folder.names() if _PART_FILE.match(file))
    _own_write_ids[table, folder.uri] = {"_SUCCESS", *map(_parse_write_id, part_files)}
    for file in folder.names():
        if _PART_FILE.match(file) and _parse_write_id(file) in previous_write_ids:
            folder.remove_file(file)


def _parse_write_id(file: str) -> str:
    """Return the UUID shared by all part files of a write, or the file name for any other file."""
    return match[1] if (match := _PART_FILE.match(file)) else file


class PartitionedTable:
    """A managed, partitioned Parquet table with a declared schema."""

    def __init__(
        self, spark: SparkSession, name: str, schema: str, partition_by: Sequence[str]
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def ensure(self) -> Self:
        """Create the database and table if missing, and recover from any interrupted run."""
        if self.spark.catalog.tableExists(self.name):
            self._require_own_layout()
            self._add_missing_columns()
            self.spark.catalog.recoverPartitions(self.name)
            if staging_table := self._apply_pending_rewrite():
                logger.warning(
                    "Finished a rewrite of %s; %s can be dropped",
                    self.name,
                    staging_table,
                )
        else:
            _ensure_database(self.spark, self.name)
            self._sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({self.schema}) USING parquet "
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        return self

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``df``."""
        return self._read_partitions(self._rows_per_partition(df))

    def bucket_count(self, default: int) -> int:
        """Return the table's bucket count for ``with_bucket``, storing ``default`` on first use."""
        if self.get_property(_BUCKETS_PROPERTY) is None:
            self.set_property(_BUCKETS_PROPERTY, default)
        return self.get_property(_BUCKETS_PROPERTY)

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append rows, matching columns by name.

        Set ``clustered`` to skip the shuffle if ``df`` is already roughly clustered by partition.
        """
        self._require_no_pending_rewrite()
        self._insert("INTO IDENTIFIER(:table)", df, clustered)

    def replace(self, df: DataFrame) -> None:
        """Overwrite all partitions, regardless of the session's partition overwrite mode."""
        self._insert(
            "OVERWRITE IDENTIFIER(:table) WITH (partitionOverwriteMode 'static')", df
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._insert(
            "OVERWRITE IDENTIFIER(:table) WITH (partitionOverwriteMode 'dynamic')", df
        )

    def rewrite(self, df: DataFrame, vacated: Iterable[Partition] = ()) -> None:
        """Overwrite partitions with rows derived from them, without data loss if interrupted.

        Spark deletes a partition before it moves the new files in. The rows are therefore saved
        to a staging table first, and a table property points to it until the swap is complete.
        Partitions in ``vacated`` that receive no rows are dropped.
        """
        self._require_no_pending_rewrite()
        staging_table = _staging_name(self.name)
        df.write.saveAsTable(staging_table, format="parquet")
        self.set_property(
            _PENDING_REWRITE_PROPERTY,
            {"staged": staging_table, "vacated": list(vacated)},
        )
        self._apply_pending_rewrite()
        _drop_table(self.spark, staging_table)

    def upsert(
        self, df: DataFrame, key_cols: list[str], deletions: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows with the same key, and delete keys in ``deletions``.

        Only affected partitions are rewritten, and if the key includes the partition column no
        others are scanned. Keys must not be null, and the table must have one partition column.
        """
        with cached(df):
            self._upsert(df, key_cols, deletions)

    def delete(self, keys_df: DataFrame, key_cols: list[str]) -> None:
        """Delete the rows matching ``keys_df``, rewriting only the affected partitions."""
        self._upsert(self.read().limit(0), key_cols, keys_df)

    def partitions(self) -> list[Partition]:
        """List all partitions from the catalog without scanning data."""
        return [
            tuple(map(_parse_partition_value, row.partition.split("/")))
            for row in self._sql("SHOW PARTITIONS IDENTIFIER(:table)").collect()
        ]

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions, leaving all others unchanged."""
        spec = ", ".join(
            f"{quoted(name)} = :p{i}" for i, name in enumerate(self.partition_by)
        )
        for values in partitions:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS PARTITION ({spec})",
                **{f"p{i}": value for i, value in enumerate(values)},
            )

    def analyze(self) -> None:
        """Recompute the optimizer's row count and size statistics if they are stale.

        Spark clears the row count whenever it modifies a table, so an existing count is current.
        """
        if self.statistics().row_count is None:
            self._sql("ANALYZE TABLE IDENTIFIER(:table) COMPUTE STATISTICS")

    def statistics(self) -> TableStatistics:
        """Return the row count and size recorded in the catalog."""
        stats = self._describe().get("statistics", {})
        return TableStatistics(stats.get("num_rows"), stats.get("size_in_bytes"))

    def get_property(self, name: str) -> object:
        """Return a table property stored by ``set_property``, or None if it is unset."""
        return json.loads(
            self._describe().get("table_properties", {}).get(name, "null")
        )

    def set_property(self, name: str, value: object) -> None:
        """Store a small value as a JSON-encoded table property."""
        self._sql(
            "ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES (:name = :value)",
            name=name,
            value=json.dumps(value),
        )

    def _upsert(
        self, df: DataFrame, key_cols: list[str], deletions: DataFrame | None
    ) -> None:
        (partition_col,) = self.partition_by
        counts = self._rows_per_partition(df)
        source_partitions = set(counts)
        keys_df = df[key_cols]
        target_df = self.read()
        if deletions is not None:
            keys_df = keys_df.union(deletions[key_cols])
            counts = (
                self._rows_per_partition(keys_df)
                if partition_col in key_cols
                else {(): keys_df.count()}
            )
        if not counts:
            return
        if partition_col in key_cols:
            target_df = self._read_partitions(counts)
        if sum(counts.values()) <= _MOST_KEYS_TO_BROADCAST:
            keys_df = F.broadcast(keys_df)
        if matched := set(
            self._rows_per_partition(target_df.join(keys_df, key_cols, "semi"))
        ):
            unchanged_df = self._read_partitions(matched | source_partitions).join(
                keys_df, key_cols, "anti"
            )
            self.rewrite(
                unchanged_df.unionByName(df), vacated=matched - source_partitions
            )
        elif source_partitions:
            self.append(df)

    def _apply_pending_rewrite(self) -> str | None:
        pending = self.get_property(_PENDING_REWRITE_PROPERTY)
        if pending is None:
            return None
        staged_df = self.spark.table(pending["staged"])
        self.replace_partitions(staged_df)
        if vacated := set(map(tuple, pending["vacated"])):
            self.drop_partitions(vacated - set(self._rows_per_partition(staged_df)))
        self.set_property(_PENDING_REWRITE_PROPERTY, None)
        return pending["staged"]

    def _require_own_layout(self) -> None:
        """Validate format and partitioning, or a partition overwrite could wipe the whole table."""
        metadata = self._describe()
        layout = metadata.get("provider", "").lower(), tuple(
            metadata.get("partition_columns", ())
        )
        if layout != ("parquet", self.partition_by):
            raise ValueError(
                f"{self.name} is no Parquet table partitioned by {self.partition_by}"
            )

    def _add_missing_columns(self) -> None:
        existing = {name.lower() for name in self.read().columns}
        declared = StructType.fromDDL(self.schema)
        if missing := StructType(
            [field for field in declared if field.name.lower() not in existing]
        ):
            self._sql(f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({missing.toDDL()})")

    def _require_no_pending_rewrite(self) -> None:
        if self.get_property(_PENDING_REWRITE_PROPERTY):
            raise RuntimeError(
                f"A rewrite of {self.name} was stopped; call ensure() to finish it"
            )

    def _read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        (partition_col,) = self.partition_by
        column = F.col(partition_col).cast("string")
        values = [value for (value,) in partitions]
        return self.read().filter(
            column.isin(values) | (column.isNull() & (None in values))
        )

    def _rows_per_partition(self, df: DataFrame) -> dict[Partition, int]:
        counts_df = df.groupBy(
            [F.col(name).cast("string") for name in self.partition_by]
        ).count()
        return {tuple(values): row_count for *values, row_count in counts_df.collect()}

    def _insert(
        self, target_clause: str, df: DataFrame, clustered: bool = False
    ) -> None:
        df.sparkSession.sql(
            f"INSERT {target_clause} BY NAME SELECT * FROM {{rows}}",
            args={"table": self.name},
            rows=df if clustered else self._rebalanced(df),
        )
        # Streaming queries write from a cloned session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files while keeping skewed partitions spread over many tasks.

        Rows are salted by their Spark partition ID. Spark then coalesces small adjacent shuffle
        partitions and splits those that are still too large.
        """
        salted_df = df.withColumn("_lane", F.spark_partition_id() % _WRITE_PARALLELISM)
        return salted_df.hint("rebalance", *self.partition_by, "_lane").drop("_lane")

    def _describe(self) -> dict:
        return json.loads(
            self._sql("DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON").first()[0]
        )

    def _sql(self, statement: str, **args: str) -> DataFrame:
        return self.spark.sql(statement, args={"table": self.name, **args})


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.partition("=")[2])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def _staging_name(table: str) -> str:
    return f"{table}_staged_{uuid.uuid4().hex[:12]}"


def _ensure_database(spark: SparkSession, table: str) -> None:
    if database := table.rpartition(".")[0]:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": database}
        )


def _drop_table(spark: SparkSession, table: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": table})
