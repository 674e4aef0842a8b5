"""Shared DataFrame helpers: unions, source labels, column order, salted joins and row numbers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import column_named
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import materialize

_SALT_BUCKETS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicate rows."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("At least one table is needed")
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_or_empty(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union ``dfs`` by name, or return an empty DataFrame with ``schema`` if there are none."""
    return union_all(list(dfs) or [create_local_relation(spark, [], schema)])


def with_source_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source of ``df``."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def move_last(df: DataFrame, name: str) -> DataFrame:
    """Move one column to the end, preserving the order and values of the others."""
    if name not in df.columns:
        raise ValueError(f"No column named {name!r} among {df.columns}")
    other_columns = [column for column in df.columns if column != name]
    return df.select(*map(column_named, [*other_columns, name]))


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], row_id: str
) -> DataFrame:
    """Left-join a lookup with one row per key, salting to spread skewed keys over many tasks.

    A lookup row is replicated only for the salts that occur for its key, so rare keys stay cheap.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(_SALT_BUCKETS)))
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], "left").drop("_salt")


def with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a ``position`` column with 1-based row numbers in the given sort order.

    A global ``row_number`` runs in a single task. Here the sort stays distributed: each sorted
    partition numbers its own rows, and per-partition offsets make the numbers consecutive. The
    result is checkpointed because recomputing the sort may change the partition boundaries.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets, next_position = [], 1
    partition_stats = numbered.groupBy("_slice").agg(F.min("_serial"), F.count("*"))
    for partition_id, first_row_id, row_count in sorted(partition_stats.collect()):
        offsets.append((partition_id, next_position - first_row_id))
        next_position += row_count
    partition_offsets = create_local_relation(
        df.sparkSession, offsets, "_slice int, _offset bigint"
    )
    return numbered.join(F.broadcast(partition_offsets), "_slice").select(
        (F.col("_serial") + F.col("_offset")).alias("position"),
        *map(column_named, df.columns),
    )
