"""Skew-resistant aggregation and join helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.frames import salted_left_join

# Narrow tables (a few numbers per row) are broadcast up to this row count, and shuffled above it.
MOST_ROWS_TO_BROADCAST = 500_000

# Each group's salts are tracked as a bitmask in a single long.
_SALTS = 64


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of a large value."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    row_id: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task.

    Aggregates are combined map-side and replicated once per salt that occurs in the group.
    Rows with a null key, and groups whose aggregates fail ``having``, are dropped. ``rows`` is
    scanned twice.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(row_id), F.lit(_SALTS)))
    groups = salted.groupBy(key).agg(
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    if having is not None:
        groups = groups.filter(having)
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(_SALTS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    replicated = groups.select(key, F.explode(salts).alias("_salt"), *aggregates)
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def explode_salts(num_salts: Column, row_id: str, replicate: Column) -> Column:
    """Explode to all ``num_salts`` salts if ``replicate``, otherwise to one hashed from the row id.

    Applying this twice, replicating each side of a comparison in turn, splits a group into tiles
    so that every pair is compared exactly once.
    """
    row_salt = F.array(F.pmod(F.xxhash64(row_id), num_salts))
    return F.explode(
        F.when(replicate, F.sequence(F.lit(0), num_salts - 1)).otherwise(row_salt)
    )


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MOST_ROWS_TO_BROADCAST


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, checkpointed DataFrame and add a broadcast hint if it is small enough."""
    return F.broadcast(df) if fits_broadcast(df.count()) else df


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join a narrow, checkpointed table with unique keys: broadcast if small, else salted."""
    if fits_broadcast(lookup_df.count()):
        return rows.join(F.broadcast(lookup_df), key, "left")
    return salted_left_join(rows, lookup_df, [key], row_id)
