"""Date, date range and duration helpers.

Results for dates, strings and ``timestamp_ntz`` values never depend on the session time zone.
Time-zone-aware timestamps are converted to dates in the session time zone.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.names import column_named

DEFAULT_LOOKBACK_DAYS = 180

# Optional leading spaces, yyyy-MM-dd, then a space, a T or end of string. Year 0000 is invalid.
_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]|\z)"


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A range cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def ending(cls, end_date: date, length: int = 1) -> Self:
        """Create a range of ``length`` days ending on ``end_date``."""
        return cls(end_date - timedelta(days=length - 1), end_date)

    @classmethod
    def lookback(cls, run_day: date, days: int = DEFAULT_LOOKBACK_DAYS) -> Self:
        """Create a range of ``run_day`` plus the previous ``days`` days (180 gives 181 dates)."""
        return cls.ending(run_day, days + 1)

    def contains(self, column: Column) -> Column:
        """Return a pushdown-friendly predicate for dates or timestamps within the range."""
        return column.cast("date").between(self.first, self.last)

    def each_day(self) -> Column:
        """Return a generator expression that explodes a row into one row per date in the range."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))


def parse_iso_date(text: Column) -> Column:
    """Parse the leading ISO date of a string; return null for other formats or invalid dates."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN),
        F.substring(F.ltrim(text), 1, 10).try_cast("date"),
    )


def column_as_date(df: DataFrame, name: str) -> Column:
    """Convert a date, timestamp or string column of ``df`` to a date."""
    column = column_named(name)
    return (
        parse_iso_date(column) if _is_string_column(df, name) else column.cast("date")
    )


def with_date_column(
    df: DataFrame, name: str, alias: str, within: DayRange | None = None
) -> DataFrame:
    """Add column ``name`` as the date column ``alias``, optionally filtering to ``within``.

    Parsing strings is expensive and blocks predicate pushdown. ISO dates sort lexicographically, so
    a string comparison is applied first to let Parquet skip row groups. The parsed date is wrapped
    in a generator; otherwise Spark would inline the expression and re-parse it at every use.
    """
    date_col = column_as_date(df, name)
    if _is_string_column(df, name):
        date_col = F.explode(F.array(date_col))
        if within is not None:
            raw_col = column_named(name)
            end_exclusive = within.last + timedelta(days=1)
            in_range = (raw_col >= within.first.isoformat()) & (
                raw_col < end_exclusive.isoformat()
            )
            df = df.filter(in_range | raw_col.startswith(" "))
    df = df.withColumn(alias, date_col)
    return df if within is None else df.filter(within.contains(column_named(alias)))


def month_key(date_col: Column | str) -> Column:
    """The ``yyyy-MM`` text that histories are partitioned by."""
    return F.date_format(date_col, "yyyy-MM")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to midnight on the first of its month, as ``timestamp_ntz``."""
    return F.trunc(date_col, "month").cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("long")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal independent of the Python and session time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as ``timestamp_ntz``, or the micro-batch time when streaming."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.select(column_named(name)).schema[0].dataType, StringType)
