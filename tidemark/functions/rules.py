"""Row-level data quality rules whose pass rates are recorded by the rule monitor.

Rules never filter a table. Rows that fail or evaluate to null still count toward the total.
Every rule builder accepts a ``default`` to substitute for nulls; without one, nulls fail.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import column_named

_LEADING_WHERE = re.compile(r"^\s*where\b", re.IGNORECASE)
_RUN_DATE = re.compile(r"\brun_date\b", re.IGNORECASE)
_QUOTED_TEXT = re.compile(r"'(?:\\.|[^'\\])*'")


@dataclass(frozen=True, eq=False)
class Rule:
    """A single-column check. The column name is used to distinguish nulls from invalid values."""

    column: str
    condition: Column

    def or_null(self) -> Self:
        """Return a copy of this rule that also accepts nulls."""
        return replace(
            self, condition=self.condition | column_named(self.column).isNull()
        )


Condition = Rule | Column | str


def passes(condition: Condition) -> Column:
    """Convert a rule, column or SQL predicate (``WHERE`` optional) to a non-null boolean column."""
    if isinstance(condition, Rule):
        condition = condition.condition
    elif isinstance(condition, str):
        condition = F.expr(_LEADING_WHERE.sub("", condition))
    return F.coalesce(condition, F.lit(False))


def with_run_date(df: DataFrame, run_day: date) -> DataFrame:
    """Add ``run_date`` for SQL rules. Unlike the current date, it is also correct for backfills."""
    return df.withColumn("run_date", F.lit(run_day))


def with_run_date_for_condition(
    condition: Condition, df: DataFrame, run_day: date
) -> DataFrame:
    """Apply ``with_run_date`` unless ``df`` already has a ``run_date`` column.

    If it does, ``Rule`` and ``Column`` conditions use the existing column. A SQL string that
    references ``run_date`` is then ambiguous and raises ``ValueError``.
    """
    if "run_date" not in map(str.lower, df.columns):
        return with_run_date(df, run_day)
    if isinstance(condition, str) and _RUN_DATE.search(_QUOTED_TEXT.sub("", condition)):
        raise ValueError(f"run_date is both a column and the run day in {condition!r}")
    return df


def equals(column: str, value: object, default: object = None) -> Rule:
    """Require the column to equal ``value`` exactly, including case and whitespace."""
    return Rule(column, _value(column, default) == F.lit(value))


def one_of(column: str, values: Iterable[object], default: object = None) -> Rule:
    """Require the column to be one of ``values``."""
    return Rule(column, _value(column, default).isin(list(values)))


def greater_than(column: str, threshold: float, default: float | None = None) -> Rule:
    """Require the column to be strictly greater than ``threshold``."""
    return Rule(column, _value(column, default) > threshold)


def between(
    column: str, lower: float, upper: float, default: float | None = None
) -> Rule:
    """Require the column to be between ``lower`` and ``upper``, inclusive."""
    return Rule(column, _value(column, default).between(lower, upper))


def is_true(column: str, default: bool | None = None) -> Rule:
    """Require the boolean column to be true."""
    return Rule(column, _value(column, default))


def on_day(column: str, expected_date: date, default: date | None = None) -> Rule:
    """Require the date or timestamp to fall on ``expected_date``."""
    return Rule(column, _value(column, default).cast("date") == expected_date)


def is_recent(
    column: str, run_day: date, days: int = 30, default: date | None = None
) -> Rule:
    """Require the date or timestamp to be at most ``days`` days old; future dates pass."""
    return Rule(
        column, _value(column, default).cast("date") >= run_day - timedelta(days=days)
    )


def _value(column: str, default: object) -> Column:
    value = column_named(column)
    return value if default is None else F.coalesce(value, F.lit(default))
