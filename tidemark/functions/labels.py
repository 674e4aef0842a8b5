"""Label formatting for charts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_percent(percent: Column) -> Column:
    """Format a percentage without scientific notation, e.g. ``80.77%`` or ``100.0%``."""
    digits = percent.cast("decimal(38,2)").cast("string")
    return F.concat(F.regexp_replace(digits, "0$", ""), F.lit("%"))


def format_label(title: str, value: Column) -> Column:
    """Format a label as ``title: value``; return null if the value is null."""
    return F.concat(F.lit(f"{title}: "), value.cast("string"))
