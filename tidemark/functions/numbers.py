"""Percentage, ratio and aggregate helpers that handle empty tables and zero baselines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_for_report(value: Column | str) -> Column:
    """Round half-up to the two decimal places used in reports."""
    return F.round(value, 2)


def percent_of(value: Column | str, base: Column | str) -> Column:
    """Return ``value`` as a percentage of ``base``, or null if the base is null or zero."""
    return F.try_divide(value, base) * 100


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two values, returning zero if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def deterministic_max_by(value: Column, score: Column) -> Column:
    """Aggregate to the ``value`` with the highest score, breaking ties by the lowest value.

    Plain ``max_by`` breaks ties by row order, which is nondeterministic. Null scores are ignored.
    """
    return F.min_by(value, F.when(score.isNotNull(), F.struct(-score, value)))


def array_sum(values: Column) -> Column:
    """Return the sum of a small array as a double, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of a small array of non-null values, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def array_median(values: Column) -> Column:
    """Return the median of a small array of non-null values, or null if it is empty."""

    def compute_median(sorted_arr: Column) -> Column:
        lower = F.shiftright(F.size(sorted_arr) - 1, 1)
        upper = F.shiftright(F.size(sorted_arr), 1)
        return F.get(sorted_arr, lower) / 2 + F.get(sorted_arr, upper) / 2

    # Bind the array to a lambda argument so it is evaluated and sorted once, not at every use.
    return F.transform(F.array(F.sort_array(values)), compute_median)[0]
