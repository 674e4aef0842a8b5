"""Rule pass rates for full tables, per day, from samples and across tables."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import column_as_date
from tidemark.functions.names import column_named, make_unique_name
from tidemark.functions.numbers import safe_ratio
from tidemark.functions.rules import Condition, Rule, passes

# Dividing by sqrt(sample size) gives five worst-case standard errors of a proportion.
_MARGIN_FACTOR = 2.5

_HASH_BUCKETS = 2**32

# Matches any partition directories followed by the file name.
_RELATIVE_PATH_PATTERN = r"(/[^/=]++=[^/]*+)*/[^/]++$"


def profile(df: DataFrame, rule: Condition) -> DataFrame:
    """Compute the row count, passing row count and pass rate in a single scan."""
    passed_count = F.count_if(passes(rule))
    return df.agg(
        F.count("*").alias("record_count"),
        passed_count.alias("passed_count"),
        safe_ratio(passed_count, F.count("*")).alias("condition_ratio"),
    )


def profile_lookup_rule(
    df: DataFrame, join_key: str, lookup_df: DataFrame
) -> DataFrame:
    """Compute ``profile`` metrics for the rule that a row's ``join_key`` exists in ``lookup_df``.

    Both sides are reduced to one row per key before the join to avoid skew from hot keys.
    """
    lookup_keys_df = (
        lookup_df.select(join_key).distinct().withColumn("_is_known", F.lit(True))
    )
    return (
        df.groupBy(join_key)
        .agg(F.count("*").alias("_rows"))
        .join(lookup_keys_df, join_key, "left")
        .agg(
            F.sum("_rows").alias("record_count"),
            F.sum(F.when(F.col("_is_known"), F.col("_rows"))).alias("passed_count"),
        )
        .fillna(0)
        .withColumn("condition_ratio", safe_ratio("passed_count", "record_count"))
    )


def profile_sample(
    df: DataFrame, rule: Condition, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate a file-based table's pass rate from a random sample, with a margin of error.

    Rows are sampled by hashing their partition directories, file and row index. Duplicate rows
    are sampled independently, and the sample is deterministic regardless of table location, task
    splits or retries. Views do not expose file metadata and raise ``ValueError``.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException as error:
        raise ValueError(
            "Only a table of files can be sampled, not a view or a query"
        ) from error
    relative_path = F.regexp_extract(
        file_metadata["file_path"], _RELATIVE_PATH_PATTERN, 0
    )
    row_hash = F.xxhash64(
        F.lit(seed),
        relative_path,
        file_metadata["file_size"],
        file_metadata["row_index"],
    )
    is_sampled = F.pmod(row_hash, F.lit(_HASH_BUCKETS)) < round(
        fraction * _HASH_BUCKETS
    )
    sample_count = F.count_if(is_sampled)
    return df.agg(
        F.count("*").alias("record_count"),
        sample_count.alias("sample_count"),
        F.try_divide(F.count_if(is_sampled & passes(rule)), sample_count).alias(
            "ratio_estimate"
        ),
        F.try_divide(F.lit(_MARGIN_FACTOR), F.sqrt(sample_count)).alias("margin"),
    )


def measure_null_default_impact(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Compute each named rule's pass rate and the contribution of nulls in a single scan.

    ``known_ratio`` is the pass rate over non-null values, or null if there are none.
    """

    def build_rule_metrics(name: str) -> Column:
        is_null = column_named(rules[name].column).isNull()
        is_passing = passes(rules[name])
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("record_count"),
            F.count_if(is_null).alias("null_count"),
            F.count_if(is_passing).alias("passed_count"),
            F.count_if(is_passing & is_null).alias("passed_by_default"),
            safe_ratio(F.count_if(is_passing), F.count("*")).alias("condition_ratio"),
            F.try_divide(F.count_if(is_passing & ~is_null), F.count_if(~is_null)).alias(
                "known_ratio"
            ),
        )

    return df.agg(F.array(*map(build_rule_metrics, rules)).alias("rules")).select(
        F.inline("rules")
    )


def filter_failing_rows(
    df: DataFrame, rule: Rule, reason_column: str = "reason"
) -> DataFrame:
    """Return the failing rows with a reason: ``missing`` for nulls, otherwise ``value``.

    If ``reason_column`` collides with an existing column, it is prefixed with underscores.
    """
    reason = F.when(column_named(rule.column).isNull(), "missing").otherwise("value")
    return df.filter(~passes(rule)).withColumn(
        make_unique_name(reason_column, df.columns), reason
    )


def count_daily_passes(df: DataFrame, date_column: str, rule: Condition) -> DataFrame:
    """Count total and passing rows for each date present in ``date_column``."""
    return (
        df.groupBy(column_as_date(df, date_column).alias("count_date"))
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(passes(rule)).alias("day_passed"),
        )
        .filter(F.col("count_date").isNotNull())
    )


def compute_running_pass_rates(daily_df: DataFrame) -> DataFrame:
    """Compute daily and cumulative pass rates per table.

    ``daily_df`` is the output of ``count_daily_passes`` with a ``table_name`` column added.
    """
    cumulative_window = Window.partitionBy("table_name").orderBy("count_date")
    cumulative_count = F.sum("day_count").over(cumulative_window)
    return daily_df.select(
        "table_name",
        "count_date",
        "day_count",
        safe_ratio("day_passed", "day_count").alias("day_ratio"),
        cumulative_count.alias("record_count"),
        safe_ratio(F.sum("day_passed").over(cumulative_window), cumulative_count).alias(
            "condition_ratio"
        ),
    )
