"""Evaluation of a manually maintained catalog of SQL rules, some of which may be invalid.

Spark SQL evaluates rule expressions with the job's privileges, so the catalog is trusted like the
job's own code. It may still contain errors, and an invalid rule must not affect the other rules.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.errors import summarise_error, is_cluster_fault
from tidemark.functions.names import name_parts
from tidemark.functions.rules import with_run_date
from tidemark.parallel import map_concurrently
from tidemark.sources.literals import create_local_relation
from tidemark.sources.readers import Sources

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = """
    rule_id bigint, schema_name string, table_name string, outcome string, record_count bigint,
    passed_count bigint, failed_count bigint, unknown_count bigint, condition_ratio double
"""


class _RuleResult(NamedTuple):
    outcome: str
    record_count: int | None = None
    passed_count: int | None = None
    failed_count: int | None = None
    unknown_count: int | None = None
    condition_ratio: float | None = None


def profile_rules(rules_df: DataFrame, sources: Sources, run_day: date) -> DataFrame:
    """Count the rows where each rule is true, false and null, or report why it cannot run.

    ``rules_df`` has ``rule_id``, ``table_full_name`` and ``rule_text``, in which ``run_date``
    refers to ``run_day``. The outcome is ``ok``, ``bad_name``, ``unknown_table`` or ``bad_rule``.
    All rules for a table share one scan, which runs eagerly because some errors are data-dependent.
    """
    rules_by_table = defaultdict(list)
    for rule in rules_df.withColumn("table", name_parts("table_full_name")).collect():
        rules_by_table[rule.table].append(rule)

    def profile_table(table: Row | None) -> list[tuple]:
        rule_texts = sorted({rule.rule_text for rule in rules_by_table[table]})
        if table is None:
            results = dict.fromkeys(rule_texts, _RuleResult("bad_name"))
        elif (df := sources.find(*table)) is None:
            results = dict.fromkeys(rule_texts, _RuleResult("unknown_table"))
        else:
            df = with_run_date(df, run_day).alias(table.table_name)
            predicates = [text for text in rule_texts if _is_row_predicate(df, text)]
            results = _evaluate_rules(df, predicates)
            if len(results) < len(predicates):
                # Verify that the table is readable before attributing a failure to a rule.
                df.write.save(format="noop", mode="overwrite")
        table_key = table or (None, None)
        return [
            (
                rule.rule_id,
                *table_key,
                *results.get(rule.rule_text, _RuleResult("bad_rule")),
            )
            for rule in rules_by_table[table]
        ]

    profiles = map_concurrently(sources.spark, profile_table, rules_by_table)
    return create_local_relation(
        sources.spark, (row for rows in profiles for row in rows), _RESULT_SCHEMA
    )


def _is_row_predicate(df: DataFrame, rule_text: str) -> bool:
    """Check whether ``rule_text`` is a single row-level boolean expression. No data is read."""
    try:
        # The bare form rejects unbalanced parentheses; the wrapped form rejects a trailing alias.
        df.filter(rule_text).filter(f"({rule_text}\n)")
    except (PySparkException, Py4JJavaError) as error:
        _log_rule_error_or_raise(error, [rule_text])
        return False
    return True


def _evaluate_rules(df: DataFrame, rule_texts: Sequence[str]) -> dict[str, _RuleResult]:
    """Evaluate the rules in one batch, bisecting on error to isolate and omit those that raise."""
    if not rule_texts:
        return {}
    try:
        return dict(zip(rule_texts, _count_rule_results(df, rule_texts)))
    except (PySparkException, Py4JJavaError) as error:
        _log_rule_error_or_raise(error, rule_texts)
    if len(rule_texts) == 1:
        return {}
    midpoint = len(rule_texts) // 2
    return _evaluate_rules(df, rule_texts[:midpoint]) | _evaluate_rules(
        df, rule_texts[midpoint:]
    )


def _count_rule_results(df: DataFrame, rule_texts: Sequence[str]) -> list[_RuleResult]:
    results_df = df.select(
        *(F.expr(text).alias(f"rule_{i}") for i, text in enumerate(rule_texts))
    )
    count_exprs = (
        F.struct(F.count_if(name), F.count(name)) for name in results_df.columns
    )
    [(total, *counts)] = results_df.agg(F.count("*"), *count_exprs).collect()
    return [
        _RuleResult(
            "ok",
            total,
            passed,
            non_null - passed,
            total - non_null,
            passed / max(total, 1),
        )
        for passed, non_null in counts
    ]


def _log_rule_error_or_raise(
    error: PySparkException | Py4JJavaError, rule_texts: Sequence[str]
) -> None:
    """Log errors the rules may have caused and re-raise any others, such as a missing file."""
    if is_cluster_fault(error):
        raise error
    logger.warning("Cannot evaluate %s: %s", list(rule_texts), summarise_error(error))
