"""Distinguish cluster failures from application errors."""

import re

_CANCELLATION_PATTERN = re.compile(
    r"SPARK_JOB_CANCELLED|Job \d+ cancelled|SparkContext.*(shut down|stopped)"
)
_CLUSTER_FAULT_PATTERN = re.compile(
    r"FAILED_READ_FILE|FetchFailed|ExecutorLostFailure|TaskResultLost|java\.io\.IOException"
)


def is_cancellation(error: Exception) -> bool:
    """Return whether the job was cancelled or the SparkContext was stopped."""
    return bool(_CANCELLATION_PATTERN.search(str(error)))


def is_cluster_fault(error: Exception) -> bool:
    """Return whether the error is a cancellation or an I/O, shuffle fetch or executor failure."""
    return is_cancellation(error) or bool(_CLUSTER_FAULT_PATTERN.search(str(error)))


def summarise_error(error: Exception) -> str:
    """Return the first line of the error message, omitting the stack trace."""
    return str(error).strip().partition("\n")[0]
