"""Index of all plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    activity,
    extracts,
    histories,
    loads,
    models,
    monitors,
    quality,
    streams,
    volume,
)
from tidemark.plans.steps import columns, conditions, measures, storage

Plan = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    volume,
    monitors,
    histories,
    extracts,
    loads,
    quality,
    activity,
    streams,
    models,
)
_STEP_MODULES = (storage, conditions, measures, columns)

PLANS: dict[str, Plan] = {
    name: function
    for module in (*_JOB_MODULES, *_STEP_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
