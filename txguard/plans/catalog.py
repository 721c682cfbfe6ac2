"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txguard.plans import (
    detection,
    ingestion,
    investigation,
    ledgers,
    live,
    monitoring,
    reporting,
    scoring,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    ingestion,
    detection,
    live,
    reporting,
    ledgers,
    investigation,
    monitoring,
    scoring,
)


def discover_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
