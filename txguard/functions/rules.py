"""Fraud rules shared by all batch and streaming jobs.

The rules read a row's ``amount``, ``event_ts`` and ``location``, plus the ``prev_ts`` and
``prev_location`` of the same user's previous row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txguard.functions.instants import to_micros, micros_between
from txguard.schemas import ALERTS, VALIDATED
from txguard.settings import Rules

HIGH_VALUE = "HIGH_VALUE"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
CLEARED = "VALIDATED"
LATE = "LATE"
REJECTED = "REJECTED"


def gap_us() -> Column:
    """Return microseconds since the previous row; negative if that row has a later timestamp."""
    return micros_between("prev_ts", "event_ts")


def has_location_changed() -> Column:
    return F.col("location") != F.col("prev_location")


def is_high_value(rules: Rules) -> Column:
    return F.col("amount") > rules.high_value_threshold


def is_impossible_travel(rules: Rules) -> Column:
    """Check for a location change within the travel window (inclusive). False for a user's first row."""
    in_window = gap_us().between(0, to_micros(rules.travel_window))
    return F.coalesce(has_location_changed() & in_window, F.lit(False))


def fraud_reason(rules: Rules) -> Column:
    """Return the fraud reason, or null. Impossible travel takes precedence over high value."""
    return F.when(is_impossible_travel(rules), IMPOSSIBLE_TRAVEL).when(
        is_high_value(rules), HIGH_VALUE
    )


def verdict(reason_col: Column | str = "fraud_reason") -> Column:
    """Return the fraud reason, or ``CLEARED`` if it is null."""
    return F.coalesce(reason_col, F.lit(CLEARED))


def ledger_name(reason_col: str = "fraud_reason") -> Column:
    """Return the name of the target ledger for a classified row."""
    return F.when(F.isnull(reason_col), VALIDATED).otherwise(ALERTS)
