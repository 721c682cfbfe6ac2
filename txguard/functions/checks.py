"""Column expressions that validate transactions against the ledger constraints."""

from datetime import timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from txguard.functions.instants import to_micros
from txguard.functions.money import fits_money_type
from txguard.schemas import MAX_TEXT_LENGTHS

BAD_PAYLOAD = "bad_payload"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_FIELD = "missing_field"
TOO_LONG = "too_long"
BAD_AMOUNT = "bad_amount"
FUTURE_TIMESTAMP = "future_timestamp"


def is_text_within_limits() -> Column:
    """Check string column lengths: false if any is too long, otherwise null if any is null."""
    return reduce(
        and_, (F.length(name) <= limit for name, limit in MAX_TEXT_LENGTHS.items())
    )


def reject_reason() -> Column:
    """Return the first constraint that a transaction violates, or null if it is valid."""
    amount = F.col("amount")
    return (
        F.when(F.isnull("event_ts"), BAD_TIMESTAMP)
        .when(reduce(or_, map(F.isnull, MAX_TEXT_LENGTHS)), MISSING_FIELD)
        .when(~is_text_within_limits(), TOO_LONG)
        .when(amount.isNull() | ~fits_money_type(amount), BAD_AMOUNT)
    )


def is_future_dated(max_clock_lead: timedelta) -> Column:
    """Check whether the event time is more than ``max_clock_lead`` after the arrival time."""
    return F.unix_micros("event_ts") - F.unix_micros("received_at") > to_micros(
        max_clock_lead
    )


def is_bookable() -> Column:
    """Match rows with no ``reject_reason``, in a form that allows Parquet predicate pushdown."""
    return (
        F.isnotnull("event_ts")
        & is_text_within_limits()
        & fits_money_type(F.col("amount"))
    )
