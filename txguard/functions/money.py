"""Money is compared as it was sent, then stored and summed as exact cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txguard.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

# The smallest magnitude that needs a thirteenth integer digit once rounded to cents.
_OVERFLOW_THRESHOLD = 999_999_999_999.995


def fits_money_type(amount: Column) -> Column:
    """Whether a double fits the ledgers' money type. NaN sorts above everything, so it fails."""
    return (amount > -_OVERFLOW_THRESHOLD) & (amount < _OVERFLOW_THRESHOLD)


def round_to_cents(amount: str = "amount") -> Column:
    """Round to cents, halves away from zero; null if the result would not fit."""
    return F.col(amount).try_cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """The exact sum of a money column, 0 over no rows."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
