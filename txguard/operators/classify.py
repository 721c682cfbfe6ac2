"""Classify transactions by comparing each with the same user's previous transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.checks import is_bookable
from txguard.functions.rules import fraud_reason
from txguard.operators.ordering import SLICE, KeyedWindow, with_lag
from txguard.settings import Rules

EVENT_ORDER = ("event_ts", "txn_id")

_IS_NEW = "_is_new"
_IS_LAST = "_is_last"


def filter_valid_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return the transactions that satisfy the ledger constraints. Only these are classified."""
    return transactions_df.filter(is_bookable())


def with_previous_event(
    transactions_df: DataFrame, order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Add ``prev_ts`` and ``prev_location`` from the user's previous row, even if it is flagged."""
    return with_lag(
        transactions_df,
        ["user_id"],
        order_by,
        prev_ts="event_ts",
        prev_location="location",
    )


def apply_rules(transactions_df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``fraud_reason`` and ``is_fraud``. Requires ``prev_ts`` and ``prev_location``."""
    reason = fraud_reason(rules)
    return transactions_df.withColumns(
        {"fraud_reason": reason, "is_fraud": reason.isNotNull()}
    )


def classify(
    transactions_df: DataFrame,
    rules: Rules = Rules(),
    order_by: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Classify valid transactions in event-time order, with one shuffle and no Python UDFs."""
    return apply_rules(with_previous_event(transactions_df, order_by), rules)


def classify_from_state(
    transactions_df: DataFrame, state_df: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Like ``classify``, but compare each user's first row with their saved time and location.

    ``used_saved_state`` is true for the rows that were compared with saved state.
    """
    return classify_new_rows(
        build_histories_from_state(transactions_df, state_df), rules
    )


def build_histories_from_state(
    transactions_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Combine each user's saved state and new transactions into one history.

    The result is the input to ``classify_new_rows`` and ``extract_latest_state``. State rows
    are unioned in and sort first, so they share the same shuffle and avoid a join on the skewed
    user key. State rows with a null timestamp or location are dropped.
    """
    saved_state_df = state_df.dropna(subset=["last_event_ts", "last_location"]).select(
        "user_id",
        F.col("last_event_ts").alias("event_ts"),
        F.col("last_location").alias("location"),
        F.lit(False).alias(_IS_NEW),
    )
    combined_df = transactions_df.withColumn(_IS_NEW, F.lit(True)).unionByName(
        saved_state_df, allowMissingColumns=True
    )
    lag_columns = {
        "prev_ts": "event_ts",
        "prev_location": "location",
        "used_saved_state": ~F.col(_IS_NEW),
    }
    user_window = KeyedWindow(combined_df, ["user_id"], [_IS_NEW, *EVENT_ORDER])
    return user_window.previous(combined_df, lag_columns, mark_last=_IS_LAST).drop(
        SLICE
    )


def classify_new_rows(histories_df: DataFrame, rules: Rules) -> DataFrame:
    """Classify the new transactions in the output of ``build_histories_from_state``."""
    classified_df = apply_rules(
        histories_df.filter(_IS_NEW).drop(_IS_NEW, _IS_LAST), rules
    )
    return classified_df.fillna({"used_saved_state": False})


def extract_latest_state(histories_df: DataFrame) -> DataFrame:
    """Return each user's final state from the output of ``build_histories_from_state``.

    Needs no extra shuffle. A new row replaces the saved state even if its timestamp is earlier.
    """
    return histories_df.filter(_IS_LAST).select(
        "user_id",
        F.col("event_ts").alias("last_event_ts"),
        F.col("location").alias("last_location"),
    )
