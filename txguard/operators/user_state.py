"""Build and update the detector's state table: each user's latest event time and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.operators.classify import EVENT_ORDER

_INSERTED = "inserted"
_UPDATED = "updated"
_KEPT = "kept"


def get_latest_per_user(
    df: DataFrame, time_col: str = "event_ts", order_cols: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return each user's latest time and location by ``order_cols``, using map-side aggregation."""
    state = F.struct(
        F.col(time_col).alias("last_event_ts"), F.col("location").alias("last_location")
    )
    latest_state = F.max_by(state, F.struct(*order_cols))
    return (
        df.groupBy("user_id")
        .agg(latest_state.alias("last"))
        .select("user_id", "last.*")
    )


def derive_state_from_ledgers(history: DataFrame) -> DataFrame:
    """Derive user state from ledger history, ignoring IDs as they are unrelated across ledgers."""
    return get_latest_per_user(
        history, "timestamp", ["timestamp", "created_at", "location"]
    )


def merge_state(saved_state: DataFrame, transactions: DataFrame) -> DataFrame:
    """Upsert each user's latest transaction into the state, unless the saved state is newer.

    ``merge_action`` records whether the user's row was inserted, updated or kept.
    """
    updates_df = get_latest_per_user(transactions).toDF(
        "user_id", "new_ts", "new_location"
    )
    is_newer = F.isnull("last_event_ts") | (F.col("last_event_ts") <= F.col("new_ts"))
    action = (
        F.when(F.isnull("was_saved"), _INSERTED)
        .when(F.isnotnull("new_ts") & is_newer, _UPDATED)
        .otherwise(_KEPT)
    )
    is_unchanged = action == _KEPT
    return (
        saved_state.withColumn("was_saved", F.lit(True))
        .join(updates_df, "user_id", "full")
        .select(
            "user_id",
            F.when(is_unchanged, F.col("last_event_ts"))
            .otherwise(F.col("new_ts"))
            .alias("last_event_ts"),
            F.when(is_unchanged, F.col("last_location"))
            .otherwise(F.col("new_location"))
            .alias("last_location"),
            action.alias("merge_action"),
        )
    )
