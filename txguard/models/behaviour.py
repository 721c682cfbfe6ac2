"""Behavioural features computed from each user's earlier transactions.

Batch and streaming jobs share this code. A stream passes in its baselines, one summary row per user
and location, which contribute to the running totals in place of the rows they aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from txguard.operators.ordering import KeyedWindow, running_sum
from txguard.schemas import build_schema

ARRIVAL_ORDER = ("received_at", "txn_id")

USER_BASELINE_SCHEMA = build_schema(
    user_id=StringType(),
    location=StringType(),
    rows=LongType(),
    log_amounts=DoubleType(),
    received_at=TimestampType(),
    txn_id=LongType(),
    event_ts=TimestampType(),
)


def log_amount() -> Column:
    return F.log1p(F.abs("amount").cast("double"))


def with_behaviour_features(
    transactions: DataFrame, order_by: Sequence[str], baselines: DataFrame | None = None
) -> DataFrame:
    """Add features from the user's preceding rows, sorted by ``order_by``, with no lookahead.

    The added columns are ``earlier_rows``, ``earlier_rows_here`` (at the same location),
    ``earlier_log_amounts`` (sum of log amounts), ``prev_ts`` and ``prev_location``.
    """
    df = _union_baselines(transactions, baselines)
    user_window = KeyedWindow(df, ["user_id"], order_by)
    df = user_window.previous(df, {"prev_ts": "event_ts", "prev_location": "location"})
    df = user_window.running(
        df,
        {
            "all_rows": running_sum("rows"),
            "all_log_amounts": running_sum("log_amounts"),
        },
    )
    df = user_window.running(
        df, {"rows_here": running_sum("rows")}, within=["location"]
    )
    return df.filter(F.isnotnull("amount")).select(
        *transactions.columns,
        (F.col("all_rows") - 1).alias("earlier_rows"),
        (F.col("rows_here") - 1).alias("earlier_rows_here"),
        (F.col("all_log_amounts") - F.col("log_amounts")).alias("earlier_log_amounts"),
        "prev_ts",
        "prev_location",
    )


def _union_baselines(transactions: DataFrame, baselines: DataFrame | None) -> DataFrame:
    df = transactions.withColumns({"rows": F.lit(1), "log_amounts": log_amount()})
    return (
        df if baselines is None else df.unionByName(baselines, allowMissingColumns=True)
    )
