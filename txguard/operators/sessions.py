"""Sessionization: group a user's rows into sessions in which no gap exceeds a limit.

Rows in the same gap-sized time bucket always belong to the same session, so they are
pre-aggregated to one span per bucket before the shuffle. The window that merges spans into
sessions therefore sees at most one row per bucket, however active the user is.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.functions.instants import (
    MICROSECOND,
    to_micros,
    micros_between,
    period_number,
)


def spans(
    df: DataFrame, timestamp_col: str, max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Return ``first_ts``, ``last_ts`` and the given aggregates per user and time bucket."""
    time_bucket = period_number(timestamp_col, max_gap + MICROSECOND).alias("period")
    bounds = F.min(timestamp_col).alias("first_ts"), F.max(timestamp_col).alias(
        "last_ts"
    )
    return df.groupBy("user_id", time_bucket).agg(*bounds, *aggregates).drop("period")


def with_session_start(spans_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Add ``session_start``, shared by spans that overlap or are at most ``max_gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    prev_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(
        micros_between(prev_end_ts, "first_ts") <= to_micros(max_gap), F.lit(False)
    )
    return spans_df.withColumn(
        "session_start", F.when(~is_same_session, F.col("first_ts"))
    ).withColumn("session_start", F.max("session_start").over(user_window))


def array_union_agg(array_col: str) -> Column:
    """Aggregate an array column into a sorted array of its distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_col))))
