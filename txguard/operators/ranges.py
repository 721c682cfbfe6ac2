"""Aggregate events over time ranges without a range join.

The cost of a range join or sliding window frame is the product of a user's row and range counts.
Here a range's totals are computed as the difference between the running totals at its boundaries.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.functions.instants import MICROSECOND, to_micros, shift_timestamp
from txguard.operators.classify import EVENT_ORDER
from txguard.operators.ordering import (
    KeyedWindow,
    running_max,
    running_min,
    running_sum,
)
from txguard.operators.skew import HotKeys
from txguard.sources.scratch import materialize

_OPENS, _CLOSES, _EVENT = 0, 1, 2


def compute_range_totals(
    events_df: DataFrame,
    ranges_df: DataFrame,
    sum_cols: Mapping[str, str],
    also_local: bool = False,
) -> DataFrame:
    """For each range, aggregate the same user's events that fall within it.

    ``events_df`` has ``user_id``, ``event_ts`` and a unique ``txn_id``. ``ranges_df`` has
    ``user_id``, a unique ``range_id``, an inclusive ``start_ts``, and an exclusive end given as
    ``end_ts`` and ``end_id``: events at ``end_ts`` count only if their ID is below a non-null
    ``end_id``.

    The result has ``range_id``, ``user_id``, ``events``, ``first_ts``, ``last_ts`` and one sum per
    entry of ``sum_cols`` (output name to event column). With ``also_local``, both inputs need a
    ``location``, and ``local_events`` counts the events at the range's location.
    """
    common_cols = ["user_id", "location"] if also_local else ["user_id"]
    markers = F.array(
        _boundary_marker(_OPENS, "start_ts", F.lit(None)),
        _boundary_marker(_CLOSES, "end_ts", F.col("end_id")),
    )
    timeline_df = events_df.select(
        *common_cols, *EVENT_ORDER, F.lit(_EVENT).alias("kind"), *sum_cols.values()
    ).unionByName(
        ranges_df.select(*common_cols, "range_id", F.inline(markers)),
        allowMissingColumns=True,
    )

    is_event = F.col("kind") == _EVENT
    event_count = running_sum(is_event.cast("int"))
    event_ts = F.when(is_event, F.col("event_ts"))
    sum_aggs = {
        "events": event_count,
        **{name: running_sum(column) for name, column in sum_cols.items()},
    }
    timestamp_aggs = {
        "next_ts": running_min(event_ts, backwards=True),
        "latest_ts": running_max(event_ts),
    }
    user_window = KeyedWindow(
        timeline_df, ["user_id"], [*EVENT_ORDER, "kind", "range_id"]
    )
    cumulative_df = user_window.running(timeline_df, sum_aggs | timestamp_aggs)
    if also_local:
        sum_aggs["local_events"] = event_count
        cumulative_df = user_window.running(
            cumulative_df, {"local_events": event_count}, within=["location"]
        )

    range_aggs = {
        name: _total_at_marker(_CLOSES, name, 0) - _total_at_marker(_OPENS, name, 0)
        for name in sum_aggs
    }
    range_aggs["first_ts"] = F.when(
        range_aggs["events"] > 0, _total_at_marker(_OPENS, "next_ts")
    )
    range_aggs["last_ts"] = F.when(
        range_aggs["events"] > 0, _total_at_marker(_CLOSES, "latest_ts")
    )
    return (
        cumulative_df.filter(~is_event)
        .groupBy("range_id", "user_id")
        .agg(*(column.alias(name) for name, column in range_aggs.items()))
    )


def compute_trailing_totals(
    events_df: DataFrame, lookback: timedelta, value_col: str
) -> DataFrame:
    """For each event, aggregate the same user's events in ``[event_ts - lookback, event_ts]``.

    The result has ``user_id``, ``event_ts``, ``txn_id``, ``events`` (the count), ``first_ts`` and
    ``total`` (the sum of ``value_col``). Boundary markers triple the row count, so they are used
    only for hot keys. Other users get both ends of the range from expanding window frames.
    """
    is_hot = HotKeys.sample(events_df, ["user_id"], EVENT_ORDER).is_hot
    output_cols = "user_id", *EVENT_ORDER, "events", "first_ts", "total"

    event_us = F.unix_micros("event_ts")
    lookback_us = to_micros(lookback)
    user_window = Window.partitionBy("user_id").orderBy(event_us)
    through_current = user_window.rangeBetween(Window.unboundedPreceding, 0)
    before_lookback = user_window.rangeBetween(
        Window.unboundedPreceding, -lookback_us - 1
    )
    from_lookback_start = user_window.orderBy(event_us.desc()).rangeBetween(
        Window.unboundedPreceding, lookback_us
    )

    def aggregate_over_lookback(aggregate: Column) -> Column:
        return aggregate.over(through_current) - F.coalesce(
            aggregate.over(before_lookback), F.lit(0)
        )

    non_hot_totals_df = events_df.filter(~is_hot).withColumns(
        {
            "events": aggregate_over_lookback(F.count("*")),
            "total": aggregate_over_lookback(F.sum(value_col)),
            "first_ts": F.min("event_ts").over(from_lookback_start),
        }
    )
    hot_events_df = materialize(events_df.filter(is_hot), "hot-events")
    ranges_df = hot_events_df.select(
        F.struct(*EVENT_ORDER).alias("range_id"),
        "user_id",
        shift_timestamp("event_ts", -lookback).alias("start_ts"),
        shift_timestamp("event_ts", MICROSECOND).alias("end_ts"),
        F.lit(None).alias("end_id"),
    )
    hot_totals_df = compute_range_totals(
        hot_events_df, ranges_df, {"total": value_col}
    ).select("*", "range_id.*")
    return non_hot_totals_df.select(*output_cols).union(
        hot_totals_df.select(*output_cols)
    )


def _boundary_marker(kind: int, timestamp_col: str, before_id: Column) -> Column:
    """Build a timeline row for a range boundary.

    A null ID sorts before every event with the same timestamp.
    """
    return F.struct(
        F.col(timestamp_col).alias("event_ts"),
        before_id.cast("bigint").alias("txn_id"),
        F.lit(kind).alias("kind"),
    )


def _total_at_marker(kind: int, column: str, default: int | None = None) -> Column:
    """Return an aggregate that selects the running total at a range's start or end marker."""
    return F.coalesce(
        F.max(F.when(F.col("kind") == kind, F.col(column))), F.lit(default)
    )
