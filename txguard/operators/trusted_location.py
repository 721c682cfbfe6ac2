"""Evaluate the travel rule against the last trusted (unflagged) row instead of the previous row.

Each result depends on earlier results, which a window function cannot express, so a sequential
Python scan runs over sorted partitions in constant memory. It only processes runs of closely
spaced transactions with multiple locations; all other rows are trusted and stay in the JVM.
Skewed users (hot keys) are still processed in parallel slices: a first pass over a small subset
of their history finds the initial trusted row for each slice.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txguard.functions.instants import (
    MICROSECOND,
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from txguard.operators.classify import EVENT_ORDER
from txguard.operators.ordering import SLICE, KeyedWindow, running_min
from txguard.schemas import build_schema
from txguard.settings import Rules
from txguard.sources.scratch import materialize

_EVENT_COLUMNS = [*EVENT_ORDER, "location"]
_TRUSTED_COLUMNS = [f"trusted_{name}" for name in _EVENT_COLUMNS]


def detect_travel_from_trusted(
    transactions: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return rows in another country within the travel window of the user's last unflagged row."""
    events_df = transactions.select("user_id", *_EVENT_COLUMNS)
    keyed_window = KeyedWindow(events_df, ["user_id"], EVENT_ORDER)
    events_df = keyed_window.sliced(events_df)

    candidates_df = _select_transition_candidates(
        events_df.filter(keyed_window.is_hot), keyed_window, rules.travel_window
    )
    initial_trusted_df = (
        _propagate_trusted_row(
            candidates_df.repartition("user_id"), ["user_id"], rules.travel_window
        )
        .groupBy("user_id", (F.col(SLICE) + 1).alias("next_slice"))
        .agg(F.max(F.struct(*_TRUSTED_COLUMNS)).alias("trusted"))
        .select("user_id", "trusted.*", "next_slice")
    )
    group_cols = ["user_id", SLICE]
    multi_location_df = find_multi_location_runs(
        events_df.union(initial_trusted_df), group_cols, rules.travel_window
    )
    with_trusted_df = _propagate_trusted_row(
        multi_location_df, group_cols, rules.travel_window
    )
    return with_trusted_df.filter(F.col("trusted_txn_id") != F.col("txn_id")).select(
        "txn_id",
        "user_id",
        "location",
        "trusted_txn_id",
        "trusted_location",
        micros_between("trusted_event_ts", "event_ts").alias("gap_us"),
    )


def find_multi_location_runs(
    df: DataFrame, group_cols: Sequence[str], window: timedelta
) -> DataFrame:
    """Sessionize each group on gaps over ``window`` and keep the runs with multiple locations.

    The first row of a run is always trusted, so dropping whole runs does not affect other results.
    """
    ordered_window = Window.partitionBy(*group_cols).orderBy(*EVENT_ORDER)
    is_run_start = micros_between(
        F.lag("event_ts").over(ordered_window), "event_ts"
    ) > to_micros(window)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy(*group_cols, "run")
    return (
        df.withColumn("opens", is_run_start)
        .withColumn("run", F.count_if("opens").over(cumulative_window))
        .withColumn(
            "is_contested",
            F.min("location").over(run_window) != F.max("location").over(run_window),
        )
        .filter("is_contested")
        .select(*df.columns)
    )


def _select_transition_candidates(
    df: DataFrame, keyed_window: KeyedWindow, window: timedelta
) -> DataFrame:
    """Select the rows that determine changes of trusted location.

    Returns at most three rows per user, slice, location and window-sized time bucket. Within a
    bucket, a trusted location stays trusted from its first row to its last. If it then expires,
    the first row more than ``window`` after that last row becomes the trusted row.
    """
    expiry_interval = window + MICROSECOND
    event = F.struct(*_EVENT_COLUMNS)
    visit_keys = (
        "user_id",
        SLICE,
        "location",
        period_number("event_ts", expiry_interval).alias("period"),
    )
    visits_df = materialize(
        df.groupBy(*visit_keys).agg(
            F.min(event).alias("first"), F.max(event).alias("last")
        ),
        "visits",
    )
    expirations_df = visits_df.select(
        "user_id", shift_timestamp("last.event_ts", expiry_interval).alias("event_ts")
    )
    is_transaction = F.isnotnull("txn_id")
    successors_df = keyed_window.running(
        df.drop(SLICE).unionByName(expirations_df, allowMissingColumns=True),
        {"heir": running_min(F.when(is_transaction, event), backwards=True)},
    ).filter(~is_transaction & F.isnotnull("heir"))
    boundaries_df = visits_df.select("user_id", F.inline(F.array("first", "last")))
    return keyed_window.sliced(
        boundaries_df.union(successors_df.select("user_id", "heir.*")).distinct()
    )


def _propagate_trusted_row(
    df: DataFrame, group_cols: Sequence[str], window: timedelta
) -> DataFrame:
    """Add ``trusted_*`` columns from the latest trusted row, which may be the row itself.

    ``df`` must be partitioned by ``group_cols``.
    """
    window_us = to_micros(window)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def to_list(column: pa.Array) -> list:
        return column.to_numpy(zero_copy_only=False).tolist()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = trusted_row = trusted_us = trusted_location = None
        for batch in batches:
            group_keys = zip(*(to_list(batch[name]) for name in group_cols))
            columns = (
                batch["event_ts"].cast(pa.int64()),
                batch["txn_id"],
                batch["location"],
            )
            trusted_rows = []
            for key, row in zip(group_keys, zip(*map(to_list, columns))):
                event_us, _, location = row
                is_new_group = key != current_key
                if (
                    is_new_group
                    or location == trusted_location
                    or event_us - trusted_us > window_us
                ):
                    current_key = key
                    trusted_row = row
                    trusted_us = event_us
                    trusted_location = location
                trusted_rows.append(trusted_row)
            for name, source_col, values in zip(
                _TRUSTED_COLUMNS, _EVENT_COLUMNS, zip(*trusted_rows)
            ):
                batch = batch.append_column(
                    name, pa.array(values, batch[source_col].type)
                )
            yield batch

    types = {field.name: field.dataType for field in df.schema}
    schema = build_schema(
        **types,
        **{
            name: types[source_col]
            for name, source_col in zip(_TRUSTED_COLUMNS, _EVENT_COLUMNS)
        },
    )
    sorted_df = df.sortWithinPartitions(*group_cols, *EVENT_ORDER)
    return sorted_df.mapInArrow(scan_partition, schema)
