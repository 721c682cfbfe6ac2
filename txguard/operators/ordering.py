"""Skew-safe lags and running aggregates per key.

A standard window sends all of a key's rows to one task. Here a hot key's rows are split into
slices at sampled boundary rows, and the window is partitioned by key and slice. Each slice needs
very little from its neighbours: one row for a lag, or one subtotal for a running aggregate. Other
keys stay in a single slice, and the table is shuffled once in both cases.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txguard.operators.skew import HotKeys, position
from txguard.sources.scratch import materialize

SLICE = "_slice"
_POSITION = "_position"
_IS_COPY = "_is_copy"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate per key, up to the current row or, if ``backwards``, from it on."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    backwards: bool = False


def running_sum(value: Column | str, backwards: bool = False) -> RunningAggregate:
    return RunningAggregate(
        F.sum, lambda a, b: F.coalesce(a + b, a, b), value, backwards
    )


def running_count(backwards: bool = False) -> RunningAggregate:
    return running_sum(F.lit(1), backwards)


def running_max(value: Column | str, backwards: bool = False) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value, backwards)


def running_min(value: Column | str, backwards: bool = False) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value, backwards)


class KeyedWindow:
    """A skew-safe window partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a key. With no keys, the whole table is one ordered sequence.

    The constructor runs a sampling job over ``rows``. The methods accept that DataFrame or one
    derived from it, and keep a ``SLICE`` column in their output so that chained calls share one
    shuffle.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self.keys, self.order = list(keys), list(order_by)
        hot_keys = HotKeys.sample(rows, keys, order_by)
        self.is_hot = hot_keys.is_hot
        self._cuts = _drop_last_position_per_key(hot_keys.sampled_positions, keys)
        sort_key = position(rows.schema[name] for name in [*keys, *order_by])
        self._position = F.when(self.is_hot, sort_key)
        self._cuts_type = rows.select(F.array(self._position)).schema[0].dataType

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE``: the number of boundary rows before this row, or 0 if the key is not hot.

        The binary search is unrolled into one projection per level, which keeps it within
        whole-stage codegen. Each level contains only the boundaries it can compare against.
        """
        if SLICE in rows.columns:
            return rows
        rows = rows.withColumns({_POSITION: self._position, SLICE: F.lit(0)})
        node_index = F.col(SLICE)
        sort_key = F.col(_POSITION)
        for level in reversed(range(len(self._cuts).bit_length())):
            stride = 1 << level
            is_after = sort_key > F.get(
                self._array(self._cuts[stride - 1 :: 2 * stride]), node_index
            )
            rows = rows.withColumn(
                SLICE, 2 * node_index + F.when(is_after, 1).otherwise(0)
            )
        return rows.drop(_POSITION)

    def window(self, backwards: bool = False, within: Sequence[str] = ()) -> WindowSpec:
        """Return the ordered window spec, partitioned by key, slice and ``within``."""
        order_by = map(F.desc, self.order) if backwards else self.order
        return Window.partitionBy(*self.keys, SLICE, *within).orderBy(*order_by)

    def previous(
        self,
        rows: DataFrame,
        columns: Mapping[str, Column | str],
        mark_last: str | None = None,
    ) -> DataFrame:
        """Add ``columns``, each evaluated on the previous row of the same key.

        If set, ``mark_last`` names an extra column that is true for each key's last row.

        A boundary row ends its slice and is copied to the start of the next, where it supplies
        the lag values and is then dropped. ``rows`` must therefore still contain every sampled
        row: do not filter it after sampling, and materialize non-deterministic input beforehand.
        """
        slice_id = F.col(SLICE)
        is_boundary = self._position == F.get(self._array(self._cuts), slice_id)
        target_slices = F.when(is_boundary, F.array(slice_id, slice_id + 1)).otherwise(
            F.array(slice_id)
        )
        input_cols = [name for name in rows.columns if name != SLICE]
        window = self.window()
        new_columns = {
            name: F.lag(value).over(window) for name, value in columns.items()
        }
        if mark_last:
            is_last_in_slice = F.lead(slice_id).over(window).isNull()
            new_columns[mark_last] = is_last_in_slice & ~is_boundary.eqNullSafe(True)
        return (
            self.sliced(rows)
            .select(*input_cols, F.posexplode(target_slices).alias(_IS_COPY, SLICE))
            .withColumns(new_columns)
            .filter(F.col(_IS_COPY) == 0)
            .drop(_IS_COPY)
        )

    def subtotals(
        self,
        sliced_df: DataFrame,
        aggregates: Mapping[str, Column],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate the rows of hot keys by key, slice and ``within``."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return (
            sliced_df.filter(self.is_hot)
            .groupBy(*self.keys, SLICE, *within)
            .agg(*agg_exprs)
        )

    def attach(
        self, sliced_df: DataFrame, subtotals_df: DataFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        """Left join the subtotals to the rows of their slices. Keys that are not hot get nulls.

        The sample size bounds the number of slices, so the subtotals are normally broadcast. The
        cardinality of ``within`` is unbounded, so when it is set they are materialized instead,
        and Spark picks the join strategy from their size.
        """
        key_aliases = {
            name: f"_subtotal_{name}" for name in [*self.keys, SLICE, *within]
        }
        join_condition = reduce(
            and_, (F.equal_null(*pair) for pair in key_aliases.items())
        )
        subtotals_df = subtotals_df.withColumnsRenamed(key_aliases)
        subtotals_df = (
            materialize(subtotals_df, "subtotals")
            if within
            else F.broadcast(subtotals_df)
        )
        return sliced_df.join(subtotals_df, join_condition, "left").drop(
            *key_aliases.values()
        )

    def running(
        self,
        rows: DataFrame,
        totals: Mapping[str, RunningAggregate],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add each running aggregate per key and ``within``, including the current row."""

        def aggregate_preceding_slices(name: str, total: RunningAggregate) -> Column:
            slice_order = F.desc(SLICE) if total.backwards else F.asc(SLICE)
            key_window = Window.partitionBy(*self.keys, *within).orderBy(slice_order)
            return total.aggregate(name).over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            )

        def aggregate_through_current_row(name: str, total: RunningAggregate) -> Column:
            running_window = self.window(total.backwards, within).rowsBetween(
                Window.unboundedPreceding, 0
            )
            return total.merge(
                F.col(name), total.aggregate(total.value).over(running_window)
            )

        sliced_df = self.sliced(rows)
        aggregates = {
            name: total.aggregate(total.value) for name, total in totals.items()
        }
        preceding_totals_df = self.subtotals(sliced_df, aggregates, within).withColumns(
            {
                name: aggregate_preceding_slices(name, total)
                for name, total in totals.items()
            }
        )
        return self.attach(sliced_df, preceding_totals_df, within).withColumns(
            {
                name: aggregate_through_current_row(name, total)
                for name, total in totals.items()
            }
        )

    def _array(self, boundaries: Sequence[str]) -> Column:
        """Parse JSON-encoded boundaries into an array, which the optimizer constant-folds."""
        return F.from_json(F.lit(f"[{','.join(boundaries)}]"), self._cuts_type)


def _drop_last_position_per_key(
    positions: Sequence[str], keys: Sequence[str]
) -> list[str]:
    """Drop each key's last position, so that a boundary row is never the last row of its key."""
    keyed_positions = (
        (encoded, list(map(json.loads(encoded).get, keys))) for encoded in positions
    )
    return [
        encoded
        for (encoded, key), (_, next_key) in pairwise(keyed_positions)
        if key == next_key
    ]


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: Column | str,
) -> DataFrame:
    """Add skew-safe ``lag`` columns, partitioned by ``keys`` and sorted by ``order_by``."""
    return KeyedWindow(rows, keys, order_by).previous(rows, columns).drop(SLICE)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **totals: RunningAggregate,
) -> DataFrame:
    """Add skew-safe running aggregates, partitioned by ``keys`` and sorted by ``order_by``."""
    return KeyedWindow(rows, keys, order_by).running(rows, totals).drop(SLICE)
