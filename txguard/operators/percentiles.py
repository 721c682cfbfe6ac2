"""Exact percentiles per key, without holding all of a key's values in one task's memory."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.operators.ordering import SLICE, KeyedWindow


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    identity: Sequence[str],
    **percentiles: int
) -> DataFrame:
    """Return one row per key with each named percentile, using the nearest-rank method.

    A percentile is the value at rank ``ceil(n * percent / 100)``. For a hot key, per-slice row
    counts identify the slices that contain a target rank. Only those are shuffled and sorted, so
    a very large group costs little more than a scan.
    """
    rows = rows.select(*keys, value, *identity)
    keyed_window = KeyedWindow(rows, keys, [value, *identity])
    rows = keyed_window.sliced(rows)

    all_slices = Window.partitionBy(*keys)
    preceding_slices = all_slices.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_counts_df = keyed_window.subtotals(
        rows, {"slice_rows": F.count("*")}
    ).withColumns(
        {
            "rows_before": F.coalesce(
                F.sum("slice_rows").over(preceding_slices), F.lit(0)
            ),
            "key_rows": F.sum("slice_rows").over(all_slices),
        }
    )
    target_ranks = {
        name: _percentile_rank(percent) for name, percent in percentiles.items()
    }
    offset = F.col("rows_before")
    rank_in_slice = (
        rank.between(offset + 1, offset + F.col("slice_rows"))
        for rank in target_ranks.values()
    )
    whole_slice = keyed_window.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = (
        keyed_window.attach(rows, slice_counts_df)
        .filter(offset.isNull() | reduce(or_, rank_in_slice))
        .withColumns(
            {
                "rank": F.coalesce(offset, F.lit(0))
                + F.row_number().over(keyed_window.window()),
                "key_rows": F.coalesce("key_rows", F.count("*").over(whole_slice)),
            }
        )
    )
    rank_matches = {name: F.col("rank") == rank for name, rank in target_ranks.items()}
    return (
        ranked_df.filter(reduce(or_, rank_matches.values()))
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(is_match, F.col(value))).alias(name)
                for name, is_match in rank_matches.items()
            )
        )
    )


def _percentile_rank(percent: int) -> Column:
    ceil_rank = F.call_function("div", F.col("key_rows") * percent + 99, F.lit(100))
    return F.greatest(ceil_rank, F.lit(1))
