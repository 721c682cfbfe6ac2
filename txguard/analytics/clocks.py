"""Analysis for tuning how much sender clock skew the live detector should tolerate."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txguard.functions.checks import is_bookable, is_future_dated
from txguard.functions.instants import MINUTE, to_micros, period_number
from txguard.functions.money import round_to_cents, total
from txguard.session import get_parallelism
from txguard.settings import StreamTiming

CLOCK_SKEW_LIMITS = tuple(minutes * MINUTE for minutes in (0, 1, 2, 5, 10, 60))


def sweep_clock_skew_limits(
    transactions: DataFrame,
    skew_limits: Sequence[timedelta] = CLOCK_SKEW_LIMITS,
    watermark_delay: timedelta = StreamTiming.watermark_delay,
    every: timedelta = MINUTE,
) -> DataFrame:
    """Count and sum the valid payments quarantined or late at each skew limit (``lead_seconds``).

    A tight limit quarantines more rows. A loose one lets fast clocks advance the watermark, which
    makes other users' payments late. Rows are grouped by arrival time into micro-batches of length
    ``every``, each checked against the watermark set by earlier batches. The result is empty if
    there are no valid rows.
    """
    skew_checks = (
        F.struct(
            F.lit(limit.total_seconds()).alias("lead_seconds"),
            is_future_dated(limit).alias("ahead"),
        )
        for limit in sorted(set(skew_limits))
    )
    # A backlog may arrive within one batch, so join the watermark back on a salted key.
    salted_keys = ["lead_seconds", "batch", "salt"]
    rows = transactions.filter(is_bookable()).select(
        period_number("received_at", every).alias("batch"),
        F.pmod(
            F.hash("txn_id"), F.lit(get_parallelism(transactions.sparkSession))
        ).alias("salt"),
        "event_ts",
        "received_at",
        round_to_cents().alias("amount"),
    )
    exploded = rows.select("*", F.inline(F.array(*skew_checks)))
    is_quarantined = F.col("ahead")
    max_event_us = F.max(
        F.when(~is_quarantined, 1000 * F.unix_millis("event_ts"))
    ).alias("newest_us")
    salted_maxima = exploded.groupBy(*salted_keys).agg(max_event_us)
    batch_window = Window.partitionBy("lead_seconds").orderBy("batch")
    prior_max_us = F.max(F.max("newest_us")).over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = salted_maxima.groupBy("lead_seconds", "batch").agg(
        (prior_max_us - to_micros(watermark_delay)).alias("watermark_us")
    )
    is_late = ~is_quarantined & (F.unix_micros("event_ts") <= F.col("watermark_us"))
    return (
        exploded.join(
            salted_maxima.join(watermarks, ["lead_seconds", "batch"]), salted_keys
        )
        .groupBy("lead_seconds")
        .agg(
            F.count_if(is_quarantined).alias("quarantined_rows"),
            total(F.when(is_quarantined, F.col("amount"))).alias("quarantined_amount"),
            F.count_if(is_late).alias("late_rows"),
            total(F.when(is_late, F.col("amount"))).alias("late_amount"),
        )
    )
