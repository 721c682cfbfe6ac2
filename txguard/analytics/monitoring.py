"""Data quality, latency and drift metrics for the feeds and the payment-to-ledger pipeline."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions import payloads
from txguard.functions.checks import is_text_within_limits
from txguard.functions.instants import MINUTE, to_micros, micros_between, utc_date
from txguard.functions.money import fits_money_type
from txguard.operators.ordering import with_lag
from txguard.operators.percentiles import exact_percentiles
from txguard.schemas import TRANSACTION_FIELDS
from txguard.settings import StreamTiming

AMOUNT_BIN_EDGES = (10, 50, 100, 500, 1000, 5000)

_NULL_COUNT_COLUMNS = {
    "null_user": "user_id",
    "null_time": "event_ts",
    "null_category": "merchant_category",
    "null_amount": "amount",
    "null_location": "location",
}


def compute_feed_quality(
    feed: DataFrame, timing: StreamTiming = StreamTiming()
) -> DataFrame:
    """Count the raw feed rows that fail each data quality check, per arrival date.

    ``repeats`` counts duplicates: the day's rows minus the payments first seen that day.
    """
    feed = feed.withColumn("received_date", utc_date("received_at"))
    delay_us = micros_between("event_ts", "received_at")
    failure_conditions = {
        **{name: F.isnull(column) for name, column in _NULL_COUNT_COLUMNS.items()},
        "bad_amounts": ~fits_money_type(F.col("amount")),
        "too_long": ~is_text_within_limits(),
        "future_dated": delay_us < 0,
        "delayed": delay_us > to_micros(timing.watermark_delay),
    }
    daily_counts = feed.groupBy("received_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    first_seen = (
        feed.groupBy(*TRANSACTION_FIELDS)
        .agg(F.min("received_date").alias("received_date"))
        .groupBy("received_date")
        .agg(F.count("*").alias("first_seen"))
    )
    duplicate_count = (F.col("row_count") - F.coalesce("first_seen", F.lit(0))).alias(
        "repeats"
    )
    return daily_counts.join(first_seen, "received_date", "left").select(
        *daily_counts.columns, duplicate_count
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level JSON fields by name and type: count, arrival range and schema match."""
    expected_types = F.create_map(
        *map(F.lit, chain.from_iterable(payloads.JSON_FIELD_TYPES.items()))
    )
    return (
        messages.select("received_at", F.inline(payloads.infer_field_types("payload")))
        .groupBy("member_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn(
            "in_schema", F.equal_null(expected_types[F.col("member_name")], "json_type")
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between the stored messages of each topic partition."""
    lagged = with_lag(
        messages.select("topic_partition", "topic_offset", "message_id", "received_at"),
        ["topic_partition"],
        ["topic_offset", "message_id"],
        prev_offset="topic_offset",
        received_before="received_at",
    )
    offset = F.col("topic_offset")
    prev_offset = F.col("prev_offset")
    return lagged.filter(offset - prev_offset > 1).select(
        "topic_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_messages"),
        "received_before",
        F.col("received_at").alias("received_after"),
    )


def compute_write_latency(history: DataFrame) -> DataFrame:
    """Compute exact percentiles of payment-to-booking latency per ledger and booking date."""
    group_cols = ["ledger", "booked_date"]
    rows = history.withColumns(
        {
            "booked_date": utc_date("created_at"),
            "latency_us": micros_between("timestamp", "created_at"),
        }
    )
    percentile_levels = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    latency = F.col("latency_us")
    counts = rows.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.max(latency).alias("max_us"),
        F.count_if(latency < 0).alias("future_dated"),
        F.count_if(latency > to_micros(15 * MINUTE)).alias("over_15_minutes"),
    )
    percentiles = exact_percentiles(
        rows, group_cols, "latency_us", ["id"], **percentile_levels
    )
    return counts.join(percentiles, group_cols).select(
        *group_cols,
        "row_count",
        *percentile_levels,
        "max_us",
        "future_dated",
        "over_15_minutes",
    )


def amount_drift(
    transactions: DataFrame,
    history: DataFrame,
    bin_edges: Sequence[float] = AMOUNT_BIN_EDGES,
) -> DataFrame:
    """Compute each category's population stability index (PSI) of new versus historical amounts.

    Add-one smoothing keeps the index finite when a bin is empty.
    """
    bins = range(len(bin_edges) + 1)
    amount_bin = sum((F.col("amount") > edge).cast("int") for edge in bin_edges)

    def build_histogram(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("merchant_category").agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.array(*(F.count_if(amount_bin == bin_index) for bin_index in bins)).alias(
                f"{prefix}_bins"
            ),
        )

    def bin_proportion(prefix: str, bin_index: int) -> Column:
        return (F.col(f"{prefix}_bins")[bin_index] + 1) / (
            F.col(f"{prefix}_rows") + len(bins)
        )

    proportions = [
        (bin_proportion("new", bin_index), bin_proportion("history", bin_index))
        for bin_index in bins
    ]
    psi = sum(
        (actual - expected) * F.log(actual / expected)
        for actual, expected in proportions
    )
    histograms = build_histogram(history, "history").join(
        build_histogram(transactions, "new"), "merchant_category"
    )
    return histograms.select(
        "merchant_category", "history_rows", "new_rows", psi.alias("drift_index")
    )
