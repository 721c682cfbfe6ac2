"""Stream-stream join of fraud confirmations to their transactions."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, TimestampType

from txguard.functions.instants import (
    DAY,
    HOUR,
    to_interval_string,
    to_micros,
    period_number,
)
from txguard.schemas import build_schema
from txguard.session import ROCKSDB_STATE_CONF
from txguard.sources.sink_tables import FileSinkTable
from txguard.streaming.job import FileSinkJob

CONFIRMED_CASE = build_schema(
    txn_id=LongType(),
    user_id=StringType(),
    amount=DoubleType(),
    confirmed_at=TimestampType(),
    delay_us=LongType(),
)

_BUNDLE_SPAN = HOUR
_PACK_SPAN = DAY
_GROUPS_PER_CALL = 1024
# Spark calls Python once per key, so the deduplication state is hashed into this many keys.
_REPORT_GROUPS = 4096


class ConfirmedCases(FileSinkJob):
    """Joins a transaction stream to a label stream, each ordered by arrival time.

    Spark buffers both sides until the slower stream's watermark rules out further matches, so
    either stream may be ahead. ``disorder`` is the watermark delay. Rows later than that are
    dropped and counted in ``progress.state()``.

    A single payment can be a hot key with many labels, so each task pre-aggregates confirmations
    into one row per payment and hour. The join key can also be salted with ``salts`` values, at
    the cost of storing every payment that many times.

    The join buffers every payment in a batch, so its state belongs in RocksDB
    (``ROCKSDB_STATE_CONF``), where per-row overhead is high. Payments are therefore hashed into
    ``groups`` buckets and aggregated into one row per bucket, day and batch. Each label scans the
    rows of its bucket, so ``groups`` should be at least a few thousandths of the daily payment
    count. On either side, an aggregated row is late if its latest entry is late.
    """

    preferred_settings = ROCKSDB_STATE_CONF

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(hours=48),
        disorder: timedelta = timedelta(minutes=15),
        salts: int = 1,
        groups: int = 1 << 17,
    ) -> None:
        super().__init__(spark, folder)
        self.within, self.disorder = within, disorder
        self.salts = int(self.pinned("salts", lambda: salts))
        self.groups = int(self.pinned("groups", lambda: groups))
        self.output = FileSinkTable(spark, f"{folder}/cases", CONFIRMED_CASE)

    def plan(self, *streams: DataFrame) -> DataFrame:
        transactions, labels = streams
        grouped_txns = (
            _group_transactions(transactions, self.groups)
            .withWatermark("last_arrival", to_interval_string(self.disorder))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1))))
        )
        grouped_labels = (
            _preaggregate_labels(labels)
            .withWatermark("last_label", to_interval_string(self.disorder))
            .withColumn("group", _txn_hash_bucket(self.groups))
            .withColumn("salt", F.pmod(F.hash("labelled_us"), F.lit(self.salts)))
        )
        # Spark adds days in the session time zone, so pad both bounds by an hour to allow for DST.
        lower_bound = F.col("last_arrival") - F.expr(
            f"INTERVAL {to_interval_string(_PACK_SPAN + HOUR)}"
        )
        lookahead = F.expr(
            f"INTERVAL {to_interval_string(self.within + _BUNDLE_SPAN + HOUR)}"
        )
        upper_bound = F.col("last_arrival") + lookahead
        matching_payments = F.filter(
            "payments", lambda payment: payment["txn_id"] == F.col("txn_id")
        )
        delays = F.transform(
            "labelled_us", lambda label_us: label_us - F.col("arrival_us")
        )
        valid_delays = F.filter(
            delays, lambda delay: delay.between(0, to_micros(self.within))
        )
        matches = (
            grouped_txns.join(grouped_labels, ["group", "salt"])
            .where(
                (F.col("last_label") >= lower_bound)
                & (F.col("last_label") <= upper_bound)
            )
            .where(F.array_contains("txn_ids", F.col("txn_id")))
            .select("last_arrival", "labelled_us", F.inline(matching_payments))
            .withColumn("delay", F.array_min(valid_delays))
            .drop("labelled_us")
            .dropna(subset="delay")
        )
        return _keep_first_match_per_payment(matches)


def _txn_hash_bucket(groups: int) -> Column:
    return F.pmod(F.xxhash64("txn_id"), F.lit(groups))


def _group_transactions(transactions: DataFrame, groups: int) -> DataFrame:
    """Collect a batch's ``payments`` per bucket and day, with ``txn_ids`` and ``last_arrival``."""
    bucketed_txns = transactions.dropna(subset=["txn_id", "received_at"]).select(
        "txn_id",
        "user_id",
        "amount",
        F.unix_micros("received_at").alias("arrival_us"),
        _txn_hash_bucket(groups).alias("group"),
        period_number("received_at", _PACK_SPAN).alias("period"),
    )
    payment_schema = bucketed_txns.drop("group", "period").schema.toNullable()
    field_names = payment_schema.names

    def collect_payments(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by("group")
        group_ids, offsets = np.unique(
            sorted_table["group"].to_numpy(), return_index=True
        )
        payments = pa.StructArray.from_arrays(
            [sorted_table[n].combine_chunks() for n in field_names], field_names
        )
        return pa.table(
            {
                "group": group_ids,
                "payments": pa.ListArray.from_arrays(
                    np.append(offsets, len(sorted_table)), payments
                ),
                "last_us": np.maximum.reduceat(
                    sorted_table["arrival_us"].to_numpy(), offsets
                ),
            }
        )

    output_schema = build_schema(
        group=LongType(), payments=ArrayType(payment_schema), last_us=LongType()
    )
    udf_input = bucketed_txns.withColumn(
        "call", F.floor(F.col("group") / _GROUPS_PER_CALL)
    )
    grouped = udf_input.groupBy("period", "call").applyInArrow(
        collect_payments, output_schema
    )
    last_arrival = F.timestamp_micros("last_us").alias("last_arrival")
    return grouped.select(
        "group", "payments", grouped.payments.txn_id.alias("txn_ids"), last_arrival
    )


def _preaggregate_labels(labels: DataFrame) -> DataFrame:
    """Collect the distinct and latest confirmation times per payment, hour and Arrow batch."""

    def collect_label_times(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduplicated = pa.table(batch).group_by(batch.schema.names).aggregate([])
            aggregated = deduplicated.group_by(["txn_id", "period"]).aggregate(
                [("time", "list")]
            )
            yield from aggregated.select(["txn_id", "time_list"]).to_batches()

    confirmations = labels.where("confirmed_fraud").dropna(
        subset=["txn_id", "labelled_at"]
    )
    label_times = confirmations.select(
        "txn_id",
        period_number("labelled_at", _BUNDLE_SPAN).alias("period"),
        F.unix_micros("labelled_at").alias("time"),
    )
    return label_times.mapInArrow(
        collect_label_times, "txn_id long, time_list array<long>"
    ).select(
        "txn_id",
        F.sort_array("time_list").alias("labelled_us"),
        F.timestamp_micros(F.array_max("time_list")).alias("last_label"),
    )


def _keep_first_match_per_payment(matches: DataFrame) -> DataFrame:
    """Deduplicate the matches, keeping the earliest confirmation for each payment.

    Labels arrive in order, so the first batch to match a payment contains its earliest label. The
    payment stays in the deduplication state until the join evicts it, which happens when the
    join's output watermark passes the ``last_arrival`` of its aggregated row.
    """
    columns = ["txn_id", "user_id", "amount", "delay", "arrival_us", "packed_ms"]

    def deduplicate_matches(
        key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        emitted = dict(zip(*state.get)) if state.exists else {}
        earliest_by_txn = {}
        for pdf in () if state.hasTimedOut else pdf_iter:
            for row in zip(*(pdf[name].tolist() for name in columns)):
                txn_id, _, _, delay, *_ = row
                if txn_id not in earliest_by_txn or delay < earliest_by_txn[txn_id][3]:
                    earliest_by_txn[txn_id] = row
        watermark_ms = state.getCurrentWatermarkMs()
        expiry_by_txn = {
            txn_id: expiry_ms
            for txn_id, expiry_ms in emitted.items()
            if expiry_ms >= watermark_ms
        }
        for txn_id, *_, last_arrival_ms in earliest_by_txn.values():
            expiry_by_txn[txn_id] = max(last_arrival_ms, watermark_ms) + 1
        if expiry_by_txn:
            state.update((list(expiry_by_txn), list(expiry_by_txn.values())))
            state.setTimeoutTimestamp(min(expiry_by_txn.values()))
        else:
            state.remove()
        if new_rows := [
            row for txn_id, row in earliest_by_txn.items() if txn_id not in emitted
        ]:
            yield pd.DataFrame(new_rows, columns=columns, dtype=object)

    with_arrival_ms = matches.withColumn("packed_ms", F.unix_millis("last_arrival"))
    bucketed = with_arrival_ms.withColumn("group", _txn_hash_bucket(_REPORT_GROUPS))
    first_matches = bucketed.groupBy("group").applyInPandasWithState(
        deduplicate_matches,
        with_arrival_ms.select(*columns).schema,
        "txn_ids array<long>, until_ms array<long>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    confirmed_at = F.timestamp_micros(F.col("arrival_us") + F.col("delay"))
    return first_matches.withColumns(
        {"confirmed_at": confirmed_at, "delay_us": F.col("delay")}
    )
