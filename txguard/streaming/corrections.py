"""Maintain a verdict table that is correct in event time, however late transactions arrive."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from txguard.functions.instants import (
    MICROSECOND,
    to_micros,
    period_number,
    shift_timestamp,
    utc_date,
)
from txguard.functions.rules import fraud_reason, gap_us, verdict
from txguard.operators.classify import EVENT_ORDER
from txguard.operators.ordering import with_lag
from txguard.operators.skew import skew_safe_join
from txguard.schemas import build_schema
from txguard.session import persisted, run_together
from txguard.settings import Rules
from txguard.sources.batch_tables import AppendTable, UpsertTable
from txguard.streaming.job import ForeachBatchJob

STORED_VERDICT_SCHEMA = build_schema(
    txn_id=LongType(),
    user_id=StringType(),
    event_ts=TimestampType(),
    amount=DoubleType(),
    location=StringType(),
    verdict=StringType(),
    is_correction=BooleanType(),
    event_date=DateType(),
)
VERDICT_CHANGE_SCHEMA = build_schema(
    txn_id=LongType(),
    batch_date=DateType(),
    user_id=StringType(),
    old_verdict=StringType(),
    new_verdict=StringType(),
)

_TRANSACTION_COLUMNS = ["txn_id", "user_id", "event_ts", "amount", "location"]


class VerdictCorrector(ForeachBatchJob):
    """Upserts each batch into ``verdicts`` and appends every correction to ``changes``.

    A new row can only affect, or be affected by, the same user's rows within one travel window.
    Each batch therefore reclassifies only those rows and reads only their dates and user buckets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = Rules()
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.verdicts = UpsertTable(
            spark,
            f"{folder}/verdicts",
            STORED_VERDICT_SCHEMA,
            ["txn_id"],
            "event_date",
            owner="user_id",
        )
        self.changes = AppendTable(spark, f"{folder}/changes", VERDICT_CHANGE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Cache the batch: it is used four times, and each use would otherwise re-read the source.
        with persisted(
            batch.select(*_TRANSACTION_COLUMNS, "received_at")
        ) as cached_batch:
            self._update(cached_batch, batch_id)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        window = self.rules.travel_window
        partitions, batch_date = self._cells_touched(batch)
        versions = self.verdicts.versions(batch_id, partitions)
        # Each transaction has exactly one original version. The few corrections are joined in last.
        neighbours = _filter_adjacent_periods(
            versions.filter(~F.col("is_correction")), batch, window
        )
        latest_corrections = self.verdicts.newest(versions.filter("is_correction"))

        with (
            persisted(neighbours),
            persisted(self._rejudge(batch, neighbours, latest_corrections)) as upserts,
        ):
            # This action populates the cache. Otherwise both concurrent writes would compute it.
            if upserts.isEmpty():
                return
            verdict_changes = upserts.filter("is_correction").withColumns(
                {
                    "batch_date": F.lit(batch_date).cast("date"),
                    "new_verdict": F.col("verdict"),
                }
            )
            run_together(
                self.spark,
                partial(self.verdicts.upsert, upserts, batch_id),
                partial(
                    self.changes.append, verdict_changes.hint("rebalance"), batch_id
                ),
            )

    def _cells_touched(self, batch: DataFrame) -> tuple[list[int], date | None]:
        """Return the partitions within a travel window of the batch's rows, and the batch date."""
        window = self.rules.travel_window
        start_date, end_date = (
            utc_date(shift_timestamp("event_ts", offset))
            for offset in (-window, window)
        )
        exploded_dates = batch.withColumn(
            "event_date", F.explode(F.sequence(start_date, end_date))
        )
        partition_set = F.collect_set(self.verdicts.cell())
        partitions, batch_date = exploded_dates.agg(
            partition_set, utc_date(F.max("received_at"))
        ).first()
        return partitions, batch_date

    def _rejudge(
        self, batch: DataFrame, neighbours: DataFrame, latest_corrections: DataFrame
    ) -> DataFrame:
        """Classify the new rows and return them with any stored rows whose verdict changes."""
        combined = batch.select(*_TRANSACTION_COLUMNS).unionByName(
            neighbours.select(
                *_TRANSACTION_COLUMNS, F.col("verdict").alias("first_verdict")
            ),
            allowMissingColumns=True,
        )
        is_new = F.isnull("first_verdict")
        with_previous = with_lag(
            combined,
            ["user_id"],
            EVENT_ORDER,
            prev_ts="event_ts",
            prev_location="location",
            prev_is_new=is_new,
        )
        follows_new = F.col("prev_is_new") & (
            gap_us() <= to_micros(self.rules.travel_window)
        )
        latest_verdicts = latest_corrections.select(
            "txn_id", F.col("verdict").alias("latest_verdict")
        )
        return (
            with_previous.filter(is_new | follows_new)
            .join(latest_verdicts, "txn_id", "left")
            .select(
                *_TRANSACTION_COLUMNS,
                verdict(fraud_reason(self.rules)).alias("verdict"),
                F.coalesce("latest_verdict", "first_verdict").alias("old_verdict"),
                (~is_new).alias("is_correction"),
                utc_date("event_ts").alias("event_date"),
            )
            .filter(~F.equal_null("verdict", "old_verdict"))
        )


def _filter_adjacent_periods(
    stored: DataFrame, batch: DataFrame, window: timedelta
) -> DataFrame:
    """Keep stored rows within one ``window``-sized time bucket of a new row for the same user."""
    period = period_number("event_ts", window + MICROSECOND)
    affected_periods = batch.select(
        "user_id", F.explode(F.sequence(period - 1, period + 1)).alias("period")
    )
    join_keys = ["user_id", "period"]
    matched = skew_safe_join(
        stored.withColumn("period", period),
        affected_periods.distinct(),
        join_keys,
        ["txn_id"],
        "semi",
    )
    return matched.select(*_TRANSACTION_COLUMNS, "verdict")
