"""Windowed aggregations updated incrementally per micro-batch. Late rows are always included."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, TimestampType

from txguard.functions.instants import HOUR, to_interval_string, utc_date
from txguard.functions.money import round_to_cents, total
from txguard.functions.rules import HIGH_VALUE, IMPOSSIBLE_TRAVEL
from txguard.operators.sessions import array_union_agg
from txguard.schemas import MONEY_TOTAL_TYPE, build_schema
from txguard.session import persisted, run_together
from txguard.sources.batch_tables import UpsertTable
from txguard.sources.tables import build_in_filter
from txguard.streaming.job import ForeachBatchJob

CATEGORY_HOUR_SCHEMA = build_schema(
    window_start=TimestampType(),
    merchant_category=StringType(),
    fraud_attempts=LongType(),
    travel_alerts=LongType(),
    high_value_alerts=LongType(),
    fraud_amount=MONEY_TOTAL_TYPE,
)
BURST_SCHEMA = build_schema(
    user_id=StringType(),
    window_start=TimestampType(),
    txn_count=LongType(),
    locations=LongType(),
    amount=MONEY_TOTAL_TYPE,
)
USER_WINDOW_SCHEMA = build_schema(
    user_id=StringType(),
    window_start=TimestampType(),
    txn_count=LongType(),
    locations=ArrayType(StringType()),
    amount=MONEY_TOTAL_TYPE,
    window_date=DateType(),
)

_USER_WINDOW_KEY = ["user_id", "window_start"]


class HourlyCategoryJob(ForeachBatchJob):
    """Aggregate a stream of alerts into counts and amounts per hour and merchant category.

    The aggregates are kept in Spark's state store, which grows by one row per category and hour.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_columns = ["merchant_category", "window_start"]
        self.table = UpsertTable(
            spark, f"{folder}/windows", CATEGORY_HOUR_SCHEMA, key_columns
        )

    def plan(self, *streams: DataFrame) -> DataFrame:
        alerts = super().plan(*streams)
        reason = F.col("fraud_reason")
        return alerts.groupBy(
            F.window("timestamp", to_interval_string(HOUR)), "merchant_category"
        ).agg(
            F.count("*").alias("fraud_attempts"),
            F.count_if(reason == IMPOSSIBLE_TRAVEL).alias("travel_alerts"),
            F.count_if(reason == HIGH_VALUE).alias("high_value_alerts"),
            F.sum("amount").alias("fraud_amount"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch.withColumn("window_start", F.col("window.start")), batch_id
        )


class UserBursts(ForeachBatchJob):
    """Find sliding windows in which a user made at least ``min_count`` bookable transactions.

    Late rows can update any window, so all windows are retained in ``counts``, a table partitioned
    by date and user bucket, rather than in the state store. Each batch reads and writes only the
    windows it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = timedelta(minutes=10),
        slide: timedelta = timedelta(minutes=5),
        min_count: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.min_count = min_count
        self.counts = UpsertTable(
            spark,
            f"{folder}/counts",
            USER_WINDOW_SCHEMA,
            _USER_WINDOW_KEY,
            "window_date",
            "user_id",
        )
        self.table = UpsertTable(
            spark, f"{folder}/windows", BURST_SCHEMA, _USER_WINDOW_KEY
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        transactions = batch.select(
            "user_id", "event_ts", "location", round_to_cents().alias("amount")
        )
        with persisted(transactions):
            new_counts = self._count(transactions)
            stored_counts = self._counted_before(new_counts, batch_id)
            totals = (
                new_counts.unionByName(stored_counts)
                .groupBy(*_USER_WINDOW_KEY, "window_date")
                .agg(
                    F.sum("txn_count").alias("txn_count"),
                    array_union_agg("locations").alias("locations"),
                    total("amount").alias("amount"),
                )
            )
            with persisted(totals):
                # This action materializes the cache; otherwise both writes would compute the totals.
                if totals.isEmpty():
                    return
                bursts = totals.filter(F.col("txn_count") >= self.min_count)
                bursts = bursts.withColumn(
                    "locations", F.size("locations").cast("bigint")
                )
                run_together(
                    self.spark,
                    partial(
                        self.counts.upsert,
                        totals.hint("rebalance", "window_date"),
                        batch_id,
                    ),
                    partial(self.table.upsert, bursts, batch_id),
                )

    def _count(self, transactions: DataFrame) -> DataFrame:
        """Return a row with count 1 per transaction and window, to be summed with stored counts."""
        window = F.window(
            "event_ts", to_interval_string(self.length), to_interval_string(self.slide)
        )
        unit_counts = transactions.select(
            "user_id",
            window["start"].alias("window_start"),
            F.lit(1).alias("txn_count"),
            F.when(F.isnotnull("location"), F.array("location")).alias("locations"),
            "amount",
        )
        return unit_counts.withColumn("window_date", utc_date("window_start"))

    def _counted_before(self, new_counts: DataFrame, batch_id: int) -> DataFrame:
        """Return stored counts for the batch's windows, looking up only dates already in the table."""
        affected_cells = self.counts.cells_of(new_counts)
        stored_cells = self.counts.cells_from(affected_cells).intersection(
            affected_cells
        )
        windows = new_counts.select(*_USER_WINDOW_KEY, self.counts.cell().alias("cell"))
        # Keeping the cell column makes Spark deduplicate the keys before the join, not in its tasks.
        join_keys = windows.filter(build_in_filter("cell", stored_cells)).distinct()
        stored_versions = self.counts.versions(batch_id, stored_cells)
        return self.counts.newest(
            stored_versions.join(join_keys, _USER_WINDOW_KEY, "left_semi")
        )
