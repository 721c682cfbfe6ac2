"""Incremental reconciliation totals for each scheduled run, without rescanning the full history."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from txguard.analytics.reports import ledger_totals
from txguard.functions.instants import (
    from_epoch_micros,
    timestamp_literal,
    to_micros,
    period_number,
    period_start,
)
from txguard.operators.booking import is_alert
from txguard.schemas import MONEY_TOTAL_TYPE, build_schema
from txguard.sources.scratch import materialize
from txguard.sources.tables import read_or_empty

RUN_TOTALS_SCHEMA = build_schema(
    run_at=TimestampType(),
    new_validated=LongType(),
    new_alerts=LongType(),
    validated_amount=MONEY_TOTAL_TYPE,
    fraud_amount=MONEY_TOTAL_TYPE,
    total_ingress_amount=MONEY_TOTAL_TYPE,
)

_AMOUNT_COLUMNS = ["validated_amount", "fraud_amount"]


@dataclass(frozen=True)
class RunningTotals:
    """Stores one row per run, covering the ledger rows created strictly before its run time."""

    spark: SparkSession
    path: str
    every: timedelta = timedelta(hours=6)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, RUN_TOTALS_SCHEMA)

    def catch_up(self, history: DataFrame, now: datetime | None = None) -> None:
        """Append totals for the runs after the last stored one, reading only rows created since.

        If the ledgers are still being written to, pass a ``now`` by which all earlier batches have
        committed. Runs after ``now`` are deferred to a later call.
        """
        interval_us = to_micros(self.every)
        run_number = period_number("run_at", self.every).alias("run")
        last_stored = (
            self.read()
            .select(run_number, *_AMOUNT_COLUMNS)
            .orderBy(F.desc("run"))
            .first()
        )
        if last_stored:
            history = history.filter(
                F.col("created_at") >= from_epoch_micros(last_stored.run * interval_us)
            )
        if now:
            history = history.filter(
                F.col("created_at") < period_start(timestamp_literal(now), self.every)
            )

        assigned_run = (period_number("created_at", self.every) + 1).alias("run")
        increments_df = materialize(
            history.groupBy(assigned_run).agg(
                F.count_if(~is_alert()).alias("new_validated"),
                F.count_if(is_alert()).alias("new_alerts"),
                *ledger_totals(),
            ),
            "run-increments",
        )
        first_run, last_run = increments_df.agg(F.min("run"), F.max("run")).first()
        if last_run is None:
            return

        # The run count is bounded by the time range, so an unpartitioned window and one file are safe.
        runs_df = self.spark.range(
            last_stored.run + 1 if last_stored else first_run,
            last_run + 1,
            numPartitions=1,
        )
        cumulative_window = Window.orderBy("run")
        totals = {
            name: F.sum(name).over(cumulative_window)
            + F.lit(last_stored[name] if last_stored else Decimal(0))
            for name in _AMOUNT_COLUMNS
        }
        totals_df = (
            runs_df.toDF("run")
            .join(increments_df, "run", "left")
            .fillna(0)
            .withColumns(
                {**totals, "run_at": F.timestamp_micros(F.col("run") * interval_us)}
            )
            .withColumn(
                "total_ingress_amount",
                F.col("validated_amount") + F.col("fraud_amount"),
            )
        )
        columns = (
            F.col(field.name).cast(field.dataType) for field in RUN_TOTALS_SCHEMA
        )
        totals_df.select(*columns).write.parquet(self.path, mode="append")
