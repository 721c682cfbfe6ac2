"""Recovery jobs to run after an outage, a rule fix or a lost checkpoint."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from txguard.analytics.audits import deduplicate_ledger
from txguard.functions.instants import DAY, as_utc, timestamp_literal
from txguard.operators.booking import union_ledgers
from txguard.operators.classify import classify
from txguard.operators.user_state import derive_state_from_ledgers, merge_state
from txguard.schemas import (
    ALERTS,
    LEDGER_SCHEMAS,
    USER_STATE_SCHEMA,
    VALIDATED,
    VERDICT_SCHEMA,
)
from txguard.session import run_together
from txguard.settings import Rules
from txguard.sources.batch_tables import VersionedTable
from txguard.sources.ledgers import Ledgers
from txguard.sources.tables import replace_table

MERGED_STATE_SCHEMA = StructType(
    [*USER_STATE_SCHEMA, StructField("merge_action", StringType())]
)


def reclassify_day(
    transactions: DataFrame, day: date, verdict_table: str, rules: Rules = Rules()
) -> DataFrame:
    """Overwrite one UTC day's partition of the verdict table and return that day's verdicts.

    Reads only that day plus a lookback of one travel window.
    """
    start, event_ts = as_utc(day), F.col("event_ts")
    in_range = (event_ts >= timestamp_literal(start - rules.travel_window)) & (
        event_ts < timestamp_literal(start + DAY)
    )
    verdicts_df = classify(transactions.filter(in_range), rules).filter(
        event_ts >= timestamp_literal(start)
    )
    return replace_table(
        verdicts_df, verdict_table, f"event_date={start.date()}", VERDICT_SCHEMA
    )


def rebuild_state(history: DataFrame, folder: str) -> DataFrame:
    """Write each user's latest ledger timestamp and location as initial state for a new detector."""
    return replace_table(
        derive_state_from_ledgers(history),
        folder,
        "detector_state.parquet",
        USER_STATE_SCHEMA,
    )


def upsert_state(table: VersionedTable, transactions: DataFrame) -> None:
    """Upsert transactions into a ``MERGED_STATE_SCHEMA`` table. A crash leaves the previous version intact."""
    version = table.latest_version()
    state_df, _ = table.load(version)
    table.write(
        version + 1,
        merge_state(state_df.select(*USER_STATE_SCHEMA.names), transactions),
    )


def write_deduplicated_ledgers(source: Ledgers, folder: str) -> DataFrame:
    """Deduplicate both ledgers, write them to ``folder`` and return their union.

    The ``copies`` column records how many times each row originally occurred.
    """

    def write_ledger(ledger: str) -> DataFrame:
        schema = StructType(
            [*LEDGER_SCHEMAS[ledger], StructField("copies", LongType())]
        )
        deduplicated_df = deduplicate_ledger(source.read(ledger))
        return replace_table(
            deduplicated_df, folder, f"{ledger}.parquet/batch=cleaned", schema
        )

    ledger_dfs = run_together(
        source.spark, *(partial(write_ledger, name) for name in (ALERTS, VALIDATED))
    )
    return union_ledgers(*ledger_dfs)
