"""Payment-level reconciliation of stored messages against the ledgers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txguard.functions.instants import utc_date
from txguard.functions.money import round_to_cents, total
from txguard.operators import messages
from txguard.schemas import MONEY_TOTAL_TYPE, PAYMENT_COLUMNS, SNAPSHOT_SCHEMA
from txguard.session import persisted
from txguard.sources.ledgers import Ledgers
from txguard.sources.tables import replace_table

DIFFERENCE_SCHEMA = StructType(
    [
        *SNAPSHOT_SCHEMA,
        StructField("ingress", LongType()),
        StructField("booked", LongType()),
    ]
)


def reconcile(raw_messages: DataFrame, ledgers: Ledgers, folder: str) -> DataFrame:
    """Overwrite the folder's ``differences`` and ``days`` tables, and return ``days``.

    ``differences`` lists payments whose accepted message count differs from their ledger row count.
    ``days`` gives, per UTC event date, the row counts and amounts that were received, recorded in
    the ledgers, missing from them, and recorded without a message. Ids and verdicts are ignored.
    """
    accepted_df = messages.accepted(messages.decode(raw_messages))
    ingress_df = accepted_df.withColumns(
        {"timestamp": F.col("event_ts"), "amount": round_to_cents()}
    )
    combined_df = ingress_df.select(
        *PAYMENT_COLUMNS, F.lit(True).alias("is_message")
    ).union(ledgers.history().select(*PAYMENT_COLUMNS, F.lit(False)))
    payments_df = combined_df.groupBy(*PAYMENT_COLUMNS).agg(
        F.count_if("is_message").alias("ingress"),
        F.count_if(~F.col("is_message")).alias("booked"),
    )
    count_diff = F.col("ingress") - F.col("booked")
    # High-precision decimals are slow, so pre-aggregate payments with equal counts before multiplying.
    preaggregated_df = payments_df.groupBy(
        utc_date("timestamp").alias("event_date"), "ingress", "booked"
    ).agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    daily_df = preaggregated_df.groupBy("event_date").agg(
        *_count_and_amount_aggs("ingress", F.col("ingress")),
        *_count_and_amount_aggs("booked", F.col("booked")),
        *_count_and_amount_aggs("unbooked", F.greatest(count_diff, F.lit(0))),
        *_count_and_amount_aggs("surplus", F.greatest(-count_diff, F.lit(0))),
        F.bool_and(count_diff == 0).alias("balanced"),
    )
    with persisted(payments_df):
        replace_table(
            payments_df.filter(count_diff != 0),
            folder,
            "differences",
            DIFFERENCE_SCHEMA,
        )
        return replace_table(daily_df, folder, "days", daily_df.schema)


def _count_and_amount_aggs(prefix: str, occurrences: Column) -> tuple[Column, Column]:
    row_count = F.col("payments") * occurrences
    amount = (F.col("amount") * occurrences).cast(MONEY_TOTAL_TYPE)
    return F.sum(row_count).alias(f"{prefix}_rows"), total(amount).alias(
        f"{prefix}_amount"
    )
