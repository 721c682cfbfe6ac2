"""Ledger retention: archive expired rows and carry their totals forward in the live ledgers."""

import uuid
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.analytics.reports import category_totals, side_by_side
from txguard.functions.instants import timestamp_literal
from txguard.jobs.compaction import repartition_for_compaction
from txguard.schemas import LEDGER_SCHEMAS
from txguard.session import run_together
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.tables import read_table


def retire(ledgers: ParquetLedgers, ledger: str, archive: str, cutoff: datetime) -> int:
    """Move rows created before ``cutoff`` to the ``archive`` folder and return the number moved.

    Parts containing expired rows are replaced by one compacted part holding their remaining rows.
    The same atomic commit publishes the archived rows and their carried-forward totals, so readers
    see each row in exactly one place and an interrupted run has no effect. Other parts are not
    rewritten.
    """
    is_expired = F.col("created_at") < timestamp_literal(cutoff)
    part_counts_df = (
        ledgers.finished_parts(ledger, with_folds=True)
        .groupBy("part")
        .agg(
            F.count_if(is_expired).alias("old"), F.count_if(~is_expired).alias("young")
        )
    )
    affected_parts = part_counts_df.filter(F.col("old") > 0).collect()
    if not affected_parts:
        return 0
    parts, expired_counts, retained_counts = zip(*affected_parts)
    affected_df = ledgers.read_parts(ledger, parts)
    path = f"{archive}/{ledger}/rows-{uuid.uuid4().hex}"
    repartition_for_compaction(
        affected_df.filter(is_expired), sum(expired_counts)
    ).write.parquet(path)
    totals_df = category_totals(read_table(ledgers.spark, path, LEDGER_SCHEMAS[ledger]))
    retained_df = repartition_for_compaction(
        affected_df.filter(~is_expired), sum(retained_counts)
    )
    ledgers.fold(ledger, sorted(parts), retained_df, archived=(path, totals_df))
    return sum(expired_counts)


def archive_all_ledgers(
    ledgers: ParquetLedgers, archive: str, cutoff: datetime
) -> dict[str, int]:
    tasks = (
        partial(retire, ledgers, ledger, archive, cutoff) for ledger in LEDGER_SCHEMAS
    )
    return dict(zip(LEDGER_SCHEMAS, run_together(ledgers.spark, *tasks)))


def summarize_retention(ledgers: ParquetLedgers) -> DataFrame:
    """Return live, archived and carried-forward row counts and amounts per ledger and category."""

    def summarize_ledger(ledger: str) -> DataFrame:
        live_df, carried_df = ledgers.read_with_carried(ledger)
        archived_df = category_totals(ledgers.archived(ledger))
        summary_df = side_by_side(
            live=category_totals(live_df), archived=archived_df, carried=carried_df
        )
        return summary_df.select(F.lit(ledger).alias("ledger"), "*")

    return reduce(DataFrame.union, map(summarize_ledger, LEDGER_SCHEMAS))
