"""CLI subcommands. Each command's function name and docstring appear in ``--help``."""

import uuid
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard import schemas
from txguard.cli import options
from txguard.cli.options import OptionSet, option
from txguard.functions.instants import timestamp_literal
from txguard.jobs import (
    compaction,
    loading,
    quarantine_repair,
    reconciliation,
    repairs,
    retention,
    warehouse_sync,
)
from txguard.jobs.drill import run_fraud_simulation
from txguard.jobs.end_to_end import detect_and_report
from txguard.jobs.reporting import Reports
from txguard.jobs.reviews import ReviewJournal
from txguard.jobs.running_totals import RunningTotals
from txguard.operators import synthetic
from txguard.operators.classify import filter_valid_transactions
from txguard.operators.messages import encode_transactions
from txguard.operators.user_state import derive_state_from_ledgers
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.tables import read_table
from txguard.sources.topics import FileTopic
from txguard.sources.warehouse import BUCKETS, Warehouse
from txguard.streaming.archiving import MessageArchiver, read_archive_between
from txguard.streaming.checkpoints import UserStateReader
from txguard.streaming.detector import Detector
from txguard.streaming.forwarding import forward_ledger_alerts
from txguard.streaming.job import get_checkpoint_path, get_progress_path
from txguard.streaming.progress import ProgressLog

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[Command, tuple[OptionSet, ...]] = {}

ARCHIVE_OPTION = option("--archive", "folder of the archive")
BUCKETS_OPTION = option(
    "--buckets", "per date, in a new warehouse", type=int, default=BUCKETS
)
CHECKPOINT_OPTION = option(
    "--checkpoint", "shared folder for the stream's progress, state and tables"
)
FRAUD_SHARE_OPTION = option(
    "--fraud-share", "of all rows", type=float, default=synthetic.FRAUD_RATE
)
MESSAGES_OPTION = option("--messages", "folder of stored messages")
PARQUET_LEDGERS_OPTION = option("--ledgers", "folder of the Parquet ledgers")
REPORTS_OPTION = option("--reports", "folder of the report files")
RUN_TIME_OPTION = option(
    "--run-time", "in UTC; now if omitted", type=datetime.fromisoformat, default=None
)
SEED_OPTION = option(
    "--seed", "the same seed gives the same rows", type=int, default=synthetic.SEED
)
TABLE_OPTION = option("--table", "Parquet table of transactions")
WAREHOUSE_OPTION = option("--warehouse", "folder of the warehouse")


def command(*option_sets: OptionSet) -> Callable[[Command], Command]:
    def register(func: Command) -> Command:
        COMMANDS[func] = option_sets
        return func

    return register


@command(
    options.add_topic,
    options.add_ledgers,
    CHECKPOINT_OPTION,
    options.add_trigger,
    options.add_rules,
    options.add_timing,
    option(
        "--state-from-ledgers",
        "start from each user's last booked row",
        action="store_true",
    ),
    option(
        "--saved-state",
        "start from this table of another detector's state",
        default=None,
    ),
    option("--writers", "the most files per batch and ledger", type=int, default=None),
)
def detect(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming detector on a topic or message directory and write to the ledgers."""
    ledgers = options.ledgers(spark, args)
    state_df = (
        derive_state_from_ledgers(ledgers.history())
        if args.state_from_ledgers
        else None
    )
    if args.saved_state:
        state_df = read_table(spark, args.saved_state, schemas.USER_STATE_SCHEMA)
    rules = options.rules(args)
    timing = options.timing(args)
    detector = Detector(
        spark,
        args.checkpoint,
        ledgers,
        rules,
        timing,
        initial_state=state_df,
        writers=args.writers,
    )
    detector.run(options.topic(args).stream(spark), **options.trigger(args))


@command(
    CHECKPOINT_OPTION,
    option("--output", "new folder for the table, which detect takes as --saved-state"),
    option("--batch", "its number; the last if omitted", type=int, default=None),
)
def export_state(spark: SparkSession, args: Namespace) -> None:
    """Export a detector's per-user state as of a batch, using only its checkpoint."""
    _open_user_checkpoint(spark, args).export(args.output, args.batch)


@command(
    options.add_ledgers,
    CHECKPOINT_OPTION,
    option("--output", "new folder for the two tables"),
)
def export_unbooked(spark: SparkSession, args: Namespace) -> None:
    """Export a detector's late and quarantined rows as input tables for merge and repair."""
    _open_user_checkpoint(spark, args)
    detector = Detector(spark, args.checkpoint, options.ledgers(spark, args))
    detector.late().write.parquet(f"{args.output}/late")
    detector.quarantine().write.parquet(f"{args.output}/quarantine")


@command(CHECKPOINT_OPTION)
def progress(spark: SparkSession, args: Namespace) -> None:
    """Print state metrics for a stream's latest batches: rows held, evicted and dropped as late."""
    metrics_df = ProgressLog(spark, get_progress_path(args.checkpoint)).state()
    metrics_df.orderBy(F.desc("batch_id"), "operator").show(truncate=False)


@command(options.add_topic, ARCHIVE_OPTION, CHECKPOINT_OPTION, options.add_trigger)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Write raw messages to a date-partitioned archive that backfill can replay."""
    raw_messages_df = options.topic(args, startingOffsets="earliest").stream(spark)
    MessageArchiver(spark, args.checkpoint, args.archive).run(
        raw_messages_df, **options.trigger(args)
    )


@command(
    options.add_ledgers,
    REPORTS_OPTION,
    RUN_TIME_OPTION,
    option(
        "--resume",
        "skip the steps that finished for this run time",
        action="store_true",
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the reconciliation and fraud-by-category reports. Schedule it every six hours."""
    reports = Reports(options.open_existing_ledgers(spark, args), args.reports)
    reports.run(args.run_time or _utc_now(), args.resume)


@command(
    MESSAGES_OPTION,
    options.add_ledgers,
    CHECKPOINT_OPTION,
    REPORTS_OPTION,
    RUN_TIME_OPTION,
    options.add_rules,
    options.add_timing,
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Replay stored messages through the detector day by day, then write both reports."""
    detect_and_report(
        FileTopic(args.messages).read(spark),
        options.ledgers(spark, args),
        args.checkpoint,
        args.reports,
        args.run_time or _utc_now(),
        options.rules(args),
        options.timing(args),
    )


@command(
    MESSAGES_OPTION,
    PARQUET_LEDGERS_OPTION,
    options.add_rules,
    option(
        "--days",
        "an archive's first and last",
        type=date.fromisoformat,
        nargs=2,
        default=None,
    ),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Parquet ledgers from stored messages, using event time only."""
    if args.days:
        raw_messages_df = read_archive_between(spark, args.messages, *args.days)
    else:
        raw_messages_df = FileTopic(args.messages).read(spark)
    ledgers = ParquetLedgers(spark, args.ledgers)
    loading.backfill(raw_messages_df, ledgers, _utc_now(), options.rules(args))


@command(TABLE_OPTION, options.add_ledgers, options.add_rules)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Insert a table's transactions into the ledgers, skipping those already present."""
    transactions_df = filter_valid_transactions(_table(spark, args))
    loading.merge(
        transactions_df, options.ledgers(spark, args), _utc_now(), options.rules(args)
    )


@command(
    TABLE_OPTION,
    option("--day", "the UTC day to redo", type=date.fromisoformat),
    option("--verdicts", "folder of the verdict table"),
    options.add_rules,
)
def reclassify(spark: SparkSession, args: Namespace) -> None:
    """Reclassify one event date and overwrite its rows in a verdict table."""
    transactions_df = filter_valid_transactions(_table(spark, args))
    repairs.reclassify_day(
        transactions_df, args.day, args.verdicts, options.rules(args)
    )


@command(options.add_ledgers, WAREHOUSE_OPTION, BUCKETS_OPTION)
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new ledger rows into the warehouse, which is optimized for lookups."""
    Warehouse(spark, args.warehouse, args.buckets).load_all(
        options.open_existing_ledgers(spark, args)
    )


@command(
    options.add_database,
    WAREHOUSE_OPTION,
    BUCKETS_OPTION,
    REPORTS_OPTION,
    option("--alerts-table", "in the database", default=schemas.ALERTS),
    option("--validated-table", "in the database", default=schemas.VALIDATED),
)
def sync_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load missing rows from database ledgers into the warehouse, and fail if they still differ."""
    tables = {
        schemas.ALERTS: args.alerts_table,
        schemas.VALIDATED: args.validated_table,
    }
    database = options.database(args)
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    if not any(database.has_table(spark, table) for table in tables.values()):
        raise SystemExit("found neither ledger, so nothing was changed")
    warehouse_sync.sync(database, warehouse, args.reports, tables)


@command(
    PARQUET_LEDGERS_OPTION,
    option(
        "--before",
        "fold the batches booked before this UTC time",
        type=datetime.fromisoformat,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact old batch directories into fewer files, and print the superseded directories."""
    ledgers = ParquetLedgers(spark, args.ledgers)
    for ledger in schemas.LEDGER_SCHEMAS:
        compaction.compact(ledgers, ledger, args.before)
        for folder in compaction.list_superseded_folders(ledgers, ledger):
            print(folder)


@command(
    PARQUET_LEDGERS_OPTION,
    ARCHIVE_OPTION,
    option(
        "--before",
        "move the rows booked before this UTC time",
        type=datetime.fromisoformat,
    ),
)
def retire(spark: SparkSession, args: Namespace) -> None:
    """Move old ledger rows to an archive, and print the superseded directories."""
    ledgers = ParquetLedgers(spark, args.ledgers)
    for ledger in retention.archive_all_ledgers(ledgers, args.archive, args.before):
        for folder in compaction.list_superseded_folders(ledgers, ledger):
            print(folder)


@command(
    option("--judged", "table of transactions with their fraud_reason"),
    option("--outcomes", "table of review outcomes"),
    option("--journal", "folder of the transfers and the restated totals"),
)
def post_reviews(spark: SparkSession, args: Namespace) -> None:
    """Post a transfer for each verdict that a review overturns, and print the restated totals."""
    journal = ReviewJournal(spark, args.journal)
    journal.post(
        spark.read.parquet(args.judged),
        read_table(spark, args.outcomes, schemas.LABEL_SCHEMA),
    )
    journal.totals().show(truncate=False)


@command(MESSAGES_OPTION, options.add_ledgers, REPORTS_OPTION)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile stored messages against the ledgers, and fail if any day does not balance."""
    raw_messages_df = FileTopic(args.messages).read(spark)
    ledgers = options.open_existing_ledgers(spark, args)
    daily_summary_df = reconciliation.reconcile(raw_messages_df, ledgers, args.reports)
    if unbalanced_days := daily_summary_df.filter("NOT balanced").count():
        raise SystemExit(
            f"{unbalanced_days} days do not balance; see {args.reports}/differences"
        )


@command(
    option("--quarantine", "table of quarantined messages"),
    option("--output", "folder for the released messages and for those that stay"),
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Fix formatting errors in quarantined messages, and release those that now pass validation."""
    quarantined_df = read_table(
        spark, args.quarantine, schemas.QUARANTINED_MESSAGE_SCHEMA
    )
    quarantine_repair.reprocess_quarantined(quarantined_df, args.output)


@command(
    option("--output", "new folder for the drill's messages, labels and ledgers"),
    option("--count", "number of transactions", type=int),
    FRAUD_SHARE_OPTION,
    SEED_OPTION,
    options.add_rules,
)
def drill(spark: SparkSession, args: Namespace) -> None:
    """Run detection on synthetic traffic with injected fraud, and print a confusion matrix."""
    simulation_kwargs = {
        "fraud_share": args.fraud_share,
        "seed": args.seed,
        "rules": options.rules(args),
    }
    results_df = run_fraud_simulation(
        spark, args.output, args.count, _utc_now(), **simulation_kwargs
    )
    results_df.groupBy("injected_reason", "fraud_reason").count().show(truncate=False)


@command(
    options.add_ledgers,
    option("--totals", "folder of the totals table"),
    RUN_TIME_OPTION,
)
def running_totals(spark: SparkSession, args: Namespace) -> None:
    """Update running totals for the six-hourly runs that are due, reading only new ledger rows."""
    history_df = options.open_existing_ledgers(spark, args).history()
    RunningTotals(spark, args.totals).catch_up(history_df, args.run_time or _utc_now())


@command(TABLE_OPTION, options.add_topic)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of transactions as JSON messages."""
    _publish_transactions(_table(spark, args), args)


@command(
    options.add_topic,
    option("--count", "number of transactions", type=int),
    option(
        "--start", "in UTC; now if omitted", type=datetime.fromisoformat, default=None
    ),
    option(
        "--per-second",
        "pace in event time",
        type=float,
        default=synthetic.EVENTS_PER_SECOND,
    ),
    FRAUD_SHARE_OPTION,
    SEED_OPTION,
    options.add_rules,
)
def generate(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic traffic with injected fraud, for demos and load tests."""
    traffic_df = synthetic.generate_traffic_with_fraud(
        spark,
        args.count,
        args.start or _utc_now(),
        per_second=args.per_second,
        fraud_share=args.fraud_share,
        rules=options.rules(args),
        seed=args.seed,
    )
    # Offset the IDs: every run starts from zero, but a message directory requires unique IDs.
    _publish_transactions(
        traffic_df.withColumn(
            "txn_id", F.col("txn_id") + F.unix_micros(timestamp_literal(_utc_now()))
        ),
        args,
    )


@command(
    PARQUET_LEDGERS_OPTION,
    partial(options.add_topic, default_topic=schemas.ALERTS),
    CHECKPOINT_OPTION,
    options.add_trigger,
)
def forward_alerts(spark: SparkSession, args: Namespace) -> None:
    """Publish alerts as they are written to Parquet ledgers."""
    ledgers = ParquetLedgers(spark, args.ledgers)
    forward_ledger_alerts(
        ledgers, args.checkpoint, options.topic(args), **options.trigger(args)
    )


@command(
    options.add_plan,
    option("--data", "folder of wallet tables"),
    option(
        "--output",
        "new Parquet folder for the result; printed if omitted",
        default=None,
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query plan on a directory of wallet tables."""
    result_df = options.plan(args)(spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _utc_now() -> datetime:
    return datetime.now(UTC)


def _open_user_checkpoint(spark: SparkSession, args: Namespace) -> UserStateReader:
    """Open the checkpoint's user state, exiting if it has no committed batches.

    Without this check, a mistyped path would look like a detector with nothing to export.
    """
    state_reader = UserStateReader(spark, get_checkpoint_path(args.checkpoint))
    if not state_reader.batches():
        raise SystemExit(f"found no finished batch in {args.checkpoint}")
    return state_reader


def _table(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.table, schemas.TRANSACTION_SCHEMA)


def _publish_transactions(transactions_df: DataFrame, args: Namespace) -> None:
    options.topic(args).publish(
        encode_transactions(transactions_df), uuid.uuid4().hex[:12]
    )
