"""Reports on ledger amounts and fraud alerts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from txguard.analytics import reports, sketches
from txguard.jobs.end_to_end import detect_and_report
from txguard.jobs.loading import copy_ledgers
from txguard.jobs.reporting import Reports
from txguard.jobs.running_totals import RunningTotals
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.scratch import new_scratch_path
from txguard.sources.wallet import WalletData

RUN_TIME = datetime(2025, 3, 3, 6, tzinfo=UTC)


def reconciliation_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the scheduled reports and read back the reconciliation report."""
    job = Reports(ParquetLedgers(spark, data_dir), new_scratch_path(spark, "reports"))
    job.run(run_time)
    return job.read_reconciliation()


def fraud_by_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report ranking merchant categories by alert count and read it back."""
    job = Reports(ParquetLedgers(spark, data_dir), new_scratch_path(spark, "reports"))
    job.write_categories()
    return job.read_categories()


def messages_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the messages, append them to a copy of the ledgers, and return both reports."""
    work_dir = new_scratch_path(spark, "end-to-end")
    ledgers = ParquetLedgers(spark, f"{work_dir}/ledgers")
    copy_ledgers(ParquetLedgers(spark, data_dir), ledgers)
    raw_messages = WalletData(spark, data_dir).messages()
    report_job = detect_and_report(
        raw_messages,
        ledgers,
        f"{work_dir}/detector",
        f"{work_dir}/reports",
        datetime.now(UTC),
    )
    return report_job.read_figures()


def incremental_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative reconciliation totals as of each six-hourly run."""
    totals = RunningTotals(spark, new_scratch_path(spark, "running-totals"))
    totals.catch_up(WalletData(spark, data_dir).history())
    return totals.read()


def category_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by fraud attempts in the feed, with a breakdown by rule."""
    return reports.rank_categories(WalletData(spark, data_dir).transactions())


def alert_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reconciliation totals and alert rates by merchant category and country."""
    return reports.alert_rates(WalletData(spark, data_dir).history())


def top_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by alert count in each category, for investigators to review."""
    return reports.top_alerted_users(WalletData(spark, data_dir).alerts())


def alert_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible attacks: hours when a category's alerts far exceed its prior-week baseline."""
    return reports.alert_spikes(WalletData(spark, data_dir).alerts())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category for comparison with the high-value threshold."""
    return sketches.estimate_amount_quantiles(WalletData(spark, data_dir).history())


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct users per ledger from stored daily sketches."""
    daily_sketches = sketches.DailyUserSketches(
        spark, new_scratch_path(spark, "daily-users")
    )
    daily_sketches.summarize(WalletData(spark, data_dir).history())
    return daily_sketches.trailing_week()
