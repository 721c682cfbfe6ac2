"""Plans for monitoring the feeds and the detector, and for backtesting their settings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from txguard.analytics import clocks, monitoring, sketches, tuning
from txguard.functions.instants import MINUTE
from txguard.sources.wallet import WalletData


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics for the typed feed."""
    return monitoring.compute_feed_quality(WalletData(spark, data_dir).feed())


def payload_member_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields to detect drift from the declared message schema."""
    return monitoring.profile_payload_fields(WalletData(spark, data_dir).messages())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in stored messages, e.g. after a detector restarts from latest offsets."""
    return monitoring.find_offset_gaps(WalletData(spark, data_dir).messages())


def ledger_write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment write latency per ledger and day."""
    return monitoring.compute_write_latency(WalletData(spark, data_dir).history())


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure amount distribution drift per category, which can make a fixed threshold stale."""
    data = WalletData(spark, data_dir)
    return monitoring.amount_drift(data.transactions(), data.history())


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: wallets whose large share of traffic may indicate automation."""
    return sketches.find_heavy_hitters(WalletData(spark, data_dir).feed())


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst-case transaction count and amount dropped for each watermark delay."""
    return tuning.sweep_watermark(WalletData(spark, data_dir).transactions())


def clock_lead_sweep(
    spark: SparkSession, data_dir: str, every: timedelta = MINUTE
) -> DataFrame:
    """Compute quarantined and late row totals for each sender clock skew limit."""
    return clocks.sweep_clock_skew_limits(
        WalletData(spark, data_dir).transactions(), every=every
    )


def rule_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert volume across amount thresholds and travel windows."""
    return tuning.sweep_rules(WalletData(spark, data_dir).transactions())


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the rules against confirmed labels."""
    data = WalletData(spark, data_dir)
    return tuning.evaluate_rules(data.transactions(), data.labels())


def learn_category_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best high-value threshold for each category from confirmed labels."""
    data = WalletData(spark, data_dir)
    return tuning.find_best_thresholds(data.transactions(), data.labels())
