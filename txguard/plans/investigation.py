"""Plans for fraud investigation: account activity, cases, suspicious patterns and fraud rings."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from txguard.analytics import accounts, patterns, rings
from txguard.operators.trusted_location import detect_travel_from_trusted
from txguard.sources.wallet import WalletData


def account_statements(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 2, 10, tzinfo=UTC),
    length: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Build each user's statement for a period, with a running total of cleared payments."""
    return accounts.build_statements(
        WalletData(spark, data_dir).history(), start, start + length
    )


def alert_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with a summary of the user's validated payments in the prior 24 hours."""
    data = WalletData(spark, data_dir)
    return accounts.get_alert_context(data.alerts(), data.validated())


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's closely spaced alerts into cases so that an incident is reviewed once."""
    return accounts.alert_cases(WalletData(spark, data_dir).alerts())


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's full ledger history into a risk profile."""
    return accounts.build_risk_profiles(WalletData(spark, data_dir).history())


def location_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's location history from the feed, with a validity interval per stay."""
    return accounts.compute_location_stays(WalletData(spark, data_dir).transactions())


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic weighted sample, stratified by ledger and category, for manual review."""
    return accounts.stratified_sample(WalletData(spark, data_dir).history())


def travel_any_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the travel rule against all rows in the last ten minutes, not just the previous row."""
    return patterns.find_travel_in_window(WalletData(spark, data_dir).transactions())


def travel_from_trusted_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the travel rule against the last unflagged row to avoid flagging victims of theft."""
    return detect_travel_from_trusted(WalletData(spark, data_dir).transactions())


def travel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize impossible travel by origin and destination country."""
    return patterns.summarize_travel_routes(WalletData(spark, data_dir).transactions())


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that appear to have been split to stay under the high-value threshold."""
    return patterns.split_payments(WalletData(spark, data_dir).transactions())


def card_testing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made during card testing: bursts of small amounts that neither rule detects."""
    return patterns.detect_card_testing(WalletData(spark, data_dir).transactions())


def dormant_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after at least a week of inactivity, with their spend since."""
    data = WalletData(spark, data_dir)
    return patterns.find_reactivated_users(data.transactions(), data.history())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new payments that are unusually high for the user, regardless of the global threshold."""
    data = WalletData(spark, data_dir)
    return patterns.find_amount_outliers(data.transactions(), data.validated())


def first_seen_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing users in new countries, which the travel rule misses after a long time gap."""
    data = WalletData(spark, data_dir)
    return patterns.find_first_seen_locations(data.transactions(), data.validated())


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by matching flagged payments."""
    return rings.find_rings(WalletData(spark, data_dir).alerts())


def ring_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by graph proximity to users with confirmed fraud, to prioritize review."""
    data = WalletData(spark, data_dir)
    return rings.propagate_risk(
        data.alerts(), rings.get_confirmed_fraud_users(data.feed(), data.labels())
    )
