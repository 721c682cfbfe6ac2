"""Approximate analytics using mergeable sketches, for queries that do not need exact results."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from txguard.functions.instants import from_epoch_micros, utc_date
from txguard.functions.money import round_to_cents
from txguard.operators.skew import skew_safe_join
from txguard.schemas import MONEY_TYPE, PAYMENT_COLUMNS, build_schema
from txguard.session import get_parallelism
from txguard.sources.batch_tables import VersionedTable

DAILY_USERS_SCHEMA = build_schema(
    ledger=StringType(), event_date=DateType(), row_count=LongType(), users=BinaryType()
)
BLOOM_FILTER_WORD_SCHEMA = build_schema(word=LongType(), bits=LongType())

# A frequent-items sketch of size m has a count error of at most this factor times total_rows / m.
_FREQUENT_ITEMS_ERROR = 3.5
# A KLL sketch of this size has a rank error of 0.04% at 99% confidence.
_KLL_SIZE = 8192
# 2**16 HyperLogLog registers give a standard error of 0.4%.
_HLL_PRECISION = 16
# Four payments per 64-bit word, at six bits each, give a false positive rate of about 0.4%.
_PAYMENTS_PER_WORD, _BITS_PER_PAYMENT = 4, 6


def estimate_amount_quantiles(
    history_df: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per merchant category.

    Each estimate is an observed amount with a rank error of at most 0.1%. Uses KLL sketches
    because ``percentile_approx`` results cannot be merged in stages.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    partial_sketches_df = history_df.groupBy(
        "merchant_category", _partial_merge_key(history_df)
    ).agg(
        F.count("*").alias("rows"),
        F.call_function("kll_sketch_agg_bigint", cents, F.lit(_KLL_SIZE)).alias(
            "sketch"
        ),
    )
    merged_sketch = F.call_function("kll_merge_agg_bigint", F.col("sketch"))
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.call_function("kll_sketch_get_quantile_bigint", merged_sketch, ranks)
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    amount = (F.col("cents").cast("decimal(16, 0)") / 100).cast(MONEY_TYPE)
    return (
        partial_sketches_df.groupBy("merchant_category")
        .agg(
            F.sum("rows").alias("row_count"), estimates_by_percentile.alias("estimates")
        )
        .select("*", F.explode("estimates").alias("pct", "cents"))
        .select("merchant_category", "pct", "row_count", amount.alias("amount"))
    )


def find_heavy_hitters(
    df: DataFrame, min_share: float = 0.0015, tolerance: float = 0.0004
) -> DataFrame:
    """Return users whose estimated share of rows exceeds ``min_share``.

    Uses a frequent-items sketch. The count error is at most ``tolerance`` times the total rows.
    """

    def approx_top_k(operation: str, column: str, size: float) -> Column:
        return F.call_function(
            f"approx_top_k_{operation}", F.col(column), F.lit(math.ceil(size))
        )

    max_items_tracked = _FREQUENT_ITEMS_ERROR / tolerance
    partial_sketches_df = (
        df.filter(F.isnotnull("user_id"))
        .groupBy(_partial_merge_key(df))
        .agg(
            F.count("*").alias("rows"),
            approx_top_k("accumulate", "user_id", max_items_tracked).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows: Spark cannot combine zero sketches.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        approx_top_k("combine", "sketch", max_items_tracked).alias("sketch"),
    )
    candidates = F.inline(
        approx_top_k("estimate", "sketch", 1 / (min_share - tolerance))
    )
    return merged_df.select(
        candidates.alias("user_id", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") > F.col("total_rows") * min_share)


class DailyUserSketches:
    """Persisted HyperLogLog sketches of users per ledger and day, mergeable over any date range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, DAILY_USERS_SCHEMA)

    def summarize(self, history_df: DataFrame) -> None:
        """Upsert a sketch for each ledger and day in ``history_df``, keeping all other sketches."""
        # Hash the IDs first because the sketch ignores empty strings.
        user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION)
        daily_df = history_df.groupBy(
            "ledger", utc_date("timestamp").alias("event_date")
        ).agg(F.count("*").alias("row_count"), user_sketch.alias("users"))
        version = self._table.latest_version()
        existing_df, _ = self._table.load(version)
        unchanged_df = existing_df.join(daily_df, ["ledger", "event_date"], "left_anti")
        self._table.write(version + 1, daily_df.unionByName(unchanged_df))

    def trailing_week(self) -> DataFrame:
        """Estimate daily and trailing seven-day distinct users for each stored ledger and day."""
        daily_df = self._table.read()
        week_end = F.explode(F.sequence("event_date", F.date_add("event_date", 6)))
        is_last_day = F.col("event_date") == F.col("week_end")
        return (
            daily_df.withColumn("week_end", week_end)
            .groupBy("ledger", "week_end")
            .agg(
                F.max(F.when(is_last_day, F.col("row_count"))).alias("row_count"),
                F.max(F.when(is_last_day, F.hll_sketch_estimate("users"))).alias(
                    "day_users"
                ),
                F.hll_sketch_estimate(F.hll_union_agg("users")).alias("week_users"),
            )
            .filter(F.isnotnull("row_count"))
            .withColumnRenamed("week_end", "event_date")
        )


class PaymentBloomFilter:
    """A blocked Bloom filter of the payments in the ledgers, stored as a table of 64-bit words.

    All bits for a payment are in one word, so a membership test is an equi-join and the filter
    never has to fit on one machine. The bit array uses about two bytes per payment.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, BLOOM_FILTER_WORD_SCHEMA)

    def summarize(self, history_df: DataFrame) -> None:
        """Rebuild the filter from ``history_df``."""
        row_count, max_timestamp_us = history_df.agg(
            F.count("*"), F.unix_micros(F.max("timestamp"))
        ).first()
        num_words = row_count // _PAYMENTS_PER_WORD + 1
        word_index, mask = _bloom_word_and_mask(num_words)
        bloom_df = history_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )
        self._table.write(
            self._table.latest_version() + 1,
            bloom_df,
            words=num_words,
            newest_us=max_timestamp_us,
        )

    def suspects(self, transactions_df: DataFrame) -> DataFrame:
        """Return possible duplicates: all transactions already in the ledgers, plus false positives."""
        bloom_df, metadata = self._table.load(self._table.latest_version())
        word_index, mask = _bloom_word_and_mask(metadata["words"])
        probe_df = (
            transactions_df.filter(
                F.col("event_ts") <= from_epoch_micros(metadata["newest_us"])
            )
            .withColumns({"timestamp": F.col("event_ts"), "amount": round_to_cents()})
            .withColumns({"word": word_index, "mask": mask})
        )
        return (
            skew_safe_join(probe_df, bloom_df, ["word"], ["txn_id"])
            .filter(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
            .select("txn_id", "user_id", "event_ts")
        )


def _partial_merge_key(df: DataFrame) -> Column:
    """Return a key for two-stage aggregation, so no task merges sketches from every partition."""
    return F.pmod(
        F.spark_partition_id(), F.lit(math.isqrt(get_parallelism(df.sparkSession)))
    )


def _bloom_word_and_mask(num_words: int) -> tuple[Column, Column]:
    """Return a payment's word index in the Bloom filter and its bit mask within that word."""
    payment_hash = F.xxhash64(*PAYMENT_COLUMNS)
    position_hash = F.xxhash64(payment_hash)
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for i in range(_BITS_PER_PAYMENT):
        bit_position = (
            F.shiftrightunsigned(position_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
    return F.pmod(payment_hash, F.lit(num_words)), mask
