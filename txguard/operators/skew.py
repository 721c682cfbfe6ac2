"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Most joins here are between rows and an aggregate on the same key, so hot keys are salted
explicitly.
"""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from txguard.session import get_parallelism

# With these values, a key is hot once it has about a quarter of the average rows per task.
SAMPLES_PER_TASK = 16
MIN_HOT_SAMPLES = 4
# Caps the hot key data that is collected or broadcast, regardless of input size.
MAX_SAMPLES = 65_536

_SALT = "_salt"
# The low bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_NUMBER_BITS = 33


def position(fields: Iterable[StructField], parent: Column | None = None) -> Column:
    """Build a struct that sorts like the given columns and round-trips through JSON losslessly."""

    def to_json_safe(field: StructField) -> Column:
        column = F.col(field.name) if parent is None else parent[field.name]
        match field.dataType:
            case StringType():
                return column.cast("binary")
            case TimestampType():
                return F.unix_micros(column)
            case StructType():
                return position(field.dataType, column)
            case _:
                return column

    return F.struct(*(to_json_safe(field).alias(field.name) for field in fields))


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


@dataclass(frozen=True)
class HotKeys:
    """The keys that account for a large share of a table's rows, estimated from a bounded sample.

    The estimate affects only how work is partitioned, never the results.
    """

    keys: Sequence[str]
    identity: Sequence[str]
    # Sample count per hot key hash, and the JSON-encoded sort positions of the sampled rows.
    sample_counts: Mapping[int, int]
    sampled_positions: Sequence[str]

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], identity: Sequence[str]
    ) -> "HotKeys":
        """Detect hot keys in one scan. ``identity`` must uniquely identify the rows within a key.

        Rows are hashed into a fixed number of buckets, and each bucket keeps the row with the
        lowest pseudo-random value, so the sample is uniform and bounded without counting the table
        first. As in reservoir sampling, the acceptance threshold falls as a task reads more rows.
        """
        columns = [*keys, *identity]
        num_buckets = min(
            SAMPLES_PER_TASK * get_parallelism(df.sparkSession), MAX_SAMPLES
        )
        random_value = F.abs(F.xxhash64(*columns) / 2.0**63)
        partition_row_index = F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS
        sort_key = position(df.schema[name] for name in columns)
        candidate = F.struct(_key_hash(keys).alias("key"), sort_key.alias("at"))
        sampled_rows = (
            df.filter(random_value * partition_row_index < 4 * num_buckets)
            .groupBy(F.pmod(F.hash(*columns), F.lit(num_buckets)))
            .agg(F.min_by(candidate, random_value).alias("row"))
            .orderBy("row.at")
            .limit(num_buckets)
            .select("row.key", F.to_json("row.at"))
            .collect()
        )
        key_counts = Counter(key for key, _ in sampled_rows).most_common()
        hot_counts = {
            key: count for key, count in key_counts if count >= MIN_HOT_SAMPLES
        }
        return cls(
            keys,
            identity,
            hot_counts,
            [encoded for key, encoded in sampled_rows if key in hot_counts],
        )

    @property
    def is_hot(self) -> Column:
        return _key_hash(self.keys).isin(*self.sample_counts)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df``, which must have one row per key, salting the hot keys.

        Each hot key gets one salt per sampled row. Only the lookup rows of hot keys are
        replicated, so ``lookup_df`` grows by at most ``MAX_SAMPLES`` rows.
        """
        if df.select(*self.keys).dtypes != lookup_df.select(*self.keys).dtypes:
            raise TypeError(
                f"both sides need the same types for {self.keys}, to hash them alike"
            )
        if not self.sample_counts:
            return df.join(lookup_df, list(self.keys), how)
        counts_by_hash = F.from_json(
            F.lit(json.dumps(self.sample_counts)), "map<string, int>"
        )
        num_salts = F.when(
            self.is_hot, counts_by_hash[_key_hash(self.keys).cast("string")]
        ).otherwise(1)
        salted_df = df.withColumn(_SALT, F.pmod(F.hash(*self.identity), num_salts))
        replicated_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, _SALT], how).drop(_SALT)


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect hot keys in ``df`` and run a salted join to ``lookup_df`` (one row per key)."""
    return HotKeys.sample(df, keys, identity).join(df, lookup_df, how)
