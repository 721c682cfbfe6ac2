"""Deterministic random values derived from a seed and the row key, independent of partitioning.

``rand(seed)`` depends on the partitioning, so a task retry could change the result.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Random values keyed by the ``identity`` columns. Different salts give independent values."""

    seed: int
    identity: tuple[str, ...] = ("txn_id",)

    def uniform(self, salt: str) -> Column:
        """Sample from the uniform distribution on [0, 1)."""
        row_hash = F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.identity)
        return F.shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        """Sample an integer from 0 (inclusive) to ``upper_bound`` (exclusive)."""
        return F.floor(self.uniform(salt) * upper_bound)

    def normal(self, salt: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{salt} radius")))
        return mean + stddev * radius * F.cos(math.tau * self.uniform(f"{salt} angle"))

    def choice(self, salt: str, options: Column) -> Column:
        """Return a random element of an array, or null if it is empty."""
        return F.get(options, self.below(salt, F.size(options)).cast("int"))
