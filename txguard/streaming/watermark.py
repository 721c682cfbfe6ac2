"""An explicit event-time watermark that a job can apply, report and persist.

``withWatermark`` silently drops late rows and applies its cutoff one batch behind. A ledger must
account for every payment, so jobs with no keyed state to read the current watermark from track it
themselves.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import MILLISECOND, from_epoch_micros, to_micros


@dataclass(frozen=True)
class Watermark:
    """The maximum event time seen, floored to milliseconds, minus a delay. It never decreases."""

    epoch_us: int | None = None

    def timestamp(self) -> Column:
        return from_epoch_micros(self.epoch_us)

    def has_passed(self, time: Column | str = "event_ts") -> Column:
        """Return whether ``time`` is at or before the watermark, or false if none is set yet."""
        if self.epoch_us is None:
            return F.lit(False)
        return self.timestamp() >= (F.col(time) if isinstance(time, str) else time)

    def advanced_to(self, max_event_us: int | None, delay: timedelta) -> "Watermark":
        if max_event_us is None:
            return self
        candidate = (
            max_event_us - max_event_us % to_micros(MILLISECOND) - to_micros(delay)
        )
        return Watermark(
            candidate if self.epoch_us is None else max(self.epoch_us, candidate)
        )

    def advanced_by(self, transactions: DataFrame, delay: timedelta) -> "Watermark":
        """Return the watermark for the batch that follows ``transactions``."""
        (max_event_us,) = transactions.agg(F.unix_micros(F.max("event_ts"))).first()
        return self.advanced_to(max_event_us, delay)
