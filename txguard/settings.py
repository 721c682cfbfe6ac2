"""Tunable settings, defaulting to the wallet's production values."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Thresholds for the two fraud rules.

    A payment is high-value if its amount is strictly above ``high_value_threshold``. It is
    impossible travel if the user's previous payment was in another country and at most
    ``travel_window`` earlier.
    """

    high_value_threshold: float = 5000.0
    travel_window: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if self.travel_window < timedelta(0):
            raise ValueError("travel_window must not be negative")


@dataclass(frozen=True)
class StreamTiming:
    """Watermark delay for late events and state timeout for idle users.

    A single payment timestamped far in the future advances the global watermark: all user state
    expires, and all subsequent events are late. To prevent this, set ``max_clock_lead``. The
    streaming detector then quarantines any message whose event time is ahead of its arrival time
    by more than that duration.
    """

    watermark_delay: timedelta = timedelta(minutes=15)
    idle_timeout: timedelta = timedelta(minutes=20)
    max_clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if min(self.watermark_delay, self.idle_timeout) < timedelta(0):
            raise ValueError("watermark_delay and idle_timeout must not be negative")
        if self.max_clock_lead is not None and self.max_clock_lead < timedelta(0):
            raise ValueError("max_clock_lead must not be negative")
