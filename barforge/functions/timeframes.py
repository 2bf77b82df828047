"""Timeframes: a multiplier of at least one times minute, hour, day, week or month.

Labels read like ``1min``, ``5min``, ``1h``, ``1d``, ``1wk`` and ``1mo``. The same
rules exist as Python (for parameters) and as Column expressions (for timeframe
columns found in landed data).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Vendor limits that size request windows: at most 50,000 bars per response and
# at most 730 days per request.
MAX_BARS_PER_REQUEST = 50_000
MAX_DAYS_PER_REQUEST = 730

# Label suffix for each unit, and the bars one unit produces per day.
UNIT_LABELS = {"minute": "min", "hour": "h", "day": "d", "week": "wk", "month": "mo"}
BARS_PER_DAY = {"minute": 1440, "hour": 24, "day": 1, "week": 1, "month": 1}
_UNIT_BY_SUFFIX = {suffix: unit for unit, suffix in UNIT_LABELS.items()}
_LABEL_RE = re.compile(r"^\s*(\d+)\s*(min|h|d|wk|mo|minute|hour|day|week|month)s?\s*$", re.I)
_WIDTH_MS = {"minute": MS_PER_MINUTE, "hour": MS_PER_HOUR, "day": MS_PER_DAY}


@dataclass(frozen=True)
class Timeframe:
    multiplier: int
    unit: str

    @staticmethod
    def parse(text: str | "Timeframe") -> "Timeframe":
        if isinstance(text, Timeframe):
            return text
        match = _LABEL_RE.match(text or "")
        if not match:
            raise ValueError(f"not a timeframe: {text!r}")
        multiplier = int(match.group(1))
        word = match.group(2).lower()
        unit = _UNIT_BY_SUFFIX.get(word, word)
        if multiplier < 1:
            raise ValueError(f"timeframe multiplier must be at least 1: {text!r}")
        return Timeframe(multiplier, unit)

    @property
    def label(self) -> str:
        return f"{self.multiplier}{UNIT_LABELS[self.unit]}"

    @property
    def width_ms(self) -> int | None:
        """Fixed bucket width, or None for calendar weeks and months."""
        base = _WIDTH_MS.get(self.unit)
        return None if base is None else base * self.multiplier

    @property
    def max_window_days(self) -> int:
        """Days one request may span so that its bars stay under the vendor cap."""
        days = MAX_BARS_PER_REQUEST * self.multiplier // BARS_PER_DAY[self.unit]
        return max(1, min(MAX_DAYS_PER_REQUEST, days))


def max_window_days_col(timeframe: Column) -> Column:
    """Column form of ``Timeframe.max_window_days`` for a label column; null if unparsable."""
    parts = F.regexp_extract(timeframe, r"^(\d+)(min|h|d|wk|mo)$", 0)
    mult = F.regexp_extract(timeframe, r"^(\d+)(min|h|d|wk|mo)$", 1).try_cast("long")
    suffix = F.regexp_extract(timeframe, r"^(\d+)(min|h|d|wk|mo)$", 2)
    per_day = (
        F.when(suffix == "min", F.lit(1440))
        .when(suffix == "h", F.lit(24))
        .otherwise(F.lit(1))
    )
    days = F.floor(F.lit(MAX_BARS_PER_REQUEST) * mult / per_day).cast("int")
    return F.when(parts != "", F.least(F.greatest(days, F.lit(1)), F.lit(MAX_DAYS_PER_REQUEST)))
