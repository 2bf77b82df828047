"""Bucket starts in epoch milliseconds, all in UTC.

Minutes, hours and days are epoch aligned (``ms - pmod(ms, width)``); weeks start
on Monday 00:00 and months on the first calendar day. Everything is integer
arithmetic on epoch milliseconds, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.functions.timeframes import MS_PER_DAY, Timeframe

# 1970-01-05, the first Monday after the epoch, as a day number.
_FIRST_MONDAY = 4


def epoch_day(ms: Column) -> Column:
    """Whole UTC days since 1970-01-01 (floor division, also before the epoch)."""
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("long")


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(epoch_day(ms).cast("int"))


def day_start_ms(day: Column) -> Column:
    """00:00:00.000 UTC of a date, in epoch milliseconds."""
    return F.unix_date(day).cast("long") * F.lit(MS_PER_DAY)


def day_end_ms(day: Column) -> Column:
    """23:59:59.999 UTC of a date, in epoch milliseconds."""
    return day_start_ms(day) + F.lit(MS_PER_DAY - 1)


def bucket_start(ms: Column, timeframe: str | Timeframe) -> Column:
    """Start (epoch ms) of the timeframe bucket holding instant ``ms``."""
    tf = Timeframe.parse(timeframe)
    width = tf.width_ms
    if width is not None:
        return ms - F.pmod(ms, F.lit(width))
    day = epoch_day(ms)
    if tf.unit == "week":
        span = 7 * tf.multiplier
        start = day - F.pmod(day - F.lit(_FIRST_MONDAY), F.lit(span))
        return start * F.lit(MS_PER_DAY)
    # Calendar months: months since 1970-01 rounded down to the multiplier.
    date = F.date_from_unix_date(day.cast("int"))
    month_index = (F.year(date) - 1970) * 12 + F.month(date) - 1
    start_index = month_index - F.pmod(month_index, F.lit(tf.multiplier))
    first = F.make_date(
        (F.floor(start_index / 12) + 1970).cast("int"),
        (F.pmod(start_index, F.lit(12)) + 1).cast("int"),
        F.lit(1),
    )
    return day_start_ms(first)
