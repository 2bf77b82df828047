"""Build OHLCV bars from trades and roll stored bars up to coarser timeframes.

Both aggregations are declarative (``min_by``/``max_by``/``sum``/``count``), so
Spark runs them as partial aggregation before the shuffle: a hot instrument
contributes one partial row per bucket and map task, never its raw trades, to
the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.timebuckets import bucket_start
from barforge.functions.timeframes import Timeframe

TRADE_KEY = ["seq", "ticker", "ms", "price", "size"]
BAR_COLUMNS = ["t", "o", "h", "l", "c", "v", "vw", "n"]
INSTRUMENT = ["source", "asset_class", "ticker"]
LATE_AFTER_MS = 660_000  # a bucket end plus ten minutes, from the bucket start

#: A task that aggregates gathered rows holds about so many of them, at up to 1 KB each.
ROWS_PER_TASK = 250_000


def gathered(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle rows with equal keys together, into partitions whose size doesn't grow with the table.

    The number of partitions follows the number of rows. Left to itself, Spark
    merges partitions by their compressed size, a small part of the memory that
    aggregating them takes.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    return rows.repartition(parts, *keys)


def dedupe_ticks(ticks: DataFrame, keys: Sequence[str] = TRADE_KEY) -> DataFrame:
    """One row per trade: re-landed copies collapse, keeping the first landing time.

    Rows equal in seq, ticker, ms, price and size are one trade (nulls compare
    equal, as grouping does); ``copies`` counts the landed rows. ``keys`` may add
    columns that follow from the trade and by which the rows already lie together.
    """
    return ticks.groupBy(*keys).agg(
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def trades(ticks: DataFrame) -> DataFrame:
    """Distinct priced trades: rows without price or size are not trades."""
    return ticks.where(F.col("price").isNotNull() & F.col("size").isNotNull()).select(*TRADE_KEY).distinct()


def _ohlcv(price: Column, size: Column, ms: Column, seq: Column) -> list[Column]:
    order = F.struct(ms, seq, price)
    return [
        F.min_by(price, order).alias("o"),
        F.max(price).alias("h"),
        F.min(price).alias("l"),
        F.max_by(price, order).alias("c"),
        F.sum(size).alias("v"),
        F.sum(price * size).alias("pv"),
        F.count(F.lit(1)).alias("n"),
    ]


def bars_from_trades(
    trade_rows: DataFrame, timeframe: str, keep_pv: bool = False, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Bars per (ticker, bucket) from distinct trades.

    o and c are the prices of the earliest and latest trade (ms, then seq), h and
    l the extremes, v the total size, vw the size-weighted price (null at zero
    volume) and n the number of trades. Empty buckets give no row.
    """
    tf = Timeframe.parse(timeframe)
    bars = trade_rows.groupBy(
        *keys, bucket_start(F.col("ms"), tf).alias("t")
    ).agg(*_ohlcv(F.col("price"), F.col("size"), F.col("ms"), F.col("seq")))
    bars = bars.withColumn("vw", F.when(F.col("v") != 0, F.col("pv") / F.col("v")))
    cols = [*keys, F.lit(tf.label).alias("timeframe"), *BAR_COLUMNS]
    if keep_pv:
        cols.append("pv")
    return bars.select(*cols)


def rollup_tick_bars(fine: DataFrame, timeframe: str, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Coarser bars from finer trade-built bars that still carry ``pv`` (sum of price*size).

    Carrying the exact price*size sums keeps vw equal to building the coarse bar
    from the trades directly.
    """
    tf = Timeframe.parse(timeframe)
    bars = fine.groupBy(*keys, bucket_start(F.col("t"), tf).alias("bucket")).agg(
        F.min_by("o", "t").alias("o"),
        F.max("h").alias("h"),
        F.min("l").alias("l"),
        F.max_by("c", "t").alias("c"),
        F.sum("v").alias("v"),
        F.sum("pv").alias("pv"),
        F.sum("n").alias("n"),
    )
    return bars.select(
        *keys,
        F.lit(tf.label).alias("timeframe"),
        F.col("bucket").alias("t"),
        "o", "h", "l", "c", "v",
        F.when(F.col("v") != 0, F.col("pv") / F.col("v")).alias("vw"),
        "n",
        "pv",
    )


def distinct_bars(bars: DataFrame, keys: Sequence[str] = INSTRUMENT) -> DataFrame:
    """Drop re-delivered bars. Copies share (keys, t) and are identical rows."""
    return bars.dropDuplicates([*keys, "t"])


def rollup_bars(bars: DataFrame, timeframe: str, keys: Sequence[str] = INSTRUMENT) -> DataFrame:
    """Roll stored bars up to a coarser timeframe.

    o from the bar with the least t and c from the greatest; h and l the extremes;
    v summed; vw weighted by v over bars that have a vw (null when none or zero
    volume); n summed over bars that have one (null when none do). Bars are used
    as given, including ones with h < l.
    """
    tf = Timeframe.parse(timeframe)
    has_vw = F.col("vw").isNotNull()
    rolled = bars.groupBy(*keys, bucket_start(F.col("t"), tf).alias("bucket")).agg(
        F.min_by("o", "t").alias("o"),
        F.max("h").alias("h"),
        F.min("l").alias("l"),
        F.max_by("c", "t").alias("c"),
        F.sum("v").alias("v"),
        F.sum(F.when(has_vw, F.col("vw") * F.col("v"))).alias("_pv"),
        F.sum(F.when(has_vw, F.col("v"))).alias("_vv"),
        F.sum("n").alias("n"),
    )
    return rolled.select(
        *keys,
        F.lit(tf.label).alias("timeframe"),
        F.col("bucket").alias("t"),
        "o", "h", "l", "c", "v",
        F.when(F.col("_vv") != 0, F.col("_pv") / F.col("_vv")).alias("vw"),
        "n",
    )


def late_trades(ticks: DataFrame) -> DataFrame:
    """Trades no copy of which landed before their minute ended plus ten minutes.

    ``delay_ms`` counts whole milliseconds from the minute's end to the first landing.
    """
    return landed_late(dedupe_ticks(ticks.where(F.col("price").isNotNull() & F.col("size").isNotNull())))


def landed_late(first: DataFrame) -> DataFrame:
    """Of trades with their first landing time, those that landed too late, with their delay."""
    minute = bucket_start(F.col("ms"), "1min")
    landed_ms = F.unix_micros("first_received_at")
    deadline_us = (minute + F.lit(LATE_AFTER_MS)) * 1000
    late = first.where(landed_ms >= deadline_us)
    delay = F.floor((landed_ms - (minute + F.lit(60_000)) * 1000) / 1000).cast("long")
    return late.select(*TRADE_KEY, "first_received_at", delay.alias("delay_ms"))


def on_time_ticks(ticks: DataFrame) -> DataFrame:
    """Copies that landed before their minute's end plus ten minutes."""
    minute = bucket_start(F.col("ms"), "1min")
    return ticks.where(F.unix_micros("received_at") < (minute + F.lit(LATE_AFTER_MS)) * 1000)
