"""Bar-building jobs over the trade feed and the vendor's 1-minute bar store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from barforge.functions.timebuckets import utc_date
from barforge.functions.timeframes import Timeframe
from barforge.operators import bars as ops
from barforge.schemas import BAR_VALUES, MINUTE_BARS, STORED_BAR
from barforge.sinks import files
from barforge.sinks.bar_store import overwrite_days, read_store, upsert_bars
from barforge.sources.tables import read_table
from barforge.workspace import job_dir

TICK_BAR_COLUMNS = ["ticker", "timeframe", *BAR_VALUES]
STORED_BAR_COLUMNS = ["source", "asset_class", "ticker", "timeframe", *BAR_VALUES]
STORE_TIMEFRAMES = ["1min", "5min", "1h", "1d"]
ROLLUP_TIMEFRAMES = ["5min", "1h", "1d"]


def tick_bars(spark: SparkSession, data_dir: str, timeframe: str) -> DataFrame:
    """Bars of every instrument at ``timeframe``, built from the landed trade feed."""
    ticks = read_table(spark, data_dir, "ticks")
    return ops.bars_from_trades(ops.trades(ticks), timeframe).select(*TICK_BAR_COLUMNS)


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV bars of every instrument from the trade feed."""
    return tick_bars(spark, data_dir, "1h")


def minute_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute OHLCV bars of every instrument from the trade feed."""
    return tick_bars(spark, data_dir, "1min")


def five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute OHLCV bars, the default timeframe, from the trade feed."""
    return tick_bars(spark, data_dir, "5min")


def daily_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars (UTC calendar days) from the trade feed."""
    return tick_bars(spark, data_dir, "1d")


def weekly_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly OHLCV bars (weeks start Monday 00:00 UTC) from the trade feed."""
    return tick_bars(spark, data_dir, "1wk")


def monthly_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month OHLCV bars from the trade feed."""
    return tick_bars(spark, data_dir, "1mo")


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trade with its first landing time and number of landed copies."""
    return ops.dedupe_ticks(read_table(spark, data_dir, "ticks")).select(
        *ops.TRADE_KEY, "first_received_at", "copies"
    )


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that landed too late for the live 1-minute bars, with their delay."""
    return ops.late_trades(read_table(spark, data_dir, "ticks"))


def tick_bar_layers(ticks: DataFrame) -> DataFrame:
    """1-minute bars plus the 5-minute, hourly and daily bars rolled up from them.

    The 1-minute layer is checkpointed (written to the checkpoint folder) so the
    trades are deduplicated and aggregated once for all four layers.
    """
    minute = ops.bars_from_trades(ops.trades(ticks), "1min", keep_pv=True).checkpoint()
    layers = [minute] + [ops.rollup_tick_bars(minute, tf) for tf in ROLLUP_TIMEFRAMES]
    return reduce(DataFrame.unionByName, [layer.select(*TICK_BAR_COLUMNS) for layer in layers])


def build_bar_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build the bar table from the trade feed at 1min, 5min, 1h and 1d, partitioned by day.

    Every written day is rebuilt from all of its trades, so a dynamic partition
    overwrite of (timeframe, day) makes reruns replace those days and leave the
    same table.
    """
    store = store or job_dir(spark, "tick_bar_store", data_dir)
    layers = tick_bar_layers(read_table(spark, data_dir, "ticks"))
    overwrite_days(layers.withColumn("day", utc_date(F.col("t"))), store, ["timeframe", "day"])
    schema = StructType([f for f in STORED_BAR.fields if f.name not in ("source", "asset_class")])
    return spark.read.schema(schema).parquet(store).select(*TICK_BAR_COLUMNS)


def distinct_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_bars(read_table(spark, data_dir, "minute_bars"))


def rolled_minute_bars(spark: SparkSession, data_dir: str, timeframes: list[str]) -> DataFrame:
    """Stored 1-minute bars rolled up to each timeframe (copies removed first).

    Timeframes within a day share one shuffle: the bars are hash-partitioned by
    instrument-day once, and deduplication and every rollup group on keys that
    include the day. An instrument-day holds at most 1,440 minute bars, so no
    group grows with the table. Weeks and months group across days and use
    partial aggregation instead.
    """
    minute = read_table(spark, data_dir, "minute_bars")
    within_day = [tf for tf in timeframes if Timeframe.parse(tf).width_ms and Timeframe.parse(tf).width_ms <= 86_400_000]
    rolled = []
    if within_day:
        keys = [*ops.INSTRUMENT, "day"]
        by_day = ops.gathered(minute.withColumn("day", utc_date(F.col("t"))), keys).dropDuplicates([*keys, "t"])
        rolled += [ops.rollup_bars(by_day, tf, keys=keys).select(*STORED_BAR_COLUMNS) for tf in within_day]
    others = [tf for tf in timeframes if tf not in within_day]
    if others:
        deduped = ops.distinct_bars(minute)
        rolled += [ops.rollup_bars(deduped, tf).select(*STORED_BAR_COLUMNS) for tf in others]
    return reduce(DataFrame.unionByName, rolled)


def rollup_bar_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Derive 5-minute, hourly and daily bars from stored 1-minute bars and write them."""
    store = store or job_dir(spark, "rollup_bar_store", data_dir)
    rolled = rolled_minute_bars(spark, data_dir, ROLLUP_TIMEFRAMES)
    upsert_bars(spark, rolled, store)
    return read_store(spark, store).select(*STORED_BAR_COLUMNS)


def rollup_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars (Monday 00:00 UTC) from the stored 1-minute bars."""
    return rolled_minute_bars(spark, data_dir, ["1wk"])


def rollup_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month bars from the stored 1-minute bars."""
    return rolled_minute_bars(spark, data_dir, ["1mo"])


def write_bars_parquet(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write the vendor's 1-minute bars to the partitioned Parquet store and read it back."""
    store = store or job_dir(spark, "minute_bar_store", data_dir)
    minute = distinct_minute_bars(spark, data_dir).withColumn("timeframe", F.lit("1min"))
    upsert_bars(spark, minute.select(*STORED_BAR_COLUMNS), store)
    return read_store(spark, store).select(
        "source", "asset_class", "ticker", "timeframe", "day", *BAR_VALUES
    )


_DAY_FILE_KEYS = ["source", "asset_class", "ticker", "day"]
_DAY_FILE_KEY_SCHEMA = [
    StructField("source", StringType()),
    StructField("asset_class", StringType()),
    StructField("ticker", StringType()),
    StructField("day", DateType()),
]


def write_bars_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One CSV file per instrument and day, read back as the text written."""
    out = out or job_dir(spark, "minute_bar_csv", data_dir)
    minute = distinct_minute_bars(spark, data_dir).withColumn("day", utc_date(F.col("t")))
    files.write_csv_files(minute, out, _DAY_FILE_KEYS)
    back = files.read_csv_files(spark, out, _DAY_FILE_KEY_SCHEMA)
    return back.select(*_DAY_FILE_KEYS, *BAR_VALUES)


def write_bars_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One JSON array file per instrument and day, read back one row per bar."""
    out = out or job_dir(spark, "minute_bar_json", data_dir)
    minute = distinct_minute_bars(spark, data_dir).withColumn("day", utc_date(F.col("t")))
    files.write_json_arrays(minute, out, _DAY_FILE_KEYS)
    bar_schema = StructType([f for f in MINUTE_BARS.fields if f.name in BAR_VALUES])
    back = files.read_json_arrays(spark, out, bar_schema, _DAY_FILE_KEY_SCHEMA)
    return back.select(*_DAY_FILE_KEYS, *BAR_VALUES)
