"""Live 1-minute bars from the trade stream, with a ten-minute allowance for late trades.

A trade counts for its minute only if some copy of it lands before the minute
ends plus ten minutes. The rule depends only on each row's own times. Files of
one hour may be read in any order and in different batches, so no watermark
decides about trades: each batch stores its trades, and the bars and late
trades of the hours that it touches are rebuilt from all trades stored for
those hours. The result never depends on how the input is cut into batches,
and a batch that is repeated after a stop overwrites its own rows.

Trades lie in one folder a day and hour, or a day where a batch brings many
hours at once. A batch lists the days it touches and reads the hours it
touches, however much was stored before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.timebuckets import bucket_start, utc_date
from barforge.functions.timeframes import MS_PER_DAY
from barforge.operators.bars import BAR_COLUMNS, LATE_AFTER_MS, TRADE_KEY
from barforge.operators.bars import bars_from_trades, dedupe_ticks, gathered, landed_late, on_time_ticks
from barforge.schemas import TICKS
from barforge.sources.tables import stream_parquet
from barforge.workspace import path_exists, stored

#: A batch with trades of more hours keeps each day's in one folder.
MANY_HOURS = 48
_STORED = (
    f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TICKS)}, "
    "hour long, on_time boolean, day date, slot int, batch long"
)


def _tagged(ticks: DataFrame) -> DataFrame:
    minute = bucket_start(F.col("ms"), "1min")
    return ticks.where(F.col("price").isNotNull() & F.col("size").isNotNull()).withColumns(
        {
            "on_time": F.unix_micros("received_at") < (minute + F.lit(LATE_AFTER_MS)) * 1000,
            "hour": bucket_start(F.col("ms"), "1h"),
            "day": utc_date(F.col("ms")),
        }
    )


def _slot(hour: Column) -> Column:
    return F.hour(F.timestamp_millis(hour))


def stored_trades(spark: SparkSession, out: str, days: list[str], hours: list[int]) -> DataFrame:
    """Copies of trades of the given hours that the stream has read, from the folders of their days."""
    folders = [f"{out}/trades/on_time=*/day={day}" for day in days]
    slots = sorted({hour % MS_PER_DAY // 3_600_000 for hour in hours})
    return (
        spark.read.schema(_STORED).option("basePath", f"{out}/trades").parquet(*folders)
        .where(F.col("slot").isin(-1, *slots) & F.col("hour").isin(hours))
    )


def _replace_days(rows: DataFrame, path: str, days: list[str]) -> None:
    """Set the table's ``days`` to ``rows``, also those that have none left."""
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    spark = rows.sparkSession
    filled = {row["day"].isoformat() for row in rows.select("day").distinct().collect()}
    for day in set(days) - filled:
        if path_exists(spark, f"{path}/day={day}"):
            rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day}")


def _replace_hours(rows: DataFrame, path: str, days: list[str], hours: list[int], scratch: str) -> None:
    """Set the table's rows of the given hours, all within ``days``, to ``rows``, which don't come from the table."""
    spark = rows.sparkSession
    rows = rows.withColumn("day", F.to_date(F.timestamp_millis("hour")))
    if path_exists(spark, path):
        table = spark.read.schema(rows.schema).parquet(path)
        rows = rows.unionByName(stored(table.where(F.col("day").isin(days) & ~F.col("hour").isin(hours)), scratch))
    _replace_days(rows, path, days)


def bars_and_late_trades(ticks: DataFrame) -> DataFrame:
    """The 1-minute bars of priced ticks and, marked ``late``, the trades that don't count for them.

    Ticks are shuffled once, by instrument and minute. All copies of a trade and
    all trades of a bar then lie together, so neither is shuffled again.
    """
    minute = ["ticker", "minute"]
    together = gathered(ticks.withColumn("minute", bucket_start(F.col("ms"), "1min")), minute)
    first = dedupe_ticks(together, [*TRADE_KEY, "minute"])
    on_time = on_time_ticks(first.withColumn("received_at", F.col("first_received_at")))
    bars = bars_from_trades(on_time, "1min", keys=minute).drop("minute")
    bars = bars.withColumns({"late": F.lit(False), "hour": bucket_start(F.col("t"), "1h")})
    late = landed_late(first).withColumns({"late": F.lit(True), "hour": bucket_start(F.col("ms"), "1h")})
    return bars.unionByName(late, allowMissingColumns=True)


def _add_batch(ticks: DataFrame, batch: int, out: str) -> None:
    spark = ticks.sparkSession
    tagged = _tagged(ticks)
    touched = tagged.select("hour", F.col("day").cast("string").alias("day")).distinct().collect()  # one row an hour
    if not touched:
        return
    hours, days = [row["hour"] for row in touched], sorted({row["day"] for row in touched})
    folders = ["on_time", "day", "slot", "batch"]
    (
        tagged.withColumns({"slot": F.lit(-1) if len(hours) > MANY_HOURS else _slot(F.col("hour")), "batch": F.lit(batch)})
        .hint("rebalance", *folders)
        .sortWithinPartitions(*folders, "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(f"{out}/trades")
    )
    recent = stored_trades(spark, out, days, hours).select(*TICKS.fieldNames())
    rebuilt = stored(bars_and_late_trades(recent), f"{out}/_rebuilt")
    bars = rebuilt.where("not late").select("ticker", "timeframe", *BAR_COLUMNS, "hour")
    _replace_hours(bars, f"{out}/bars", days, hours, f"{out}/_kept_bars")
    late = rebuilt.where("late").select(*TRADE_KEY, "first_received_at", "delay_ms", "hour")
    _replace_hours(late, f"{out}/late", days, hours, f"{out}/_kept_late")


def run_tick_stream(spark: SparkSession, ticks_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Read the trades that have landed since the last run; keep ``out/bars`` and ``out/late`` current."""
    out = out.rstrip("/")
    reader = spark.readStream.schema(TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        stream_parquet(reader, ticks_path)
        .writeStream.foreachBatch(lambda ticks, batch: _add_batch(ticks, batch, out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def live_bars(spark: SparkSession, out: str) -> DataFrame:
    """The 1-minute bars that the stream keeps under ``out``."""
    columns = "ticker string, timeframe string, t long, o double, h double, l double, c double, v long, vw double, n long"
    return spark.read.schema(columns).parquet(f"{out}/bars")


def live_late_trades(spark: SparkSession, out: str) -> DataFrame:
    """Trades no copy of which landed in time, with their delay."""
    columns = "seq long, ticker string, ms long, price double, size long, first_received_at timestamp, delay_ms long"
    return spark.read.schema(columns).parquet(f"{out}/late")
