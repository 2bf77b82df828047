"""Load progress: the last loaded day of each target, and the ranges still missing.

Progress is a table (source, asset_class, ticker, timeframe, legacy,
last_day). It is imported from the key-to-date document older loaders kept,
advanced monotonically after each load (``max``, so it never moves back), and
written as a new snapshot each time.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.text import strip_space
from barforge.functions.timebuckets import day_end_ms, day_start_ms
from barforge.functions.timeframes import Timeframe
from barforge.sources.responses import one_value

DEFAULT_SOURCE = "massive"
DEFAULT_CLASS = "stocks"
PROGRESS_COLUMNS = ["source", "asset_class", "ticker", "timeframe", "legacy", "last_day"]
TARGET_KEY = ["source", "asset_class", "ticker"]
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def backfill_start(as_of: date, years: int) -> date:
    """The day ``years`` before ``as_of`` with the same month and day; 29 February becomes 1 March.

    Zero or negative years mean the default of two.
    """
    years = years if years > 0 else 2
    year = as_of.year - years
    try:
        return as_of.replace(year=year)
    except ValueError:
        return date(year, 3, 1)


def latest_snapshot(files: DataFrame) -> DataFrame:
    """The snapshot row with the greatest saved_at, then file_id (one row)."""
    return files.agg(
        F.max_by(F.struct("file_id", "saved_at", "body"), F.struct("saved_at", "file_id")).alias("f")
    ).select("f.*").where(F.col("file_id").isNotNull())


def _fail_unless(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    return df.where(F.when(condition, F.lit(True)).otherwise(F.raise_error(message)))


def snapshot_entries(snapshot: DataFrame) -> DataFrame:
    """(key, value) rows of a snapshot; a body that is not a JSON object of strings fails the job."""
    doc = F.try_parse_json(F.col("body"))
    entries = F.try_variant_get(doc, "$", "map<string,variant>")
    valid = F.coalesce(
        F.schema_of_variant(doc).startswith("OBJECT")
        & one_value(F.col("body"))
        & F.forall(F.map_values(entries), lambda v: F.schema_of_variant(v) == "STRING"),
        F.lit(False),
    )
    checked = _fail_unless(
        snapshot.withColumn("_entries", entries),
        valid,
        F.format_string("progress snapshot %d is corrupt", F.col("file_id")),
    )
    return checked.select(F.explode("_entries").alias("key", "value")).select(
        "key", F.variant_get(F.col("value"), "$", "string").alias("value")
    )


def parse_entries(entries: DataFrame, timeframe: str) -> DataFrame:
    """Progress rows from (key, value) pairs.

    Keys with fewer than three ':'-separated parts are legacy bare tickers kept
    exactly as written. Otherwise the parts are source (lower-cased, default
    'massive'), class (default 'stocks') and ticker (upper-cased; may contain
    colons). Values that are not valid YYYY-MM-DD dates are dropped; keys that
    coincide keep the greatest day.
    """
    parts = F.split(F.col("key"), ":", 3)
    legacy = F.size(parts) < 3
    source = F.lower(strip_space(F.element_at(parts, 1)))
    asset_class = strip_space(F.element_at(parts, 2))
    day = F.when(F.col("value").rlike(_ISO_DAY), F.try_to_date(F.col("value"), "yyyy-MM-dd"))
    rows = entries.select(
        legacy.alias("legacy"),
        F.when(~legacy, F.when(source == "", F.lit(DEFAULT_SOURCE)).otherwise(source)).alias("source"),
        F.when(~legacy, F.when(asset_class == "", F.lit(DEFAULT_CLASS)).otherwise(asset_class)).alias("asset_class"),
        F.when(legacy, F.col("key")).otherwise(F.upper(strip_space(F.element_at(parts, 3)))).alias("ticker"),
        day.alias("last_day"),
    ).where(F.col("last_day").isNotNull())
    merged = rows.groupBy("legacy", "source", "asset_class", "ticker").agg(F.max("last_day").alias("last_day"))
    return merged.select("source", "asset_class", "ticker", F.lit(timeframe).alias("timeframe"), "legacy", "last_day")


def import_progress(files: DataFrame, timeframe: str) -> DataFrame:
    """Progress rows of the latest snapshot (older snapshots are ignored)."""
    return parse_entries(snapshot_entries(latest_snapshot(files)), timeframe)


def entries_for_targets(targets: DataFrame, progress: DataFrame) -> DataFrame:
    """Each target with its entry: the full entry of the same key, else the legacy entry of its ticker.

    Adds ``last_day`` and ``origin`` ('full', 'legacy' or null).
    """
    full = progress.where(~F.col("legacy")).select(*TARGET_KEY, F.col("last_day").alias("_full"))
    legacy = progress.where(F.col("legacy")).select("ticker", F.col("last_day").alias("_legacy"))
    joined = targets.join(full, TARGET_KEY, "left").join(legacy, "ticker", "left")
    return joined.select(
        *TARGET_KEY,
        F.coalesce("_full", "_legacy").alias("last_day"),
        F.when(F.col("_full").isNotNull(), F.lit("full")).when(F.col("_legacy").isNotNull(), F.lit("legacy")).alias("origin"),
    )


def seed_progress(targets: DataFrame, progress: DataFrame, as_of: date, backfill_years: int, timeframe: str) -> DataFrame:
    """Entries for targets with neither a full nor a legacy entry: the day before the backfill start."""
    seed_day = backfill_start(as_of, backfill_years) - timedelta(days=1)
    bare = entries_for_targets(targets, progress.where(F.col("timeframe") == timeframe)).where(F.col("origin").isNull())
    return bare.select(*TARGET_KEY, F.lit(timeframe).alias("timeframe"), F.lit(seed_day).alias("last_day"))


def pending_ranges(targets: DataFrame, progress: DataFrame, as_of: date, backfill_years: int, timeframe: str) -> DataFrame:
    """Each target's missing range, from the day after its last loaded day to yesterday.

    Targets without an entry backfill from the configured years back; targets
    already current are dropped.
    """
    start = backfill_start(as_of, backfill_years)
    yesterday = as_of - timedelta(days=1)
    known = entries_for_targets(targets, progress.where(F.col("timeframe") == timeframe))
    ranges = known.select(
        *TARGET_KEY,
        F.lit(timeframe).alias("timeframe"),
        F.coalesce(F.date_add("last_day", 1), F.lit(start)).alias("from_day"),
        F.lit(yesterday).alias("to_day"),
        F.col("last_day").isNull().alias("backfill"),
    )
    return ranges.where(F.col("from_day") <= F.col("to_day"))


def split_ranges(ranges: DataFrame, timeframe: str) -> DataFrame:
    """Cut each range into request windows of at most ``max_window_days`` days.

    Window k runs from from_day + k*max_days to the earlier of that + max_days - 1
    and to_day; from_ms and to_ms are its first day 00:00:00.000 and last day
    23:59:59.999 UTC. The windows tile the range with no gap or overlap.
    """
    size = Timeframe.parse(timeframe).max_window_days
    days = F.datediff("to_day", "from_day") + 1
    count = F.ceil(days / F.lit(size)).cast("int")
    chunks = ranges.where(F.col("from_day") <= F.col("to_day")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), count - 1))
    )
    window_from = F.date_add("from_day", F.col("chunk") * size)
    windows = chunks.withColumn("window_from", window_from).withColumn(
        "window_to", F.least(F.date_add("window_from", size - 1), F.col("to_day"))
    )
    return windows.withColumns(
        {
            "chunk": F.col("chunk").cast("int"),
            "from_ms": day_start_ms(F.col("window_from")),
            "to_ms": day_end_ms(F.col("window_to")),
        }
    )


def advance_progress(progress: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Move each successful job's target forward to its last_day, never back.

    Full entries and updates merge by (source, asset_class, ticker, timeframe)
    with ``max``; legacy entries stay as they are.
    """
    updates = outcomes.where(F.col("ok") & F.col("last_day").isNotNull()).select(
        *TARGET_KEY, "timeframe", "last_day"
    )
    full = progress.where(~F.col("legacy")).select(*TARGET_KEY, "timeframe", "last_day")
    merged = (
        full.unionByName(updates)
        .groupBy(*TARGET_KEY, "timeframe")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("legacy", F.lit(False))
    )
    return merged.select(*PROGRESS_COLUMNS).unionByName(progress.where(F.col("legacy")).select(*PROGRESS_COLUMNS))
