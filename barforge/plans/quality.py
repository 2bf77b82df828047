"""Jobs that look for faults in loaded bars and mend what can be mended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.timebuckets import utc_date
from barforge.operators import jobs, quality
from barforge.operators.bars import INSTRUMENT, distinct_bars, rollup_bars
from barforge.plans.exports import latest_day_bars
from barforge.plans.loading import STORED_BAR_COLUMNS, judged_attempts
from barforge.sinks.bar_store import upsert_bars
from barforge.sources.tables import read_table
from barforge.workspace import job_dir


def _gaps(bars: DataFrame, judged: DataFrame) -> DataFrame:
    held = bars.select(*quality.SERIES, utc_date(F.col("t")).alias("day")).distinct()
    return quality.load_gaps(held, jobs.job_outcomes(judged).where("ok"))


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument-days inside loaded ranges that silently lack bars."""
    judged = judged_attempts(spark, data_dir)
    return _gaps(latest_day_bars(judged), judged)


def fill_load_gaps(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fill gaps of the loaded hourly bars from the vendor's 1-minute bars; returns the bars added.

    The bar table with the added bars is ``out/bars``; gaps without minute bars
    are listed in ``out/open_gaps``. Progress is left alone.
    """
    out = out or job_dir(spark, "fill_load_gaps", data_dir)
    judged = judged_attempts(spark, data_dir)
    loaded = latest_day_bars(judged).select(*STORED_BAR_COLUMNS)
    _gaps(loaded, judged).where("timeframe = '1h'").write.mode("overwrite").parquet(f"{out}/gaps")
    gaps = spark.read.parquet(f"{out}/gaps")
    days = [*INSTRUMENT, "day"]
    minute = read_table(spark, data_dir, "minute_bars").withColumn("day", utc_date(F.col("t")))
    missing = distinct_bars(minute.join(gaps.select(*days), days, "left_semi"))
    rollup_bars(missing, "1h").select(*STORED_BAR_COLUMNS).write.mode("overwrite").parquet(f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    filled = added.select(*INSTRUMENT, utc_date(F.col("t")).alias("day"))
    gaps.join(filled, days, "left_anti").write.mode("overwrite").parquet(f"{out}/open_gaps")
    upsert_bars(spark, loaded.unionByName(added), f"{out}/bars")
    return added


def bar_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and newly loaded bars that contradict themselves."""
    stored = quality.contradictions(read_table(spark, data_dir, "stored_bars").select(*STORED_BAR_COLUMNS)).distinct()
    loaded = latest_day_bars(judged_attempts(spark, data_dir)).select(*STORED_BAR_COLUMNS)
    return stored.unionByName(quality.contradictions(loaded))


def restated_bars(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bars that the vendor later delivered with other values.

    The instruments concerned are written to ``out/reload``: their history
    should be loaded anew.
    """
    out = out or job_dir(spark, "restated_bars", data_dir)
    judged = judged_attempts(spark, data_dir)
    runs = jobs.job_outcomes(judged).where("ok").select(*jobs.JOB_KEY, "run_date")
    bars = jobs.assembled_bars(judged).drop("run_date").join(runs, jobs.JOB_KEY)
    quality.restated(bars).write.mode("overwrite").parquet(f"{out}/restated")
    found = spark.read.parquet(f"{out}/restated")
    found.select(*INSTRUMENT, "timeframe").distinct().write.mode("overwrite").parquet(f"{out}/reload")
    return found
