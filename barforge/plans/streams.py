"""Streaming jobs over landed responses and the trade feed (run until the available input is consumed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import progress as prog
from barforge.plans.defaults import TIMEFRAME
from barforge.schemas import PROGRESS
from barforge.sources.tables import read_table, table_path
from barforge.streaming import heartbeat
from barforge.streaming import responses as rs
from barforge.streaming import ticks as ts
from barforge.workspace import job_dir


def ingest(spark: SparkSession, data_dir: str, name: str, timeframe: str = TIMEFRAME) -> rs.ResponseIngest:
    out = job_dir(spark, name, data_dir)
    start = prog.import_progress(read_table(spark, data_dir, "progress_files"), timeframe)
    return rs.run_response_stream(spark, table_path(data_dir, "bar_responses"), out, start)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar table kept current by the response stream: each instrument-day from its latest successful job."""
    return rs.final_bars(ingest(spark, data_dir, "stream_ingest"))


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-loaded-day high-water marks kept by the response stream."""
    return ingest(spark, data_dir, "stream_progress").latest_progress().select(*PROGRESS.fieldNames())


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeat of the load: cumulative job and bar counts per run date and 15-minute interval."""
    out = job_dir(spark, "stream_run_metrics", data_dir)
    heartbeat.run_heartbeat_stream(spark, table_path(data_dir, "bar_responses"), out)
    return heartbeat.run_metrics(spark, out)


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 1-minute bars from the trade stream; trades more than ten minutes late are set aside."""
    out = job_dir(spark, "stream_tick_bars", data_dir)
    ts.run_tick_stream(spark, table_path(data_dir, "ticks"), out)
    return ts.live_bars(spark, out).select("ticker", "timeframe", "t", "o", "h", "l", "c", "v", "vw", "n")
