"""Whole-cycle checks on the landed test tables: reruns change nothing, streams equal batch."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from barforge.plans import loading, streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_stream_progress_equals_batch_advance(spark, sf01):
    streamed = _rows(streams.stream_progress(spark, sf01))
    batch = _rows(loading.advance_progress(spark, sf01))
    assert streamed == batch


def test_minute_bar_load_reads_only_pending_ranges(spark, sf01, out_dir):
    loaded = loading.daily_load_minute_bars(spark, sf01, out=out_dir)
    ranges = spark.read.parquet(f"{out_dir}/ranges")
    outside = loaded.join(ranges, ["source", "asset_class", "ticker"], "left").where(
        F.col("lo").isNull() | (F.col("t") < F.col("lo")) | (F.col("t") > F.col("hi"))
    )
    assert outside.count() == 0
    before = _rows(loaded)
    again = loading.daily_load_minute_bars(spark, sf01, out=out_dir)
    assert before == _rows(again)


def test_next_day_continues_from_saved_progress(spark, sf01, out_dir):
    day = date(2025, 12, 30)
    loading.daily_load_minute_bars(spark, sf01, as_of=day, out=out_dir).count()
    saved = f"{out_dir}/progress/1min/2025-12-30"
    loaded = {(r.asset_class, r.ticker): r.last_day for r in spark.read.parquet(saved).where("not legacy").collect()}
    loading.daily_load_minute_bars(spark, sf01, as_of=date(2025, 12, 31), out=out_dir).count()
    starts = {(r.asset_class, r.ticker): r.from_day for r in spark.read.parquet(f"{out_dir}/ranges").collect()}
    known = starts.keys() & loaded.keys()
    assert known and all(starts[k] == loaded[k] + timedelta(days=1) for k in known)
    # Another timeframe has progress of its own.
    assert loading.saved_progress(spark, out_dir, date(2025, 12, 31), "1h") is None


def test_config_edit_backfills_only_new_instruments(spark, sf01, out_dir):
    rows = loading.load_after_config_edit(spark, sf01, out=out_dir).collect()
    first = {(r.asset_class, r.ticker): r for r in rows if r.as_of == date(2025, 12, 16)}
    second = {(r.asset_class, r.ticker): r for r in rows if r.as_of == date(2025, 12, 31)}
    assert first and second and len(first) + len(second) == len(rows)
    for key, row in second.items():
        done = first[key].last_day if key in first else None
        assert row.from_day == (done + timedelta(days=1) if done else date(2023, 12, 31))
    assert _rows(loading.load_after_config_edit(spark, sf01, out=out_dir)) == sorted(
        (tuple(r) for r in rows), key=lambda row: tuple((v is None, str(v)) for v in row))
