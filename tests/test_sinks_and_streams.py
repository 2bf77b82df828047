"""Write/read-back checks for the sinks and restart checks for the streams (rows made up for the tests)."""

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from barforge.operators import bars as bar_ops
from barforge.operators import jobs
from barforge.schemas import BAR_RESPONSES, TICKS
from barforge.sinks import files
from barforge.streaming import heartbeat
from barforge.streaming import responses as rs
from barforge.streaming import ticks as ts

DAY = 86_400_000
T0 = 1704067200000  # 2024-01-01 00:00 UTC

_BAR = "source string, asset_class string, ticker string, timeframe string, t long, o double, h double, l double, c double, v long, vw double, n long"


def _bars(spark, rows):
    return spark.createDataFrame(rows, _BAR)


def _row(ticker, t, price, cls="stocks"):
    return ("massive", cls, ticker, "1h", t, price, price, price, price, 10, None, None)


def test_csv_and_json_files_round_trip(spark, out_dir):
    rows = [("massive", "crypto", "X:ABCUSD", "1min", T0 + 60_000, 100.0, 101.5, 0.00001, 100.25, 7, None, None),
            ("massive", "crypto", "X:ABCUSD", "1min", T0, 99.0, 99.0, 99.0, 99.0, 1, 99.0, 3)]
    df = _bars(spark, rows).withColumn("day", F.lit(date(2024, 1, 1)))
    keys = ["source", "asset_class", "ticker", "day"]
    key_schema = [f for f in spark.createDataFrame([], "source string, asset_class string, ticker string, day date").schema.fields]
    files.write_csv_files(df, f"{out_dir}/csv", keys)
    back = files.read_csv_files(spark, f"{out_dir}/csv", key_schema).orderBy("t").collect()
    assert [(r.ticker, r.t, r.o, r.l, r.vw, r.n) for r in back] == [
        ("X:ABCUSD", str(T0), "99", "99", "99", "3"), ("X:ABCUSD", str(T0 + 60_000), "100", "0.00001", "0", "0")]
    lines = []
    for root, _, names in os.walk(f"{out_dir}/csv"):
        lines += [open(os.path.join(root, n)).read() for n in names if n.endswith(".csv")]
    assert len(lines) == 1 and lines[0].splitlines()[0] == "t,o,h,l,c,v,vw,n"
    files.write_json_arrays(df, f"{out_dir}/json", keys)
    bar_schema = spark.createDataFrame([], "t long, o double, h double, l double, c double, v long, vw double, n long").schema
    back = files.read_json_arrays(spark, f"{out_dir}/json", bar_schema, key_schema).orderBy("t").collect()
    assert [(r.t, r.vw, r.n) for r in back] == [(T0, 99.0, 3), (T0 + 60_000, None, None)]
    texts = []
    for root, _, names in os.walk(f"{out_dir}/json"):
        texts += [open(os.path.join(root, n)).read() for n in names if n.endswith(".txt")]
    assert len(texts) == 1 and texts[0].startswith("[{") and '"vw"' in texts[0]


def _responses(day_offsets, ticker="AAA"):
    rows = []
    rid = 0
    for k, (run_day, from_day, to_day, status, n_bars) in enumerate(day_offsets):
        rid += 1
        start = int(datetime(from_day.year, from_day.month, from_day.day, tzinfo=timezone.utc).timestamp() * 1000)
        bars = ",".join(f'{{"t":{start + 3_600_000 * i},"o":{run_day.day},"h":1,"l":1,"c":1,"v":1}}' for i in range(n_bars))
        body = '{"status":"OK","results":[' + bars + "]}" if status == 200 else "{}"
        rows.append((rid + 100 * k, run_day, "massive", "stocks", ticker, "1h", from_day, to_day, 0, 0, 0, 1, "k1",
                     datetime(run_day.year, run_day.month, run_day.day, 4, tzinfo=timezone.utc) + timedelta(minutes=k),
                     status, body, None))
    return rows


EMPTY_PROGRESS = "source string, asset_class string, ticker string, timeframe string, legacy boolean, last_day date"


def test_job_that_fails_later_leaves_no_bar(spark, out_dir):
    """Its first answer also holds a bar far outside its range, which must go as well."""
    first, later = _responses([(date(2024, 1, 3), date(2024, 1, 2), date(2024, 1, 2), 200, 2), (date(2024, 1, 4), date(2024, 1, 2), date(2024, 1, 2), 500, 0)])
    far = T0 - 40 * DAY
    first = (*first[:15], first[15].replace('"results":[', f'"results":[{{"t":{far},"o":1,"h":1,"l":1,"c":1,"v":1}},'), None)
    other = _responses([(date(2024, 1, 3), date(2024, 1, 2), date(2024, 1, 2), 200, 1)], ticker="BBB")
    landing, progress = f"{out_dir}/landing", spark.createDataFrame([], EMPTY_PROGRESS)
    left = []
    for rows in ([first, *other], [later]):
        spark.createDataFrame(rows, BAR_RESPONSES).coalesce(1).write.mode("append").parquet(landing)
        ingest = rs.run_response_stream(spark, landing, f"{out_dir}/stream", progress)
        left.append(sorted((r.ticker, r.t) for r in rs.final_bars(ingest).collect()))
    assert left == [[("AAA", far), ("AAA", T0 + DAY), ("AAA", T0 + DAY + 3_600_000), ("BBB", T0 + DAY)], [("BBB", T0 + DAY)]]
    assert {r.ticker: r.ok for r in ingest.latest_outcomes().collect()} == {"AAA": False, "BBB": True}


def test_response_batch_reads_only_its_buckets(spark, out_dir):
    rows = [r for i in range(30) for r in _responses([(date(2024, 1, 3), date(2024, 1, 2), date(2024, 1, 2), 200, 1)], ticker=f"T{i}")]
    spark.createDataFrame(rows, BAR_RESPONSES).coalesce(1).write.parquet(f"{out_dir}/landing")
    ingest = rs.run_response_stream(spark, f"{out_dir}/landing", f"{out_dir}/stream", spark.createDataFrame([], EMPTY_PROGRESS))
    landed = spark.read.parquet(ingest.landed)
    one = landed.where("ticker = 'T7'").select(*jobs.JOB_KEY, "bucket")
    read = rs.rows_of(spark, ingest.landed, one)
    assert [r.ticker for r in read.collect()] == ["T7"]
    scan = next(line for line in read._jdf.queryExecution().executedPlan().toString().split("\n") if "PartitionFilters: [" in line)
    assert "bucket" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_heartbeat_counts_each_job_once_across_restarts(spark, out_dir):
    """One job fails and then succeeds, another is landed twice; each run reads only what has landed since."""
    days = (date(2024, 1, 2), date(2024, 1, 2))
    failed, ok = _responses([(date(2024, 1, 3), *days, 500, 0), (date(2024, 1, 3), *days, 200, 3)])
    other = _responses([(date(2024, 1, 3), *days, 500, 0)], ticker="BBB")
    seen = []
    for rows in ([failed, *other], [ok, *other]):
        spark.createDataFrame(rows, BAR_RESPONSES).coalesce(1).write.mode("append").parquet(f"{out_dir}/landing")
        heartbeat.run_heartbeat_stream(spark, f"{out_dir}/landing", f"{out_dir}/beat")
        seen.append([tuple(r)[2:] for r in heartbeat.run_metrics(spark, f"{out_dir}/beat").collect()])
    assert seen == [[(2, 0, 2, 0)], [(2, 1, 1, 3)]]


def test_tick_stream_resumes_and_equals_batch(spark, out_dir):
    def tick(seq, ms, landed_after_ms, size=1):
        received = datetime.fromtimestamp((ms + landed_after_ms) / 1000, tz=timezone.utc)
        return (seq, "AAA", ms, 10.0 + seq, size, received)

    part1 = [tick(1, T0 + 1_000, 500), tick(2, T0 + 61_000, 500), tick(2, T0 + 61_000, 900_000), tick(3, T0 + 5_000, 700_000)]
    part2 = [tick(4, T0 + 121_000, 100), tick(5, T0 + 1_800_000, 100), tick(6, T0 + 62_000, 2_000_000)]
    part3 = [tick(7, T0 + 1_801_000, 900_000), tick(7, T0 + 1_801_000, 950_000), tick(3, T0 + 5_000, 800_000)]
    _compare_tick_stream(spark, out_dir, [part1, part2, part3], per_batch=None)


def test_tick_stream_reads_files_of_one_hour_in_any_order(spark, out_dir):
    def file(ticker):
        landed = [datetime.fromtimestamp((T0 + m * 60_000 + 900) / 1000, tz=timezone.utc) for m in range(60)]
        return [(m, ticker, T0 + m * 60_000, 5.0 + m, 1, landed[m]) for m in range(60)]

    _compare_tick_stream(spark, out_dir, [file("AAA") , file("BBB"), file("CCC"), file("DDD")], per_batch=1)


def test_tick_batch_reads_only_its_hours(spark, out_dir):
    """A month of trades, then one more: the second batch opens the folder of one day only."""
    def tick(seq, ms):
        return (seq, "AAA", ms, 10.0, 1, datetime.fromtimestamp(ms / 1000 + 1, tz=timezone.utc))

    month = [tick(i, T0 + i * 3_600_000) for i in range(24 * 30)]
    _compare_tick_stream(spark, out_dir, [month, [tick(9999, T0 + 5 * DAY + 60_000)]], per_batch=None)
    read = ts.stored_trades(spark, f"{out_dir}/tick_stream", ["2024-01-06"], [T0 + 5 * DAY])
    assert sorted(r.seq for r in read.collect()) == [120, 9999]
    assert all("day=2024-01-06" in file for file in read.inputFiles())


def test_bars_and_late_trades_share_one_shuffle(spark):
    landed = datetime.fromtimestamp(T0 / 1000 + 300, tz=timezone.utc)
    ticks = spark.createDataFrame([(i, "AAA", T0 + i * 60_000 - 3_600_000, 10.0, 1, landed) for i in range(60)], TICKS)
    both = ts.bars_and_late_trades(ticks)
    assert sorted(r.late for r in both.collect()) == [False] * 5 + [True] * 55
    plan = both._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("ReusedExchange") == 1


def _compare_tick_stream(spark, out_dir, parts, per_batch):
    """Land the parts in two runs with a stop in between; compare with the batch operators."""
    landing, out = f"{out_dir}/ticks", f"{out_dir}/tick_stream"
    for run in (parts[:1], parts[1:]):
        for part in run:
            spark.createDataFrame(part, TICKS).coalesce(1).write.mode("append").parquet(landing)
        ts.run_tick_stream(spark, landing, out, max_files_per_trigger=per_batch)
    everything = spark.createDataFrame(sum(parts, []), TICKS)
    want = bar_ops.bars_from_trades(bar_ops.trades(bar_ops.on_time_ticks(everything)), "1min")
    columns = ["ticker", "t", "o", "h", "l", "c", "v", "n"]
    assert sorted(ts.live_bars(spark, out).select(columns).collect()) == sorted(want.select(columns).collect())
    late = bar_ops.late_trades(everything)
    assert sorted(ts.live_late_trades(spark, out).select(late.columns).collect()) == sorted(late.collect())
