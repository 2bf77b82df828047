"""Edge cases on small rows built here (tickers, keys and bodies are made up for the tests)."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from barforge.functions.numbers import plain_decimal
from barforge.functions.timebuckets import bucket_start
from barforge.operators import bars as bar_ops
from barforge.operators import jobs, progress, reports, universe
from barforge.schemas import ASSET_CONFIGS, BAR_RESPONSES, PROGRESS_FILES, SOURCE_PAGES, TICKER_DETAILS
from barforge.sources import pages, responses


def _response(response_id, status, body, chunk=0, attempt=1, fetched=None, ticker="AAA", from_day=date(2024, 1, 2),
              to_day=date(2024, 1, 2), run_date=date(2024, 1, 3), key="k1"):
    fetched = fetched or datetime(2024, 1, 3, 4, 0, attempt, tzinfo=timezone.utc)
    return (response_id, run_date, "massive", "stocks", ticker, "1h", from_day, to_day, chunk, 0, 0, attempt, key,
            fetched, status, body, None)


def _ok(results, extra=""):
    return '{"ticker":"AAA","status":"OK","results":[' + ",".join(results) + "]" + extra + "}"


def test_classify_dispositions(spark):
    rows = [
        _response(1, 200, _ok(['{"t":1,"o":1,"h":2,"l":0.5,"c":1.5,"v":10}'])),
        _response(2, 200, '{"status":"DELAYED","results":[]}'),
        _response(3, 200, '{"status":"ERROR"}'),
        _response(4, 429, '{"status":"ERROR"}'),
        _response(5, 500, "<html>oops</html>"),
        _response(6, 200, '{"status":"OK","results":[{"t":1'),
        _response(7, 200, _ok([], ',"next_url":"https://next.invalid/page2"')),
        _response(8, None, None),
        _response(9, 200, _ok(['{"t":1,"v":"abc"}'])),
        _response(10, 200, _ok(['{"t":1.5,"v":1}'])),
        _response(11, 200, '{"status":"OK"} trailing'),
        _response(12, 200, _ok(['{"t":1,"o":"NaN"}'])),
    ]
    got = {r.response_id: r.disposition for r in responses.classify(spark.createDataFrame(rows, BAR_RESPONSES)).collect()}
    assert got == {1: "keep", 2: "skip", 3: "fatal", 4: "retryable", 5: "fatal", 6: "retryable", 7: "fatal",
                   8: "retryable", 9: "retryable", 10: "retryable", 11: "retryable", 12: "retryable"}


def test_coerce_counts_examples(spark):
    body = _ok(['{"t":1,"v":1.5e3,"n":"12.9"}', '{"t":2,"v":-3.7}', '{"t":3,"v":"abc","n":true}', '{"t":4,"v":null,"n":9.3e18}'])
    cells = responses.count_cells(spark.createDataFrame([_response(1, 200, body)], BAR_RESPONSES))
    got = {(r.pos, r.field): (r.raw_kind, r.value, r.ok) for r in cells.collect()}
    assert got[(0, "v")] == ("number", 1500, True)
    assert got[(0, "n")] == ("string", 12, True)
    assert got[(1, "v")] == ("number", -3, True)
    assert got[(1, "n")] == ("absent", 0, True)
    assert got[(2, "v")] == ("string", None, False)
    assert got[(2, "n")] == ("other", None, False)
    assert got[(3, "v")] == ("null", 0, True)
    assert got[(3, "n")] == ("number", None, False)


def test_decode_absent_values(spark):
    body = _ok(['{"t":5,"v":7,"vw":0,"n":0}', '{"o":2.5,"v":"3"}'])
    ranked = jobs.rank_attempts(responses.classify(spark.createDataFrame([_response(1, 200, body)], BAR_RESPONSES)))
    bars = jobs.decoded_bars(ranked.where("final")).orderBy("pos").collect()
    assert [(b.t, b.o, b.v, b.vw, b.n) for b in bars] == [(5, 0.0, 7, None, None), (0, 2.5, 3, None, None)]


def test_final_attempt_and_job_outcomes(spark):
    bar = '{"t":1704164400000,"o":1,"h":1,"l":1,"c":1,"v":1}'
    rows = [
        # Job A: a 429 retried and then kept.
        _response(1, 429, "{}", attempt=1),
        _response(2, 200, _ok([bar]), attempt=2),
        _response(2, 200, _ok([bar]), attempt=2),  # landed twice
        # Job B: kept but empty (no data).
        _response(3, 200, _ok([]), ticker="BBB"),
        # Job C: the last attempt failed.
        _response(4, 200, _ok([bar]), attempt=1, ticker="CCC"),
        _response(5, 500, "x", attempt=2, ticker="CCC"),
    ]
    ranked = jobs.rank_attempts(responses.classify(spark.createDataFrame(rows, BAR_RESPONSES)))
    judged = jobs.judge_windows(ranked.where("final"))
    got = {r.ticker: (r.ok, r.bars, r.reason, r.key_id, r.last_day) for r in jobs.job_outcomes(judged).collect()}
    assert got["AAA"] == (True, 1, None, "k1", date(2024, 1, 2))
    assert got["BBB"] == (False, 0, "no data", None, None)
    assert got["CCC"][0] is False and got["CCC"][2].startswith("window 0")


def test_missing_window_fails_job_and_skip_limits_progress(spark):
    bar = '{"t":1704164400000,"o":1,"h":1,"l":1,"c":1,"v":1}'
    long_range = dict(from_day=date(2020, 1, 1), to_day=date(2022, 12, 31))  # 1096 days: two 730-day windows
    rows = [
        _response(1, 200, _ok([bar]), chunk=0, ticker="AAA", **long_range),
        _response(2, 200, _ok([bar]), chunk=0, ticker="BBB", **long_range),
        _response(3, 200, '{"status":"DELAYED"}', chunk=1, ticker="BBB", **long_range),
    ]
    ranked = jobs.rank_attempts(responses.classify(spark.createDataFrame(rows, BAR_RESPONSES)))
    judged = jobs.judge_windows(ranked.where("final"))
    got = {r.ticker: r for r in jobs.job_outcomes(judged).collect()}
    assert got["AAA"].ok is False and "window 1" in got["AAA"].reason
    assert got["BBB"].ok is True and got["BBB"].last_day == date(2021, 12, 30)


def test_failure_digest_counts(spark):
    def digest(n):
        rows = [("failed", "stocks", f"T{i:02d}", "2024-01-01..2024-01-01", "boom") for i in range(n)]
        df = spark.createDataFrame(rows, "kind string, asset_class string, ticker string, date_range string, reason string")
        return reports.failure_digest(df).collect()[0]

    assert digest(0).digest == "" and digest(0).failures == 0
    six = digest(6)
    assert six.shown == 6 and six.more == 0 and six.digest.count("; ") == 5
    seven = digest(7)
    assert (seven.shown, seven.more) == (5, 2) and seven.digest.endswith("T04: boom (+2 more)")


def test_plain_decimals(spark):
    df = spark.createDataFrame([(100.0,), (0.00001,), (69.27,), (1e7,), (-2.5e-7,), (None,)], "x double")
    assert [r.s for r in df.select(plain_decimal(F.col("x")).alias("s")).collect()] == [
        "100", "0.00001", "69.27", "10000000", "-0.00000025", None]


def test_calendar_buckets(spark):
    # 2024-01-03 (Wednesday) 12:34:56.789 UTC and 1969-12-31 23:59:59 UTC.
    df = spark.createDataFrame([(1704285296789,), (-1000,)], "ms long")
    rows = df.select(*[bucket_start(F.col("ms"), tf).alias(tf) for tf in ["1min", "1h", "1d", "1wk", "1mo"]]).collect()
    assert tuple(rows[0]) == (1704285240000, 1704283200000, 1704240000000, 1704067200000, 1704067200000)
    assert tuple(rows[1]) == (-60000, -3600000, -86400000, -259200000, -2678400000)


def test_normalize_symbols_padding_and_repeats(spark):
    cfg = spark.createDataFrame([(0, "stocks", True, None, [" aapl ", "AAPL", "", "msft", " brk.b\t", "   "], False),
                                 (1, "crypto", True, None, None, False)], ASSET_CONFIGS)
    got = sorted((r.symbol, r.position) for r in universe.normalize_symbols(cfg).collect())
    assert got == [("AAPL", 0), ("BRK.B", 4), ("MSFT", 3)]


def _page(page_id, kind, group, body, status=200, etf=None, market=None, url="u"):
    return (page_id, kind, group, market, etf, 0, status, datetime(2024, 1, 1, tzinfo=timezone.utc), url, body)


def test_wiki_patterns(spark):
    wiki = '{"parse":{"wikitext":{"*":"| BRK.B || x\\n* {{NYSE link|BRK.B}}\\n| AB1 || y"}}}'
    rows = [_page(1, "wiki", "dji", wiki), _page(2, "wiki", "nasdaq100", wiki)]
    symbols, _ = pages.wiki_constituents(spark.createDataFrame(rows, SOURCE_PAGES))
    got = sorted((r.group_name, r.symbol) for r in symbols.collect())
    assert got == [("dji", "BRK.B"), ("nasdaq100", "AB1")]


def test_constituent_csv_quotes_and_malformed(spark):
    body = ' symbol ,Name,Where\nAAA,"Alpha, Inc.",X\n bbb ,B,"Y ""Q"""\nCCC,C\nDD"D,D,Z\n\n'
    rows = [_page(1, "constituent_csv", "sp500", body), _page(2, "constituent_csv", "sp500", "Ticker\nZZZ\n"),
            _page(3, "constituent_csv", "sp500", "x", status=404)]
    symbols, status = pages.constituent_csv(spark.createDataFrame(rows, SOURCE_PAGES))
    assert sorted(r.symbol for r in symbols.collect()) == ["AAA", "BBB"]
    assert {r.page_id: r.ok for r in status.collect()} == {1: True, 2: False, 3: False}


def test_universe_validation_removes_invalid_explicit_symbols(spark):
    csv = "Symbol\nAAA\nBBB\n"
    page_rows = [_page(1, "constituent_csv", "sp500", csv)]
    cfg = spark.createDataFrame([(0, "stocks", True, ["sp500"], ["BBB", "CCC"], True)], ASSET_CONFIGS)
    details = spark.createDataFrame([
        (1, "CCC", 200, '{"status":"OK","results":{"ticker":"CCC","active":true}}', datetime(2024, 1, 1, tzinfo=timezone.utc)),
        (2, "BBB", 200, '{"status":"OK","results":{"ticker":"BBB","active":false}}', datetime(2024, 1, 1, tzinfo=timezone.utc)),
    ], TICKER_DETAILS)
    targets, invalid = universe.resolve_targets(cfg, spark.createDataFrame(page_rows, SOURCE_PAGES), details, "massive")
    assert sorted(r.ticker for r in targets.collect()) == ["AAA", "CCC"]
    assert [r.ticker for r in invalid.collect()] == ["BBB"]


def test_unknown_group_fails(spark):
    cfg = spark.createDataFrame([(0, "stocks", True, ["ftse250"], ["AAA"], False)], ASSET_CONFIGS)
    no_pages = spark.createDataFrame([], SOURCE_PAGES)
    no_details = spark.createDataFrame([], TICKER_DETAILS)
    targets, _ = universe.resolve_targets(cfg, no_pages, no_details, "massive")
    with pytest.raises(Exception, match="unknown group"):
        targets.collect()


def _files(spark, *bodies):
    rows = [(i + 1, datetime(2024, 1, 1 + i, tzinfo=timezone.utc), "p", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PROGRESS_FILES)


def test_progress_import_keys_and_corruption(spark):
    good = '{"massive:stocks:aapl":"2024-01-20"," Massive :: msft ":"2024-01-10","X:BTCUSD":"2024-01-05","massive:stocks:BAD":"2024-02-30"}'
    rows = progress.import_progress(_files(spark, '{"truncated', good), "1h").collect()
    got = sorted((r.legacy, r.source, r.asset_class, r.ticker, r.last_day) for r in rows)
    assert got == [(False, "massive", "stocks", "AAPL", date(2024, 1, 20)),
                   (False, "massive", "stocks", "MSFT", date(2024, 1, 10)),
                   (True, None, None, "X:BTCUSD", date(2024, 1, 5))]
    with pytest.raises(Exception, match="corrupt"):
        progress.import_progress(_files(spark, good, '{"a": 1}'), "1h").collect()


def test_pending_ranges_boundaries(spark):
    targets = spark.createDataFrame([("massive", "stocks", t) for t in ["A", "B", "C", "D"]], "source string, asset_class string, ticker string")
    entries = spark.createDataFrame(
        [("massive", "stocks", t, "1h", False, d) for t, d in [("A", date(2024, 1, 20)), ("B", date(2024, 1, 29)), ("C", date(2024, 1, 30))]],
        "source string, asset_class string, ticker string, timeframe string, legacy boolean, last_day date")
    got = {r.ticker: (r.from_day, r.to_day, r.backfill) for r in progress.pending_ranges(targets, entries, date(2024, 1, 31), 2, "1h").collect()}
    assert got == {"A": (date(2024, 1, 21), date(2024, 1, 30), False), "B": (date(2024, 1, 30), date(2024, 1, 30), False),
                   "D": (date(2022, 1, 31), date(2024, 1, 30), True)}
    assert progress.backfill_start(date(2024, 2, 29), 2) == date(2022, 3, 1)
    assert progress.backfill_start(date(2024, 2, 29), 0) == date(2022, 3, 1)


def test_split_ranges_example(spark):
    ranges = spark.createDataFrame([("massive", "stocks", "A", "1min", date(2024, 1, 1), date(2024, 3, 15))],
                                   "source string, asset_class string, ticker string, timeframe string, from_day date, to_day date")
    got = [(r.chunk, r.window_from, r.window_to) for r in progress.split_ranges(ranges, "1min").orderBy("chunk").collect()]
    assert got == [(0, date(2024, 1, 1), date(2024, 2, 3)), (1, date(2024, 2, 4), date(2024, 3, 8)),
                   (2, date(2024, 3, 9), date(2024, 3, 15))]


def test_advance_progress_never_moves_back(spark):
    current = spark.createDataFrame(
        [("massive", "stocks", "A", "1h", False, date(2024, 1, 20)), (None, None, "A", "1h", True, date(2024, 1, 1))],
        "source string, asset_class string, ticker string, timeframe string, legacy boolean, last_day date")
    outcomes = spark.createDataFrame(
        [("massive", "stocks", "A", "1h", True, date(2024, 1, 10)), ("massive", "stocks", "B", "1h", True, date(2024, 1, 5)),
         ("massive", "stocks", "C", "1h", False, None)],
        "source string, asset_class string, ticker string, timeframe string, ok boolean, last_day date")
    got = sorted((r.legacy, r.ticker, r.last_day) for r in progress.advance_progress(current, outcomes).collect())
    assert got == [(False, "A", date(2024, 1, 20)), (False, "B", date(2024, 1, 5)), (True, "A", date(2024, 1, 1))]


def test_counts_stay_within_64_bits_and_plain_text(spark):
    from pyspark.sql import functions as F

    from barforge.sources.responses import count_text

    given = ["9223372036854775808", "-9223372036854775808", "12\n", " 12", "1.9", "1e3", "word"]
    rows = spark.createDataFrame([(g,) for g in given], "v string").select(count_text(F.col("v")).alias("n")).collect()
    assert [r["n"] for r in rows] == [None, -(2**63), None, None, 1, 1000, None]


def test_a_body_must_be_a_single_object(spark):
    from pyspark.sql import functions as F

    from barforge.sources.responses import one_object

    given = {'{"status":"OK"}{"x":1}': False, '{"a":1},{"b":2}': False, '{"results":[{"t":1},{"t":2}]}\n': True, "[{}]": False}
    rows = spark.createDataFrame([(g,) for g in given], "b string").select("b", one_object(F.col("b")).alias("one")).collect()
    assert {r["b"]: r["one"] for r in rows} == given


def test_a_run_without_jobs_has_a_total(spark):
    from barforge.operators.reports import run_summary

    none = spark.createDataFrame([], "asset_class string, ticker string, key_id string, ok boolean, bars long")
    assert [(r["level"], r["bars"], r["ok_jobs"], r["failed_jobs"]) for r in run_summary(none).collect()] == [("total", 0, 0, 0)]


def test_progress_of_another_timeframe_does_not_count(spark):
    from datetime import date

    from barforge.operators.progress import pending_ranges

    targets = spark.createDataFrame([("massive", "stocks", "AAA")], "source string, asset_class string, ticker string")
    saved = [("massive", "stocks", "AAA", t, False, date(2025, 1, d)) for t, d in (("1h", 5), ("5min", 8))]
    progress = spark.createDataFrame(saved, "source string, asset_class string, ticker string, timeframe string, legacy boolean, last_day date")
    ranges = pending_ranges(targets, progress, date(2025, 1, 10), 2, "1h").collect()
    assert [(r["from_day"], r["to_day"]) for r in ranges] == [(date(2025, 1, 6), date(2025, 1, 9))]


def test_tasks_that_roll_bars_up_stay_small(spark, monkeypatch):
    """4,000 bars of 400 instrument-days at 100 a task: no task gets many more, none gets part of a day."""
    monkeypatch.setattr("barforge.operators.bars.ROWS_PER_TASK", 100)
    bars = spark.range(4000).selectExpr("'s' source", "'c' asset_class", "concat('T', id % 400) ticker", "id day")
    bars = bar_ops.gathered(bars.withColumn("day", F.lit(1)), [*bar_ops.INSTRUMENT, "day"])
    tasks = bars.groupBy(F.spark_partition_id().alias("task"), "ticker").count().collect()
    sizes = {}
    for row in tasks:
        sizes[row["task"]] = sizes.get(row["task"], 0) + row["count"]
    assert len(tasks) == 400 and len(sizes) > 30 and max(sizes.values()) < 400
