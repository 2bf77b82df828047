"""Scheduling and sending of requests, constituent fallbacks and packet files, on rows made up for the tests."""

import json
import os
import re
from collections import defaultdict
from datetime import date, datetime, timezone

import pytest

from barforge.operators import progress, schedule, universe
from barforge.schemas import ASSET_CONFIGS, BAR_RESPONSES, PROGRESS_FILES, SOURCE_PAGES, WINDOWS
from barforge.sources import fetch, pages

KEYS = ("key1", "key2", "key3")
DAY = date(2024, 1, 2)


def _windows(spark, sizes):
    rows = [("massive", "stocks", ticker, "1h", DAY, DAY, chunk, 0, 1) for ticker, n in sizes.items() for chunk in range(n)]
    return spark.createDataFrame(rows, WINDOWS)


def test_requests_are_spread_evenly(spark):
    rows = schedule.schedule_requests(_windows(spark, {"A": 5, "B": 4, "C": 4, "D": 3, "E": 1, "F": 1, "G": 1}), KEYS).collect()
    by_key, by_job = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.chunk):
        by_key[r.key_id].append(r.slot)
        by_job[r.ticker].append((r.key_id, r.slot))
        assert r.start_s == 12 * r.slot
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_key.values())
    assert all(slots == [(slots[0][0], slots[0][1] + i) for i in range(len(slots))] for slots in by_job.values())
    counts = [len(by_key[k]) for k in KEYS]
    assert sum(counts) == 19 and max(counts) - min(counts) <= 5


def test_no_task_orders_all_jobs(spark):
    plan = schedule.schedule_requests(_windows(spark, {"A": 2, "B": 1}), KEYS)._jdf.queryExecution().optimizedPlan().toString()
    unpartitioned = re.findall(r"windowspecdefinition\(\S+ (?:ASC|DESC).*", plan)
    assert unpartitioned and not any("ticker" in window for window in unpartitioned)


def test_every_attempt_is_landed(spark, out_dir):
    def transport(url, key_id, seen=defaultdict(int)):
        ticker = url.split("/ticker/")[1].split("/")[0]
        seen[ticker] += 1
        if ticker == "DOWN":
            return None, None, "refused"
        return (429, "", None) if ticker == "BUSY" and seen[ticker] == 1 else (200, '{"status":"OK"}', None)

    landed = fetch.fetch_windows(_windows(spark, {"GOOD": 1, "BUSY": 1, "DOWN": 1}), DAY, KEYS, f"{out_dir}/landed", transport)
    rows = sorted(landed.collect(), key=lambda r: r.attempt)
    got = {t: [r.http_status for r in rows if r.ticker == t] for t in ("GOOD", "BUSY", "DOWN")}
    assert got == {"GOOD": [200], "BUSY": [429, 200], "DOWN": [None] * 3}
    assert {r.key_id for r in rows} == set(KEYS)


def test_finished_requests_are_not_sent_again(spark, out_dir):
    """The task of one key fails before its third request; the load then starts again."""
    log, broken = f"{out_dir}/sent", f"{out_dir}/broken"

    def transport(url, key_id):
        with open(log, "a+") as sent:
            sent.seek(0)
            if len(sent.readlines()) == 2 and not os.path.exists(broken):
                open(broken, "w").close()
                raise ConnectionError("made up for the test")
            sent.write(url + "\n")
        return 200, '{"status":"OK"}', None

    windows = _windows(spark, {"AAA": 3, "BBB": 2})
    with pytest.raises(Exception, match="made up for the test"):
        fetch.fetch_windows(windows, DAY, ("key1",), f"{out_dir}/landed", transport)
    assert spark.read.schema(BAR_RESPONSES).parquet(f"{out_dir}/landed").count() == 2
    for _ in range(2):
        landed = fetch.fetch_windows(windows, DAY, ("key1",), f"{out_dir}/landed", transport)
        assert landed.count() == len(open(log).readlines()) == 5
    assert landed.select("ticker", "chunk").distinct().count() == 5 and landed.schema == BAR_RESPONSES


def _page(page_id, kind, body, status=200, group=None, etf=None, market=None, url="u"):
    return (page_id, kind, group, market, etf, 0, status, datetime(2024, 1, 1, tzinfo=timezone.utc), url, body)


def test_groups_fall_back_to_etfs_and_listings(spark):
    listing = '{"results":[{"ticker":"X:AUSD","active":true},{"ticker":"X:BUSD","active":false}]}'
    landed = spark.createDataFrame([
        _page(1, "constituent_csv", "", status=500, group="sp500"),
        _page(2, "etf_holdings", '{"results":[{"ticker":" aaa "},{"ticker":"BBB"}]}', etf="SPY"),
        _page(3, "etf_holdings", "", status=403, etf="IWM"),
        _page(4, "listing", listing, market="crypto"),
    ], SOURCE_PAGES)
    configs = spark.createDataFrame([
        (0, "stocks", True, ["sp500", "russell2000"], None, False), (1, "crypto", True, ["all"], None, False),
    ], ASSET_CONFIGS)
    got = {tuple(r) for r in universe.resolve_groups(configs, landed).collect()}
    assert got == {("stocks", "sp500", "etf", "AAA"), ("stocks", "sp500", "etf", "BBB"),
                   ("stocks", "russell2000", "skipped", None), ("crypto", "all", "listing", "X:AUSD")}


def test_symbol_list_files(spark):
    landed = spark.createDataFrame([
        _page(1, "symbol_list", "# mine\n aaa\n\nBBB\nAAA\n", url="/lists/a.txt"),
        _page(2, "symbol_list", '["ccc"," ","ddd"]', url="/lists/b.JSON"),
        _page(3, "symbol_list", '["ccc",1]', url="/lists/c.json"),
        _page(4, "symbol_list", "AAA", url="/lists/d.csv"),
        _page(5, "symbol_list", '["ccc"]["ddd"]', url="/lists/e.json"),
    ], SOURCE_PAGES)
    got = sorted((r.page_id, r.position, r.symbol, r.ok) for r in pages.symbol_lists(landed).collect())
    assert got == [(1, 0, "AAA", True), (1, 1, "BBB", True), (2, 0, "CCC", True), (2, 1, "DDD", True),
                   (3, None, None, False), (4, None, None, False), (5, None, None, False)]


def test_two_json_values_are_no_document(spark):
    results = '{"results":[{"ticker":"X:AUSD","active":true}]}'
    landed = spark.createDataFrame([
        _page(1, "listing", results + results, market="crypto"), _page(2, "listing", results, market="forex"),
        _page(3, "etf_holdings", results + results, etf="SPY"), _page(4, "etf_holdings", results, etf="DIA"),
    ], SOURCE_PAGES)
    assert {r.market: r.status for r in pages.active_listings(landed).collect()} == {"crypto": "error", "forex": "ok"}
    holdings = {r.etf: r.status for r in pages.etf_constituents(landed).collect()}
    assert holdings["SPY"] == "error" and holdings["DIA"] == "ok"
    entry = '{"massive:stocks:AAA":"2024-01-02"}'
    for body, fails in ((entry, False), (entry + entry, True)):
        files = spark.createDataFrame([(1, datetime(2024, 1, 3), "p", body)], PROGRESS_FILES)
        if fails:
            with pytest.raises(Exception, match="corrupt"):
                progress.import_progress(files, "1h").collect()
        else:
            assert progress.import_progress(files, "1h").count() == 1
