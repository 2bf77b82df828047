"""Reference SQL (DuckDB dialect) for the bar jobs, over the landed tables as views.

Each constant states what the job of the same name returns; the tests run both
and compare. They are written independently of the Spark code, as plain SQL.
"""

_TRADES = """
trades AS (
  SELECT DISTINCT seq, ticker, ms, price, size FROM ticks
  WHERE price IS NOT NULL AND size IS NOT NULL
)"""


def _tick_bars(bucket: str, label: str) -> str:
    return f"""WITH {_TRADES},
b AS (SELECT *, {bucket} AS bucket FROM trades)
SELECT ticker, '{label}' AS timeframe, bucket AS t,
  arg_min(price, (ms, seq, price)) AS o, max(price) AS h, min(price) AS l,
  arg_max(price, (ms, seq, price)) AS c, CAST(sum(size) AS BIGINT) AS v,
  CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS vw,
  CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY ticker, bucket"""


def _week(x: str = "ms") -> str:
    day = f"({x} - ({x} % 86400000 + 86400000) % 86400000)"
    return f"(epoch_ms(date_trunc('week', make_timestamp(({day}) * 1000))::TIMESTAMP))"


def _month(x: str = "ms") -> str:
    return f"(epoch_ms(date_trunc('month', make_timestamp({x} * 1000))::TIMESTAMP))"


_WEEK = _week()
_MONTH = _month()


def _fixed(width: int, x: str = "ms") -> str:
    return f"({x} - (({x} % {width}) + {width}) % {width})"


def _rollup(bucket_of_t: str, label: str) -> str:
    return f"""WITH m AS (SELECT DISTINCT * FROM minute_bars),
b AS (SELECT *, {bucket_of_t} AS bucket FROM m)
SELECT source, asset_class, ticker, '{label}' AS timeframe, bucket AS t,
  arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c,
  CAST(sum(v) AS BIGINT) AS v,
  CASE WHEN sum(CASE WHEN vw IS NOT NULL THEN v END) <> 0
       THEN sum(CASE WHEN vw IS NOT NULL THEN vw * v END) / sum(CASE WHEN vw IS NOT NULL THEN v END) END AS vw,
  CAST(sum(n) AS BIGINT) AS n
FROM b GROUP BY source, asset_class, ticker, bucket"""


HOURLY_BARS = _tick_bars(_fixed(3_600_000), "1h")
MINUTE_BARS_FROM_TICKS = _tick_bars(_fixed(60_000), "1min")
FIVE_MINUTE_BARS = _tick_bars(_fixed(300_000), "5min")
DAILY_BARS_FROM_TICKS = _tick_bars(_fixed(86_400_000), "1d")
WEEKLY_BARS_FROM_TICKS = _tick_bars(_WEEK, "1wk")
MONTHLY_BARS_FROM_TICKS = _tick_bars(_MONTH, "1mo")

DEDUPE_TICKS = """SELECT seq, ticker, ms, price, size, min(received_at) AS first_received_at,
    CAST(count(*) AS BIGINT) AS copies FROM ticks GROUP BY seq, ticker, ms, price, size"""

LATE_TICKS = """WITH f AS (
    SELECT seq, ticker, ms, price, size, min(received_at) AS first_received_at
    FROM ticks WHERE price IS NOT NULL AND size IS NOT NULL GROUP BY ALL),
  g AS (SELECT *, (ms - ((ms % 60000) + 60000) % 60000) AS bucket FROM f)
  SELECT seq, ticker, ms, price, size, first_received_at,
    CAST(floor((epoch_us(first_received_at) - (bucket + 60000) * 1000) / 1000) AS BIGINT) AS delay_ms
  FROM g WHERE epoch_us(first_received_at) >= (bucket + 660000) * 1000"""

ROLLUP_WEEKLY_BARS = _rollup(_week("t"), "1wk")
ROLLUP_MONTHLY_BARS = _rollup(_month("t"), "1mo")
ROLLUP_BAR_STORE = " UNION ALL ".join(
    f"SELECT * FROM ({_rollup(_fixed(w, 't'), lab)})"
    for w, lab in [(300_000, "5min"), (3_600_000, "1h"), (86_400_000, "1d")]
)
BUILD_BAR_STORE = " UNION ALL ".join(
    f"SELECT * FROM ({_tick_bars(_fixed(w), lab)})"
    for w, lab in [(60_000, "1min"), (300_000, "5min"), (3_600_000, "1h"), (86_400_000, "1d")]
)

# Live 1-minute bars count only trades with a copy landed before the minute's end plus ten minutes.
STREAM_TICK_BARS = f"""WITH counted AS (
  SELECT DISTINCT seq, ticker, ms, price, size FROM ticks
  WHERE price IS NOT NULL AND size IS NOT NULL
    AND epoch_us(received_at) < ({_fixed(60_000)} + 660000) * 1000),
b AS (SELECT *, {_fixed(60_000)} AS bucket FROM counted)
SELECT ticker, '1min' AS timeframe, bucket AS t,
  arg_min(price, (ms, seq, price)) AS o, max(price) AS h, min(price) AS l,
  arg_max(price, (ms, seq, price)) AS c, CAST(sum(size) AS BIGINT) AS v,
  CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS vw,
  CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY ticker, bucket"""
