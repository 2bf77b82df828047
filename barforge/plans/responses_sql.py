"""Reference SQL (DuckDB dialect) for the jobs over landed vendor responses.

Written independently of the Spark code: DuckDB's own JSON functions
(``json_valid``, ``json_type``) classify tokens, so the tests cross-check the
VARIANT-based decoding against a second JSON reader.
"""

def _rollup_hourly() -> str:
    from barforge.plans.bars_sql import _fixed, _rollup

    return _rollup(_fixed(3_600_000, "t"), "1h")


_NUM_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _kind(jt: str) -> str:
    return (f"(CASE WHEN {jt} IS NULL THEN 'absent' WHEN {jt} = 'NULL' THEN 'null' "
            f"WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' "
            f"WHEN {jt} = 'VARCHAR' THEN 'string' ELSE 'other' END)")


def _count(f: str) -> str:
    k = f"k_{f}"
    return (f"(CASE WHEN {k} IN ('absent', 'null') THEN CAST(0 AS BIGINT) "
            f"WHEN {k} = 'number' THEN TRY_CAST(trunc(d_{f}) AS BIGINT) "
            f"WHEN {k} = 'string' AND regexp_full_match(s_{f}, '{_NUM_TEXT}') "
            f"THEN TRY_CAST(trunc(TRY_CAST(s_{f} AS DOUBLE)) AS BIGINT) END)")


def _fields(e: str) -> str:
    cols = [f"json_type({e}) AS e_type", f"json_type({e}, '$.t') AS jt_t",
            f"TRY_CAST(json_extract({e}, '$.t') AS BIGINT) AS i_t"]
    for f in ["o", "h", "l", "c", "vw"]:
        cols.append(f"{_kind(f"json_type({e}, '$.{f}')")} AS k_{f}")
        cols.append(f"TRY_CAST(json_extract({e}, '$.{f}') AS DOUBLE) AS d_{f}")
    for f in ["v", "n"]:
        cols.append(f"{_kind(f"json_type({e}, '$.{f}')")} AS k_{f}")
        cols.append(f"json_extract_string({e}, '$.{f}') AS s_{f}")
        cols.append(f"CASE WHEN json_type({e}, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract({e}, '$.{f}') AS DOUBLE) END AS d_{f}")
    return ", ".join(cols)


_ELEM_OK = ("(e_type = 'OBJECT' AND (jt_t IS NULL OR jt_t = 'NULL' OR (jt_t IN ('BIGINT', 'UBIGINT') AND i_t IS NOT NULL)) AND "
            + " AND ".join(f"k_{f} IN ('absent', 'null', 'number')" for f in ["o", "h", "l", "c", "vw"])
            + " AND cnt_v IS NOT NULL AND cnt_n IS NOT NULL)")


_WINDOW = "source, asset_class, ticker, timeframe, from_day, to_day, chunk"
_JOB = "source, asset_class, ticker, timeframe, from_day, to_day"

# Distinct landed rows; each 200 body's envelope checks; elements of results arrays.
_LANDED = f"""
r AS (SELECT DISTINCT * FROM bar_responses),
obj AS (
  SELECT r.*,
    CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj,
    CASE WHEN coalesce(json_valid(body), false) AND json_type(body, '$.status') = 'VARCHAR' THEN json_extract_string(body, '$.status') END AS st,
    CASE WHEN coalesce(json_valid(body), false) AND json_type(body, '$.next_url') = 'VARCHAR' THEN json_extract_string(body, '$.next_url') END AS nu
  FROM r),
el0 AS (
  SELECT response_id, unnest(range(len(arr))) AS pos, unnest(arr) AS e
  FROM (SELECT response_id, CAST(json_extract(body, '$.results') AS JSON[]) AS arr
        FROM obj WHERE CASE WHEN is_obj THEN json_type(body, '$.results') = 'ARRAY' ELSE false END)),
el1 AS (SELECT el0.*, {_fields('e')} FROM el0),
el AS (SELECT el1.*, {_count('v')} AS cnt_v, {_count('n')} AS cnt_n FROM el1),
bad_el AS (SELECT DISTINCT response_id FROM el WHERE NOT coalesce({_ELEM_OK}, false)),
cls AS (
  SELECT o.*,
    CASE WHEN o.is_obj THEN (json_type(body, '$.results') IS NULL OR json_type(body, '$.results') = 'NULL'
      OR (json_type(body, '$.results') = 'ARRAY' AND o.response_id NOT IN (SELECT response_id FROM bad_el))) ELSE false END AS wf
  FROM obj o),
disp AS (
  SELECT *,
    CASE WHEN http_status IS NULL OR http_status = 429 THEN 'retryable'
         WHEN http_status <> 200 THEN 'fatal'
         WHEN NOT wf THEN 'retryable'
         WHEN st = 'OK' THEN CASE WHEN coalesce(nu, '') <> '' THEN 'fatal' ELSE 'keep' END
         WHEN st = 'DELAYED' THEN 'skip' ELSE 'fatal' END AS disposition,
    CASE WHEN http_status IS NULL THEN 'transport error'
         WHEN http_status = 429 THEN 'rate limited (HTTP 429)'
         WHEN http_status <> 200 THEN 'HTTP ' || http_status
         WHEN NOT wf THEN 'bad JSON'
         WHEN st = 'OK' THEN CASE WHEN coalesce(nu, '') <> '' THEN 'truncated: next_url set' END
         WHEN st = 'DELAYED' THEN 'delayed data'
         ELSE 'status ' || coalesce(st, 'missing') END AS reason,
    row_number() OVER (PARTITION BY {_WINDOW} ORDER BY fetched_at DESC, attempt DESC, response_id DESC) = 1 AS final,
    count(*) OVER (PARTITION BY {_WINDOW}) AS attempts
  FROM cls),
fin AS (SELECT * FROM disp WHERE final)"""

_DAYS = """(CASE WHEN regexp_extract(timeframe, '^[0-9]+(min|h|d|wk|mo)$', 1) = 'min' THEN 1440
      WHEN regexp_extract(timeframe, '^[0-9]+(min|h|d|wk|mo)$', 1) = 'h' THEN 24 ELSE 1 END)"""
_MAX_DAYS = f"least(greatest(CAST(floor(50000 * CAST(regexp_extract(timeframe, '^([0-9]+)', 1) AS BIGINT) / {_DAYS}) AS BIGINT), 1), 730)"

_DECODED = f"""
dec AS (
  SELECT f.response_id, CAST(el.pos AS INTEGER) AS pos, f.source, f.asset_class, f.ticker, f.timeframe,
    f.from_day, f.to_day, f.chunk,
    coalesce(i_t, 0) AS t, coalesce(d_o, 0) AS o, coalesce(d_h, 0) AS h, coalesce(d_l, 0) AS l,
    coalesce(d_c, 0) AS c, cnt_v AS v, nullif(d_vw, 0) AS vw, nullif(cnt_n, 0) AS n
  FROM fin f JOIN el USING (response_id) WHERE f.disposition = 'keep')"""

# Jobs as landed, their expected windows, and the outcome of each job.
_JOBS = f"""
jobs AS (SELECT {_JOB}, max(run_date) AS run_date, any_value({_MAX_DAYS}) AS max_days FROM r GROUP BY ALL),
expw AS (SELECT j.*, CAST(unnest(range(CAST(ceil((to_day - from_day + 1) / max_days) AS BIGINT))) AS INTEGER) AS chunk FROM jobs j),
jw AS (
  SELECT x.*, f.disposition, f.reason AS why, f.key_id,
    CASE WHEN f.disposition = 'keep' THEN coalesce(nb.cnt, 0) ELSE 0 END AS nb
  FROM expw x LEFT JOIN fin f USING ({_WINDOW})
  LEFT JOIN (SELECT response_id, count(*) AS cnt FROM el GROUP BY 1) nb ON nb.response_id = f.response_id),
agg AS (
  SELECT {_JOB}, run_date, max_days,
    bool_and(coalesce(disposition IN ('keep', 'skip'), false)) AS assembled,
    CAST(sum(nb) AS BIGINT) AS nbars,
    min(chunk) FILTER (WHERE NOT coalesce(disposition IN ('keep', 'skip'), false)) AS bad_chunk,
    arg_min(coalesce(why, 'no response landed'), chunk) FILTER (WHERE NOT coalesce(disposition IN ('keep', 'skip'), false)) AS bad_why,
    arg_max(key_id, chunk) AS last_key,
    min(chunk) FILTER (WHERE disposition = 'skip') AS first_skip
  FROM jw GROUP BY ALL),
outcomes AS (
  SELECT {_JOB}, run_date,
    assembled AND nbars > 0 AS ok,
    strftime(from_day, '%Y-%m-%d') || '..' || strftime(to_day, '%Y-%m-%d') AS date_range,
    CASE WHEN assembled AND nbars > 0 THEN nbars ELSE CAST(0 AS BIGINT) END AS bars,
    CASE WHEN assembled AND nbars > 0 THEN NULL WHEN assembled THEN 'no data'
         ELSE 'window ' || bad_chunk || ': ' || bad_why END AS reason,
    CASE WHEN assembled AND nbars > 0 THEN last_key END AS key_id,
    CASE WHEN assembled AND nbars > 0 THEN
      CASE WHEN first_skip IS NULL THEN to_day
           ELSE CAST(from_day + CAST(first_skip * max_days AS INTEGER) - 1 AS DATE) END END AS last_day
  FROM agg)"""

CLASSIFY_RESPONSES = f"""WITH {_LANDED}
SELECT DISTINCT response_id, disposition, final, reason FROM disp"""

COERCE_COUNTS = f"""WITH {_LANDED},
f AS (SELECT * FROM (VALUES ('v'), ('n')) AS t(field))
SELECT DISTINCT response_id, CAST(pos AS INTEGER) AS pos, field,
  CASE WHEN field = 'v' THEN k_v ELSE k_n END AS raw_kind,
  CASE WHEN field = 'v' THEN cnt_v ELSE cnt_n END AS value,
  (CASE WHEN field = 'v' THEN cnt_v ELSE cnt_n END) IS NOT NULL AS ok
FROM el, f"""

DECODE_BARS = f"""WITH {_LANDED}, {_DECODED}
SELECT * FROM dec"""

JOB_OUTCOMES = f"""WITH {_LANDED}, {_JOBS}
SELECT * FROM outcomes"""

ASSEMBLE_BARS = f"""WITH {_LANDED}, {_DECODED}, {_JOBS}
SELECT d.source, d.asset_class, d.ticker, d.timeframe, d.from_day, d.to_day,
  CAST(row_number() OVER (PARTITION BY {", ".join("d." + c.strip() for c in _JOB.split(","))} ORDER BY d.chunk, d.pos) - 1 AS BIGINT) AS bar_no,
  t, o, h, l, c, v, vw, n
FROM dec d JOIN agg a USING ({_JOB})
WHERE a.assembled AND d.chunk < CAST(ceil((d.to_day - d.from_day + 1) / a.max_days) AS BIGINT)"""

LANDING_AUDIT = f"""WITH {_LANDED}
SELECT run_date, disposition, CAST(count(*) AS BIGINT) AS windows,
  CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS retried, CAST(sum(attempts) AS BIGINT) AS attempts
FROM fin GROUP BY ALL"""

KEY_REQUEST_RATES = """SELECT key_id, date_trunc('minute', fetched_at) AS minute_start,
  CAST(count(DISTINCT response_id) AS BIGINT) AS requests, count(DISTINCT response_id) > 5 AS over_limit
FROM bar_responses GROUP BY ALL"""

_LAST_RUN = "DATE '2025-12-31'"

RUN_REPORT = f"""WITH {_LANDED}, {_JOBS}
SELECT DISTINCT 'success' AS kind, asset_class, ticker, CAST(NULL AS VARCHAR) AS date_range, CAST(NULL AS VARCHAR) AS reason
FROM outcomes WHERE ok AND run_date = {_LAST_RUN}
UNION ALL
SELECT 'failed', asset_class, ticker, date_range, reason FROM outcomes WHERE NOT ok AND run_date = {_LAST_RUN}"""

RUN_SUMMARY = f"""WITH {_LANDED}, {_JOBS}, o AS (SELECT * FROM outcomes WHERE run_date = {_LAST_RUN})
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS asset_class, CAST(NULL AS VARCHAR) AS ticker, CAST(NULL AS VARCHAR) AS key_id,
  CAST(coalesce(sum(bars) FILTER (WHERE ok), 0) AS BIGINT) AS bars, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS ok_jobs,
  CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed_jobs FROM o
UNION ALL
SELECT 'ticker', asset_class, ticker, NULL, CAST(sum(bars) AS BIGINT), CAST(count(*) AS BIGINT), NULL FROM o WHERE ok GROUP BY asset_class, ticker
UNION ALL
SELECT 'key', NULL, NULL, key_id, CAST(sum(bars) AS BIGINT), CAST(count(*) AS BIGINT), NULL FROM o WHERE ok GROUP BY key_id"""

FAILURE_DIGEST = f"""WITH {_LANDED}, {_JOBS},
fl AS (SELECT ticker || ': ' || reason AS entry, row_number() OVER (ORDER BY asset_class, ticker, date_range) AS rn
       FROM outcomes WHERE NOT ok AND run_date = {_LAST_RUN}),
cnt AS (SELECT count(*) AS failures FROM fl)
SELECT CAST(failures AS BIGINT) AS failures,
  CAST(CASE WHEN failures <= 6 THEN failures ELSE 5 END AS BIGINT) AS shown,
  CAST(CASE WHEN failures <= 6 THEN 0 ELSE failures - 5 END AS BIGINT) AS more,
  coalesce((SELECT string_agg(entry, '; ' ORDER BY rn) FROM fl WHERE rn <= CASE WHEN failures <= 6 THEN 6 ELSE 5 END), '')
    || CASE WHEN failures > 6 THEN ' (+' || (failures - 5) || ' more)' ELSE '' END AS digest
FROM cnt"""

_LATEST_DAY_BARS = f"""
okb AS (
  SELECT d.*, o.run_date, CAST(make_timestamp(d.t * 1000) AS DATE) AS day,
    row_number() OVER (PARTITION BY d.source, d.asset_class, d.ticker, d.timeframe, d.from_day, d.to_day ORDER BY d.chunk, d.pos) - 1 AS bar_no
  FROM dec d JOIN outcomes o USING ({_JOB}) JOIN agg a USING ({_JOB})
  WHERE o.ok AND d.chunk < CAST(ceil((d.to_day - d.from_day + 1) / a.max_days) AS BIGINT)),
win AS (
  SELECT source, asset_class, ticker, timeframe, day, max((run_date, to_day, from_day)) AS w
  FROM okb GROUP BY ALL),
latest AS (
  SELECT okb.* FROM okb JOIN win USING (source, asset_class, ticker, timeframe, day)
  WHERE (okb.run_date, okb.to_day, okb.from_day) = win.w)"""

STREAM_INGEST = f"""WITH {_LANDED}, {_DECODED}, {_JOBS}, {_LATEST_DAY_BARS}
SELECT source, asset_class, ticker, timeframe, t, o, h, l, c, v, vw, n FROM latest"""



def _from_loaded(bucket: str, label: str) -> str:
    return f"""WITH {_LANDED}, {_DECODED}, {_JOBS}, {_LATEST_DAY_BARS},
b AS (SELECT *, {bucket} AS bucket FROM latest)
SELECT source, asset_class, ticker, '{label}' AS timeframe, bucket AS t,
  arg_min(o, t) AS o, max(h) AS h, min(l) AS l, arg_max(c, t) AS c, CAST(sum(v) AS BIGINT) AS v,
  CASE WHEN sum(CASE WHEN vw IS NOT NULL THEN v END) <> 0
       THEN sum(CASE WHEN vw IS NOT NULL THEN vw * v END) / sum(CASE WHEN vw IS NOT NULL THEN v END) END AS vw,
  CAST(sum(n) AS BIGINT) AS n
FROM b GROUP BY source, asset_class, ticker, bucket"""


DAILY_BARS_FROM_LOADED = _from_loaded("(t - ((t % 86400000) + 86400000) % 86400000)", "1d")
WEEKLY_BARS_FROM_LOADED = _from_loaded("CAST(epoch_ms(date_trunc('week', make_timestamp(t * 1000))) AS BIGINT)", "1wk")

# Loaded instrument-days without bars on days on which others of the class traded.
LOAD_GAPS = f"""WITH {_LANDED}, {_DECODED}, {_JOBS}, {_LATEST_DAY_BARS},
held AS (SELECT DISTINCT source, asset_class, ticker, timeframe, day FROM latest),
trading AS (SELECT source, asset_class, timeframe, day, count(*) AS peers FROM held GROUP BY ALL),
loaded AS (
  SELECT DISTINCT source, asset_class, ticker, timeframe, CAST(unnest(generate_series(from_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM outcomes WHERE ok),
bare AS (SELECT * FROM loaded JOIN trading USING (source, asset_class, timeframe, day)
  ANTI JOIN held USING (source, asset_class, ticker, timeframe, day))
SELECT b.source, b.asset_class, b.ticker, b.timeframe, b.day,
  max(h.day) FILTER (WHERE h.day < b.day) AS previous_day, min(h.day) FILTER (WHERE h.day > b.day) AS next_day, b.peers
FROM bare b JOIN held h ON (h.source, h.asset_class, h.ticker, h.timeframe) = (b.source, b.asset_class, b.ticker, b.timeframe)
GROUP BY ALL HAVING previous_day IS NOT NULL AND next_day IS NOT NULL"""

BAR_SANITY = f"""WITH {_LANDED}, {_DECODED}, {_JOBS}, {_LATEST_DAY_BARS},
every AS (
  SELECT DISTINCT source, asset_class, ticker, timeframe, t, o, h, l, c, v, vw, n FROM stored_bars
  UNION ALL SELECT source, asset_class, ticker, timeframe, t, o, h, l, c, v, vw, n FROM latest),
flagged AS (
  SELECT *, h < l AS high_below_low, o < l OR o > h AS open_outside, c < l OR c > h AS close_outside,
    coalesce(v = 0 AND n > 0, false) AS volume_missing, coalesce(vw < l OR vw > h, false) AS vwap_outside FROM every)
SELECT * FROM flagged WHERE high_below_low OR open_outside OR close_outside OR volume_missing OR vwap_outside"""

RESTATED_BARS = f"""WITH {_LANDED}, {_DECODED}, {_JOBS}, {_LATEST_DAY_BARS},
delivered AS (
  SELECT *, row_number() OVER (PARTITION BY source, asset_class, ticker, timeframe, t, from_day, to_day ORDER BY bar_no DESC) AS again FROM okb),
ordered AS (
  SELECT *, row_number() OVER w AS nth, count(*) OVER (PARTITION BY source, asset_class, ticker, timeframe, t) AS deliveries
  FROM delivered WHERE again = 1
  WINDOW w AS (PARTITION BY source, asset_class, ticker, timeframe, t ORDER BY run_date, to_day, from_day))
SELECT a.source, a.asset_class, a.ticker, a.timeframe, a.t, a.deliveries, a.run_date AS first_run, z.run_date AS last_run,
  a.c AS first_c, z.c AS last_c, a.v AS first_v, z.v AS last_v, CASE WHEN a.c <> 0 THEN z.c / a.c END AS ratio
FROM ordered a JOIN ordered z USING (source, asset_class, ticker, timeframe, t)
WHERE a.nth = 1 AND z.nth = z.deliveries AND (a.o IS DISTINCT FROM z.o OR a.h IS DISTINCT FROM z.h OR a.l IS DISTINCT FROM z.l
  OR a.c IS DISTINCT FROM z.c OR a.v IS DISTINCT FROM z.v OR a.vw IS DISTINCT FROM z.vw OR a.n IS DISTINCT FROM z.n)"""

STREAM_RUN_METRICS = f"""WITH {_LANDED}, {_JOBS},
done AS (SELECT {_JOB}, max(fetched_at) AS completed_at FROM r GROUP BY ALL),
o AS (SELECT outcomes.*, done.completed_at FROM outcomes JOIN done USING ({_JOB})),
per AS (
  SELECT run_date, time_bucket(INTERVAL 15 MINUTE, completed_at) AS interval_start,
    count(*) AS d, count(*) FILTER (WHERE ok) AS s, count(*) FILTER (WHERE NOT ok) AS f,
    coalesce(sum(bars) FILTER (WHERE ok), 0) AS b
  FROM o GROUP BY ALL)
SELECT run_date, interval_start,
  CAST(sum(d) OVER w AS BIGINT) AS done, CAST(sum(s) OVER w AS BIGINT) AS success,
  CAST(sum(f) OVER w AS BIGINT) AS failed, CAST(sum(b) OVER w AS BIGINT) AS bars
FROM per WINDOW w AS (PARTITION BY run_date ORDER BY interval_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# The hourly store rolled up from 1-minute bars, with every instrument-day that
# the 2025-12-31 run's successful jobs loaded replaced by those jobs' bars.
UPSERT_BAR_STORE = f"""WITH store AS ({_rollup_hourly()}), {_LANDED}, {_DECODED}, {_JOBS},
newb AS (
  SELECT d.source, d.asset_class, d.ticker, d.timeframe, d.t, d.o, d.h, d.l, d.c, d.v, d.vw, d.n
  FROM dec d JOIN outcomes o USING ({_JOB}) JOIN agg a USING ({_JOB})
  WHERE o.ok AND o.run_date = {_LAST_RUN}
    AND d.chunk < CAST(ceil((d.to_day - d.from_day + 1) / a.max_days) AS BIGINT)),
nd AS (SELECT DISTINCT source, asset_class, ticker, timeframe, (t - ((t % 86400000) + 86400000) % 86400000) AS dstart FROM newb)
SELECT s.* FROM store s
WHERE NOT EXISTS (SELECT 1 FROM nd WHERE nd.source = s.source AND nd.asset_class = s.asset_class AND nd.ticker = s.ticker
  AND nd.timeframe = s.timeframe AND nd.dstart = (s.t - ((s.t % 86400000) + 86400000) % 86400000))
UNION ALL SELECT * FROM newb"""
