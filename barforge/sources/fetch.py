"""Request planned windows from the bar vendor and land every attempt.

Requests ask for adjusted bars in ascending order, at most 50,000 per
response. The HTTP client is the caller's ``transport``: a picklable callable
``transport(url, key_id) -> (http_status | None, body | None, error | None)``
that resolves the key's secret itself, so rows only ever hold the opaque key
id. Every key has one task, so keys work side by side and a key never sends two
requests at once; pausing between requests belongs to the transport.
Transport errors, 429 and unparsable 200 bodies are retried up to
``max_attempts`` times.

Each attempt is written to its own file in the landing folder before the next
request is sent. A task that starts again, after a lost executor or in a later
run of the same load, finds there what has been answered and sends only the
rest. A vendor lets a key send 7,200 requests a day, so these files are few,
and each is as large as the response.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barforge.functions.timeframes import Timeframe
from barforge.operators.schedule import schedule_requests
from barforge.schemas import BAR_RESPONSES
from barforge.workspace import open_folder

MAX_BARS = 50_000
DEFAULT_BASE_URL = "https://api.vendor.invalid"

Transport = Callable[[str, str], tuple]


def request_url(base_url: str, ticker: str, timeframe: str, from_ms: int, to_ms: int) -> str:
    tf = Timeframe.parse(timeframe)
    return (
        f"{base_url.rstrip('/')}/v2/aggs/ticker/{ticker}/range/{tf.multiplier}/{tf.unit}/"
        f"{from_ms}/{to_ms}?adjusted=true&sort=asc&limit={MAX_BARS}"
    )


def offline_transport(url: str, key_id: str) -> tuple:
    """A transport for hosts without network access: every request fails to connect."""
    return None, None, "network unavailable"


def _retryable(status, body) -> bool:
    if status is None or status == 429:
        return True
    if status == 200:
        try:
            return not isinstance(json.loads(body or ""), dict)
        except ValueError:
            return True
    return False


class Landing:
    """The landing folder as one task sees it: answered requests, and where the next answer goes.

    A file's name says which window and attempt it holds, and whether the
    window needs another attempt.
    """

    def __init__(self, path: str, windows: set[str]):
        self.files, self.path = open_folder(path)
        self.answered: dict[str, tuple[int, bool]] = {}
        for info in self.files.get_file_info(fs.FileSelector(self.path, allow_not_found=True)):
            window, _, rest = info.base_name.removesuffix(".parquet").partition("-")
            if window in windows:
                attempt, _, state = rest.partition("-")
                self.answered[window] = max(self.answered.get(window, (0, False)), (int(attempt), state == "done"))

    def add(self, window: str, attempt: int, done: bool, row: dict) -> None:
        """Write an answer under a hidden name first, so that readers never see half a file."""
        name = f"{window}-{attempt}-{'done' if done else 'again'}.parquet"
        table = pa.Table.from_pylist([row], schema=to_arrow_schema(BAR_RESPONSES))
        pq.write_table(table, f"{self.path}/_{name}", filesystem=self.files)
        self.files.move(f"{self.path}/_{name}", f"{self.path}/{name}")


def window_id(*parts) -> str:
    return hashlib.blake2b("|".join(map(str, parts)).encode(), digest_size=8).hexdigest()


def fetch_windows(
    windows: DataFrame,
    run_date,
    key_ids: Sequence[str],
    landing: str,
    transport: Transport = offline_transport,
    base_url: str = DEFAULT_BASE_URL,
    max_attempts: int = 3,
) -> DataFrame:
    """Send the requests of all planned windows that ``landing`` has no final answer for; return all that landed.

    Each API key has a task of its own, which sends the key's requests one after
    another in the order of ``schedule_requests``. ``landing`` is a folder that all
    executors reach; one load keeps to one folder.
    """
    key_number = F.array_position(F.array(*[F.lit(k) for k in key_ids]), F.col("key_id")) - 1
    assigned = (
        schedule_requests(windows, key_ids)
        .repartitionById(len(key_ids), key_number.cast("int"))
        .sortWithinPartitions("slot")
    )

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = 0
        for planned in batches:
            ids = [
                window_id(w.source, w.asset_class, w.ticker, w.timeframe, w.from_day, w.to_day, w.chunk)
                for w in planned.itertuples(index=False)
            ]
            landed = Landing(landing, set(ids))
            for window, w in zip(ids, planned.itertuples(index=False)):
                attempt, done = landed.answered.get(window, (0, False))
                url = request_url(base_url, w.ticker, w.timeframe, int(w.from_ms), int(w.to_ms))
                while not done and attempt < max_attempts:
                    status, body, error = transport(url, w.key_id)
                    attempt, done, sent = attempt + 1, not _retryable(status, body), sent + 1
                    landed.add(window, attempt, done, {
                        "response_id": int(window_id(window, attempt), 16) >> 1, "run_date": run_date, "source": w.source,
                        "asset_class": w.asset_class, "ticker": w.ticker, "timeframe": w.timeframe,
                        "from_day": w.from_day, "to_day": w.to_day, "chunk": int(w.chunk),
                        "from_ms": int(w.from_ms), "to_ms": int(w.to_ms), "attempt": attempt,
                        "key_id": w.key_id, "fetched_at": datetime.now(timezone.utc),
                        "http_status": status, "body": body, "error": error,
                    })
        yield pd.DataFrame({"sent": [sent]})

    spark = windows.sparkSession
    spark.createDataFrame([], BAR_RESPONSES).write.mode("append").parquet(landing)  # a load may have no request
    assigned.mapInPandas(fetch, "sent long").agg(F.sum("sent")).collect()
    return spark.read.schema(BAR_RESPONSES).parquet(landing)
