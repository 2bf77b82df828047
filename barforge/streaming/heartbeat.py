"""Heartbeat of a running load: how many jobs are done, and with how many bars.

Every job has a state: the final attempt of each of its windows, and how it was
last counted. A batch only brings the rows that arrived; where they change a
job's outcome, its old count is taken back and the new one added. Past
responses are never read again, and the state survives a restart with the
stream's checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barforge.operators import jobs
from barforge.schemas import BAR_RESPONSES
from barforge.sources import responses as rsp
from barforge.sources.tables import stream_parquet

INTERVAL_US = 15 * 60_000_000
CHANGES = "run_date date, interval_us long, done long, success long, failed long, bars long"


def _recount(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take the job's new attempts into its state; return how its count changes."""
    job = json.loads(state.get[0]) if state.exists else {"windows": {}, "completed": 0, "counted": None}
    windows = job["windows"]
    for rows in batches:
        for row in rows.itertuples(index=False):
            attempt = [int(row.fetched_us), int(row.attempt), int(row.response_id), bool(row.good), int(row.bars), row.run_date.isoformat()]
            windows[str(row.chunk)] = max(windows.get(str(row.chunk), attempt), attempt)
            job["completed"] = max(job["completed"], attempt[0])
            job["n_windows"] = int(row.n_windows)
    good = [w for chunk, w in windows.items() if w[3] and 0 <= int(chunk) < job["n_windows"]]
    bars = sum(w[4] for w in good)
    ok = len(good) == job["n_windows"] and bars > 0
    interval = job["completed"] // INTERVAL_US * INTERVAL_US
    count = [max(w[5] for w in windows.values()), interval, 1, int(ok), int(not ok), bars if ok else 0]
    before, job["counted"] = job["counted"], count
    state.update((json.dumps(job),))
    if count != before:
        changes = [count] + ([[*before[:2], *(-n for n in before[2:])]] if before else [])
        yield pd.DataFrame(
            [[date.fromisoformat(c[0]), *c[1:]] for c in changes],
            columns=["run_date", "interval_us", "done", "success", "failed", "bars"],
        )


def run_heartbeat_stream(spark: SparkSession, landing_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Count the jobs of responses that have landed since the last run, under ``out/changes``."""
    out = out.rstrip("/")
    reader = spark.readStream.schema(BAR_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    attempts = rsp.classify(stream_parquet(reader, landing_path)).select(
        *jobs.JOB_KEY, "chunk", "attempt", "response_id", "run_date",
        F.unix_micros("fetched_at").alias("fetched_us"),
        F.col("disposition").isin(rsp.KEEP, rsp.SKIP).alias("good"),
        F.when(F.col("disposition") == rsp.KEEP, F.size("bars")).otherwise(0).alias("bars"),
        jobs.expected_windows(F.col("from_day"), F.col("to_day"), F.col("timeframe")).alias("n_windows"),
    )
    changes = attempts.groupBy(*jobs.JOB_KEY).applyInPandasWithState(
        _recount, CHANGES, "job string", "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(c).alias(c) for c in ("done", "success", "failed", "bars")]
        batch.groupBy("run_date", "interval_us").agg(*sums).write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    query = (
        changes.writeStream.foreachBatch(write).outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def run_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Cumulative done, success and failed jobs and bars per run date and 15-minute interval.

    A job completes at the greatest fetched_at of its rows; intervals without
    a completion give no row.
    """
    counts = ["done", "success", "failed", "bars"]
    changes = spark.read.schema(CHANGES).parquet(f"{out.rstrip('/')}/changes")
    per = changes.groupBy("run_date", "interval_us").agg(*[F.sum(c).alias(c) for c in counts]).where("done > 0")
    so_far = Window.partitionBy("run_date").orderBy("interval_us").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "run_date", F.timestamp_micros("interval_us").alias("interval_start"),
        *[F.sum(c).over(so_far).cast("long").alias(c) for c in counts],
    )
