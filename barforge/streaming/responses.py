"""Ingest landed vendor responses as a stream that resumes from its checkpoint.

Each micro-batch (``foreachBatch``) does replay-safe work only:

1. the batch's rows are written under ``landed/batch_id=N``, in buckets by
   instrument (a replayed batch overwrites its own folder);
2. all landed jobs of the instruments that the batch touches are judged again;
   only those instruments' buckets are read;
3. the bar table gets the right bars on every day that a touched job covers or
   ever delivered bars for: those of the successful job with the latest
   run_date (then the later to_day) having bars that day. A job that no longer
   succeeds thus leaves nothing behind;
4. job outcomes are recorded, and progress advances by ``max`` (never back).

The heartbeat of a load is a stream of its own, see ``streaming/heartbeat.py``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from barforge.functions.timebuckets import utc_date
from barforge.operators import jobs
from barforge.operators import progress as prog
from barforge.operators.bars import INSTRUMENT
from barforge.schemas import BAR_RESPONSES, PROGRESS
from barforge.sinks.bar_store import STORE_PARTITIONS, read_store, upsert_bars
from barforge.sources import responses as rsp
from barforge.sources.tables import stream_parquet
from barforge.workspace import latest_batch, stored

#: Landed rows are kept in so many buckets by instrument.
BUCKETS = 64
_LANDED = StructType([*BAR_RESPONSES.fields, StructField("bucket", IntegerType())])
_SERIES = [*INSTRUMENT, "timeframe"]
OUTCOME_TABLE_COLUMNS = [*jobs.JOB_KEY, "run_date", "ok", "date_range", "bars", "reason", "key_id", "last_day"]
STORED_COLUMNS = ["source", "asset_class", "ticker", "timeframe", "t", "o", "h", "l", "c", "v", "vw", "n"]


def rows_of(spark: SparkSession, landed: str, touched: DataFrame) -> DataFrame:
    """All landed rows of the instruments in ``touched``, read from their buckets alone."""
    buckets = [row["bucket"] for row in touched.select("bucket").distinct().collect()]  # at most BUCKETS numbers
    rows = spark.read.schema(_LANDED).parquet(landed).where(F.col("bucket").isin(buckets)).drop("bucket", "batch_id")
    return rows.join(touched.select(*_SERIES).distinct(), _SERIES, "left_semi")


class ResponseIngest:
    """The micro-batch function of the response stream and the tables it maintains under ``out``."""

    def __init__(self, spark: SparkSession, out: str, initial_progress: DataFrame):
        self.spark = spark
        self.out = out.rstrip("/")
        self.initial_progress = initial_progress
        self.landed, self.bars = f"{self.out}/landed", f"{self.out}/bars"
        self.outcomes, self.progress = f"{self.out}/outcomes", f"{self.out}/progress"

    def latest_progress(self, before: int | None = None) -> DataFrame:
        folder = latest_batch(self.spark, self.progress, before)
        return self.spark.read.schema(PROGRESS).parquet(folder) if folder else self.initial_progress

    def latest_outcomes(self) -> DataFrame:
        """The last outcome of every landed job."""
        newest = Window.partitionBy(*jobs.JOB_KEY).orderBy(F.col("batch_id").desc())
        return (
            self.spark.read.parquet(self.outcomes).withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch_id")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, folder = self.spark, f"batch_id={batch_id}"
        bucketed = batch.withColumn("bucket", F.pmod(F.xxhash64(*_SERIES), F.lit(BUCKETS)).cast("int"))
        stored(bucketed, f"{self.landed}/{folder}", "bucket")
        arrived = spark.read.schema(_LANDED).parquet(f"{self.landed}/{folder}")
        touched = stored(arrived.select(*jobs.JOB_KEY, "bucket").distinct(), f"{self.out}/_touched/{folder}")
        if touched.isEmpty():
            return
        # All landed jobs of the touched instruments: any of them may have bars on a day that changes.
        ranked = jobs.rank_attempts(rsp.classify(rows_of(spark, self.landed, touched)))
        attempts = stored(ranked.drop("unique_row", "attempts"), f"{self.out}/_attempts")
        judged = jobs.judge_windows(attempts.where("final"))
        outcomes = stored(jobs.job_outcomes(judged).select(*OUTCOME_TABLE_COLUMNS), f"{self.outcomes}/{folder}")

        ok_jobs = outcomes.where("ok").select(*jobs.JOB_KEY, "run_date")
        bars = jobs.assembled_bars(judged).drop("run_date").join(ok_jobs, jobs.JOB_KEY).withColumn("day", utc_date(F.col("t")))
        covered = touched.select(*_SERIES, F.explode(F.sequence("from_day", "to_day")).alias("day"))
        bar_days = F.array_distinct(F.transform("bars", lambda bar: utc_date(bar["t"])))
        delivered = attempts.join(touched, jobs.JOB_KEY, "left_semi").select(*_SERIES, F.explode(bar_days).alias("day"))
        day_key = [*_SERIES, "day"]
        days = stored(covered.union(delivered).distinct(), f"{self.out}/_days")
        bars = bars.join(days, day_key, "left_semi")
        best = Window.partitionBy(*day_key).orderBy(F.desc("run_date"), F.desc("to_day"), F.desc("from_day"))
        winning = bars.withColumn("_rank", F.rank().over(best)).where("_rank = 1")
        upsert_bars(spark, winning.select(*STORED_COLUMNS), self.bars, clear=days.select(*STORE_PARTITIONS, "ticker"))

        # Progress moves only after the bars are committed, and only forward.
        stored(prog.advance_progress(self.latest_progress(before=batch_id), outcomes), f"{self.progress}/{folder}")


def start_response_stream(
    spark: SparkSession,
    landing_path: str,
    ingest: ResponseIngest,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over landed response files; it stops once the available input is consumed."""
    reader = spark.readStream.schema(BAR_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        stream_parquet(reader, landing_path)
        .writeStream.foreachBatch(ingest.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_response_stream(
    spark: SparkSession, landing_path: str, out: str, initial_progress: DataFrame,
    max_files_per_trigger: int | None = None,
) -> ResponseIngest:
    ingest = ResponseIngest(spark, out, initial_progress)
    query = start_response_stream(spark, landing_path, ingest, f"{out.rstrip('/')}/_checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return ingest


def final_bars(ingest: ResponseIngest) -> DataFrame:
    return read_store(ingest.spark, ingest.bars).select(*STORED_COLUMNS)
