"""Jobs over landed vendor responses: classify, decode, assemble, judge and report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import jobs, reports
from barforge.plans.defaults import AS_OF
from barforge.plans.loading import judged_attempts
from barforge.schemas import BAR_VALUES
from barforge.sources import responses as rsp
from barforge.sources.tables import read_table
from barforge.workspace import job_dir

OUTCOME_COLUMNS = [*jobs.JOB_KEY, "run_date", "ok", "date_range", "bars", "reason", "key_id", "last_day"]


def ranked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed attempt, classified and ranked within its window."""
    return jobs.rank_attempts(rsp.classify(read_table(spark, data_dir, "bar_responses")))


def judged_windows(ranked: DataFrame) -> DataFrame:
    return jobs.judge_windows(ranked.where(F.col("final")))


def classify_responses(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Disposition of every landed response and whether it is its window's final attempt.

    Responses that are not kept are written to a quarantine table with their
    disposition, reason, body and error.
    """
    quarantine = quarantine or job_dir(spark, "response_quarantine", data_dir)
    unique = ranked_responses(spark, data_dir).where(F.col("unique_row"))
    result = unique.select("response_id", "disposition", "final", "reason", "run_date", "key_id", *jobs.WINDOW_KEY)
    texts = read_table(spark, data_dir, "bar_responses").select("response_id", "body", "error")
    refused = result.where(F.col("disposition") != rsp.KEEP).join(texts, "response_id").dropDuplicates(["response_id"])
    refused.write.mode("overwrite").partitionBy("run_date").parquet(quarantine)
    return result.select("response_id", "disposition", "final", "reason")


def coerce_counts(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Every v and n value of every results element, coerced to an integer or rejected.

    Rejected values are written to a rejects table as JSON text with their response_id.
    """
    rejects = rejects or job_dir(spark, "count_rejects", data_dir)
    cells = rsp.count_cells(read_table(spark, data_dir, "bar_responses")).dropDuplicates(["response_id", "pos", "field"])
    cells.where(~F.col("ok")).write.mode("overwrite").parquet(rejects)
    return cells.drop("raw")


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bar rows of every kept final attempt, one per results element."""
    finals = ranked_responses(spark, data_dir).where(F.col("final"))
    return jobs.decoded_bars(finals)


def assemble_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of every job whose windows all landed and were kept or skipped, numbered in order."""
    bars = jobs.assembled_bars(judged_windows(ranked_responses(spark, data_dir)))
    return bars.select(*jobs.JOB_KEY, "bar_no", *BAR_VALUES)


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per landed job: ok with its bar count, 'no data', or its first failure."""
    return jobs.job_outcomes(judged_windows(ranked_responses(spark, data_dir))).select(*OUTCOME_COLUMNS)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily run: windows by final disposition, how many needed retries, attempts in total."""
    return reports.landing_audit(ranked_responses(spark, data_dir))


def key_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per API key and minute, checked against the vendor's five-per-minute limit."""
    return reports.key_request_rates(read_table(spark, data_dir, "bar_responses"))


def run_outcomes(spark: SparkSession, data_dir: str, run_date: date = AS_OF) -> DataFrame:
    """Outcomes of one run's jobs; responses of other jobs are not decoded."""
    judged = judged_attempts(spark, data_dir, run_date)
    return jobs.job_outcomes(judged).select(*OUTCOME_COLUMNS).where(F.col("run_date") == F.lit(run_date))


def run_report(spark: SparkSession, data_dir: str, run_date: date = AS_OF, out: str | None = None) -> DataFrame:
    """Instruments loaded and jobs failed in one run; the report files are replaced every run."""
    out = out or job_dir(spark, "run_report", data_dir)
    report = reports.run_report(run_outcomes(spark, data_dir, run_date))
    report.write.mode("overwrite").partitionBy("kind").json(out)
    return spark.read.schema(
        "asset_class string, ticker string, date_range string, reason string, kind string"
    ).json(out).select("kind", "asset_class", "ticker", "date_range", "reason")


def run_summary(spark: SparkSession, data_dir: str, run_date: date = AS_OF) -> DataFrame:
    """Bars and job counts of one run: total, per instrument and per API key."""
    return reports.run_summary(run_outcomes(spark, data_dir, run_date))


def failure_digest(spark: SparkSession, data_dir: str, run_date: date = AS_OF) -> DataFrame:
    """The run's failures condensed into one 'TICKER: REASON; ...' line."""
    failed = reports.run_report(run_outcomes(spark, data_dir, run_date)).where(F.col("kind") == "failed")
    return reports.failure_digest(failed)
